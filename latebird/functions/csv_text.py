"""CSV file name checks and line parsing, for files whose schema is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted file name suffixes, in lowercase. A preceding dot is not required.
CSV_EXTENSION = "csv"
BZIP2_EXTENSION = "csv.bz2"

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+")?[^,]*+)'


def is_bzip2_name(file_name: Column) -> Column:
    """Check whether the file name has the bzip2-compressed CSV suffix."""
    return F.lower(file_name).endswith(BZIP2_EXTENSION)


def is_csv_name(file_name: Column) -> Column:
    """Check whether the file name has a plain or compressed CSV suffix."""
    return F.lower(file_name).endswith(CSV_EXTENSION) | is_bzip2_name(file_name)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields. Fields may be double-quoted, with inner quotes escaped by doubling.

    ``from_csv`` needs the field count in advance and cannot distinguish missing trailing fields from empty ones.
    """
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)),
        _unquote_field,
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))
