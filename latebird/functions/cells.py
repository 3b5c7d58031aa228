"""Helpers for raw string columns: missing values, integer parsing and record keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Matches any character that is invalid in an integer. Characters are enumerated so they compile to a lookup table.
_NON_INTEGER_CHAR_PATTERN = r"[^-+0123456789 \t\n\x0B\f\r]"

# Quotes, backslashes, and the start of a ${variable} or a SQLTransformer __THIS__ placeholder.
_SQL_SPECIAL_CHARS = re.compile(r"['\\$]|_(?=_)")


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + _SQL_SPECIAL_CHARS.sub(lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def are_small_integers(df: DataFrame, columns: Sequence[str]) -> bool:
    """Check whether all columns are integers of at most 32 bits, as required for exact sums."""
    return all(
        dtype in ("tinyint", "smallint", "int")
        for _, dtype in df.select(*map(quoted, columns)).dtypes
    )


def require_integers(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TypeError`` unless the columns satisfy :func:`are_small_integers`."""
    if not are_small_integers(df, columns):
        raise TypeError(
            f"Expected integers of at most 32 bits, not {df.select(*map(quoted, columns)).dtypes}"
        )


def require_numbers(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``TypeError`` unless the columns are numeric."""
    selected_df = df.select(*map(quoted, columns))
    if not all(isinstance(field.dataType, NumericType) for field in selected_df.schema):
        raise TypeError(f"Expected numbers, not {selected_df.dtypes}")


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_finite(name: str) -> Column:
    """Check whether a number is neither NaN nor infinite. Returns null for null input."""
    return F.expr(f"abs(double({quoted(name)})) < double('inf')")


def _is_missing_sql(name: str) -> str:
    return f"({quoted(name)} IS NULL OR {quoted(name)} IN ('', 'NA'))"


def _parse_integer_sql(name: str) -> str:
    # Without the regex guard, try_cast would ignore control characters and incur an exception on every NA.
    quoted_name = quoted(name)
    return f"try_cast(if({quoted_name} RLIKE r'{_NON_INTEGER_CHAR_PATTERN}', NULL, {quoted_name}) AS INT)"


def is_missing(name: str) -> Column:
    """Check whether the value is null, empty or exactly ``NA``."""
    return F.expr(_is_missing_sql(name))


def parse_integer(name: str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, ignoring surrounding whitespace; null if invalid."""
    return F.expr(_parse_integer_sql(name))


def missing_as_null(name: str) -> Column:
    """Replace empty strings and ``NA`` with null, without trimming or case folding."""
    return F.expr(
        f"if({quoted(name)} = '' OR {quoted(name)} = 'NA', NULL, {quoted(name)})"
    )


def empty_as_null(name: str) -> Column:
    """Replace empty strings with null, leaving ``NA`` unchanged."""
    return F.expr(f"if({quoted(name)} = '', NULL, {quoted(name)})")


def is_malformed_integer(name: str) -> Column:
    """Check for a non-missing value that :func:`parse_integer` would silently convert to null."""
    return F.expr(f"NOT {_is_missing_sql(name)} AND {_parse_integer_sql(name)} IS NULL")


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def record_key(columns: Sequence[str]) -> Column:
    """Build a binary composite key from string columns, treating null as an empty string.

    The separator is a byte that UTF-8 never uses, so unlike a hash the key cannot collide. One packed
    column is much cheaper to shuffle and compare than many short ones.
    """
    concat_args = ", X'FF', ".join(
        f"binary(coalesce({quoted(name)}, ''))" for name in columns
    )
    return F.expr(f"concat({concat_args})")


def parse_record_key(key_col: str) -> Column:
    """Split a :func:`record_key` back into an array of values, with null for empty strings."""
    # Latin-1 maps bytes to characters one-to-one, so the key can be split as a string.
    parts = F.split(F.decode(key_col, "ISO-8859-1"), "\xff")
    return F.transform(
        parts,
        lambda part: F.when(part != "", F.encode(part, "ISO-8859-1").cast("string")),
    )


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a seeded 64-bit hash of columns of any type. Unlike ``xxhash64``, it is sensitive to null positions."""
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return F.expr(f"xxhash64({seed:d}, {hash_args})")


def exceeds_percent(count: Column, total: Column, percent: int | Column) -> Column:
    """Check whether ``count`` is strictly more than ``percent`` of ``total``, using exact integer arithmetic."""
    return count * 100 > total * percent
