"""DuckDB SQL equivalents of the ``processing`` plans, plus fragments shared by the other SQL modules."""

from collections.abc import Iterable

from latebird.record import (
    CATEGORICAL_COLUMNS,
    LEAKAGE_COLUMNS,
    NUMERIC_COLUMNS,
    PERMITTED_COLUMNS,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``{}``, and join the results."""
    return separator.join(template.replace("{}", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """Render one query per name with :func:`format_each` and combine them with ``UNION ALL``."""
    return format_each(f"({template})", names, " UNION ALL ")


INTEGER = r"TRY_CAST(regexp_extract({}, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS INTEGER)"
CODE_EXPR = "NULLIF(NULLIF({}, ''), 'NA')"


def typed_subquery(table: str) -> str:
    """Build a subquery that casts the table's flight columns to their types."""
    return f"(SELECT * REPLACE ({format_each(INTEGER + ' AS {}', NUMERIC_COLUMNS)}, {format_each(CODE_EXPR + ' AS {}', CATEGORICAL_COLUMNS)}) FROM {table})"


def distinct_records_subquery(table: str) -> str:
    """Build a subquery that deduplicates on the permitted columns as strings, then casts numeric ones to integers."""
    string_exprs = format_each("NULLIF({}, '') AS {}", PERMITTED_COLUMNS)
    integer_exprs = format_each(
        INTEGER + " AS {}",
        (name for name in PERMITTED_COLUMNS if name in NUMERIC_COLUMNS),
    )
    return f"(SELECT * REPLACE ({integer_exprs}) FROM (SELECT DISTINCT {string_exprs} FROM {table}))"


def processed_query(table: str) -> str:
    """Build the query that preprocesses a table of raw records for training."""
    return f"""
SELECT deptime, crsarrtime, uniquecarrier, arrdelay, depdelay, coalesce(taxiout, 0) AS taxiout,
       floor(deptime / 100)::BIGINT AS procdeptime, floor(crsarrtime / 100)::BIGINT AS procarrtime
FROM {distinct_records_subquery(table)}
WHERE cancelled = 0 AND arrdelay IS NOT NULL"""


PROCESSED_FLIGHTS = processed_query("flights")

MODEL_ROWS = f"""(
SELECT * FROM ({PROCESSED_FLIGHTS})
WHERE depdelay IS NOT NULL AND deptime IS NOT NULL AND crsarrtime IS NOT NULL)"""

DUPLICATE_FLIGHTS = f"""
SELECT {format_each("NULLIF({}, '') AS {}", PERMITTED_COLUMNS)},
       count(*) AS n_copies, count(DISTINCT [{format_each("coalesce({}, '')", LEAKAGE_COLUMNS)}]) AS n_variants
FROM flights GROUP BY ALL HAVING count(*) > 1"""

_FUNNEL = f"""
WITH records AS {distinct_records_subquery("{}")},
flown AS (SELECT * FROM records WHERE cancelled = 0),
landed AS (SELECT * FROM flown WHERE arrdelay IS NOT NULL),
steps(step, step_name, rows_left) AS (
    SELECT 1, 'raw', count(*) FROM {{}}
    UNION ALL SELECT 2, 'distinct', count(*) FROM records
    UNION ALL SELECT 3, 'not_cancelled', count(*) FROM flown
    UNION ALL SELECT 4, 'known_target', count(*) FROM landed
    UNION ALL SELECT 5, 'complete_features', count(*) FROM landed
              WHERE depdelay IS NOT NULL AND deptime IS NOT NULL AND crsarrtime IS NOT NULL)
SELECT '{{}}' AS source, *, coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_lost FROM steps"""

CLEANING_FUNNEL = union(_FUNNEL, ["flights", "old_flights"])
