"""DuckDB SQL equivalents of the ``quality`` plans."""

from latebird.plans.preparation_sql import COMPLETED, FLIGHT_DATE
from latebird.plans.processing_sql import (
    CODE_EXPR,
    INTEGER,
    format_each,
    typed_subquery,
    union,
)
from latebird.record import FEATURES, LABEL, NUMERIC_COLUMNS, PERMITTED_COLUMNS

MISSING_VALUES = f"""
WITH typed AS {typed_subquery("flights")},
cells AS ({union("SELECT '{}' AS column_name, {} IS NULL AS gap, cancelled, arrdelay FROM typed", PERMITTED_COLUMNS)}),
counts AS (
    SELECT column_name, count(gap) AS n_rows, count(*) FILTER (gap) AS null_count,
           count(*) FILTER (gap AND cancelled = 1) AS cancelled_nulls,
           count(*) FILTER (gap AND cancelled = 0 AND arrdelay IS NOT NULL) AS remaining_nulls
    FROM (VALUES {format_each("('{}')", PERMITTED_COLUMNS)}) names(column_name) LEFT JOIN cells USING (column_name) GROUP BY 1)
SELECT column_name, null_count, null_count > 0 AS has_null, null_count / NULLIF(n_rows, 0) AS null_share,
       null_count > 0.9 * n_rows AS is_sparse, cancelled_nulls,
       cancelled_nulls / NULLIF(null_count, 0) AS cancelled_share, remaining_nulls
FROM counts"""

_INTEGER_PARSE_STATS = f"""
WITH cells AS (SELECT {CODE_EXPR} AS text, {INTEGER} AS number FROM flights)
SELECT '{{}}' AS column_name, count(*) - count(text) AS n_missing, count(number) AS n_integer,
       count(text) - count(number) AS n_unreadable, n_unreadable / NULLIF(count(text), 0) AS unreadable_share,
       (SELECT text FROM cells WHERE text IS NOT NULL AND number IS NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_unreadable
FROM cells"""

UNPARSEABLE_NUMBERS = union(_INTEGER_PARSE_STATS, NUMERIC_COLUMNS)

SPARSE_COLUMN_DECISIONS = f"""
WITH typed AS {typed_subquery("old_flights")},
counts(column_name, n_rows, null_count) AS (
    {union("SELECT '{}', count(*), count(*) FILTER ({} IS NULL) FROM typed", PERMITTED_COLUMNS)})
SELECT threshold_percent, column_name, null_count, null_count / NULLIF(n_rows, 0) AS null_share,
       null_count * 100 > threshold_percent * n_rows AS dropped
FROM (SELECT unnest([80, 90]) AS threshold_percent, * FROM counts)"""

SPARSE_ROWS = f"""
SELECT {format_each("{}", PERMITTED_COLUMNS)}, ({format_each("({} IS NULL)::INTEGER", PERMITTED_COLUMNS, " + ")}) / 19 AS null_share
FROM {typed_subquery("flights")} WHERE null_share > 0.9"""

_CANCELLATIONS = f"""
SELECT '{{}}' AS source, count(*) AS n_rows, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (cancelled = 0) AS n_not_cancelled, n_rows - n_cancelled - n_not_cancelled AS n_unknown,
       count(arrdelay) FILTER (cancelled = 1) AS cancelled_with_delay,
       count(*) FILTER (cancelled = 0 AND arrdelay IS NULL) AS not_cancelled_without_delay,
       cancelled_with_delay = 0 AS assumption_holds
FROM {typed_subquery("{}")}"""

CANCELLED_FLIGHT_COUNTS = union(_CANCELLATIONS, ["flights", "old_flights"])

_OUTCOMES = f"""
SELECT '{{}}' AS clock_column,
       CASE WHEN year IS NULL OR month IS NULL OR dayofmonth IS NULL OR {{}} IS NULL THEN 'missing_value'
            WHEN ({FLIGHT_DATE}) IS NULL THEN 'bad_date'
            WHEN {{}} = 2400 THEN 'midnight_2400'
            WHEN {{}} < 0 OR {{}} // 100 > 23 OR {{}} % 100 > 59 THEN 'bad_clock'
            ELSE 'ok' END AS outcome
FROM completed"""

TIMESTAMP_FAILURES = f"""
WITH completed AS {COMPLETED}
SELECT clock_column, outcome, count(*) AS n_rows, count(*) / (SELECT count(*) FROM completed) AS share
FROM ({union(_OUTCOMES, ["deptime", "crsdeptime"])}) GROUP BY 1, 2"""

YEARLY_DRIFT = f"""
WITH flown AS (
    SELECT * FROM {typed_subquery("(FROM flights UNION ALL FROM old_flights)")} WHERE cancelled = 0 AND year IS NOT NULL)
SELECT year, column_name, count(*) AS n_rows, 1 - count(x) / count(*) AS null_share,
       count(x) < 0.2 * count(*) AS too_sparse, avg(x) AS mean, stddev_samp(x) AS stddev,
       avg(x) - lag(avg(x)) OVER (PARTITION BY column_name ORDER BY year) AS mean_change
FROM ({union("SELECT year, '{}' AS column_name, {} AS x FROM flown", [LABEL, *FEATURES])}) GROUP BY 1, 2"""
