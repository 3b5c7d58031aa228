"""DuckDB SQL equivalents of the ``preparation`` plans."""

from latebird.plans.processing_sql import format_each, typed_subquery, union
from latebird.record import (
    DESCRIPTIVE_COLUMNS,
    DESCRIPTIVE_CATEGORICAL_COLUMNS,
    DESCRIPTIVE_NUMERIC_COLUMNS,
    FLIGHT_KEY,
)

TYPED_FLIGHTS = f"SELECT * FROM {typed_subquery('flights')}"

COMPLETED = f"(SELECT {format_each('{}', DESCRIPTIVE_COLUMNS)} FROM {typed_subquery('flights')} WHERE cancelled = 0 AND arrdelay IS NOT NULL)"

FLIGHT_DATE = """
CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth BETWEEN 1 AND 31
     THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) END"""

_TIMESTAMP = f"""
CASE WHEN {{}} >= 0 AND {{}} // 100 <= 23 AND {{}} % 100 <= 59
     THEN ({FLIGHT_DATE})::TIMESTAMP + to_hours({{}} // 100) + to_minutes({{}} % 100) END"""

PREPARED_FLIGHTS = f"""
SELECT *, {format_each(_TIMESTAMP, ["deptime"])} AS depts, {format_each(_TIMESTAMP, ["crsdeptime"])} AS csrdepts
FROM {COMPLETED}"""

OVERNIGHT_FLIGHTS = f"""
SELECT {format_each("{}", FLIGHT_KEY)}, crsdeptime, crsarrtime,
       NULLIF({FLIGHT_DATE}, DATE '9999-12-31') + 1 AS arrival_date
FROM {COMPLETED} WHERE crsarrtime < crsdeptime"""

_MODE = "(SELECT {} FROM completed WHERE {} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"

IMPUTED_CODES = f"""
WITH completed AS {COMPLETED}
SELECT year, month, dayofmonth, flightnum, {format_each("coalesce(c.{}, " + _MODE + ") AS {}", DESCRIPTIVE_CATEGORICAL_COLUMNS)},
       {format_each("(c.{} IS NULL AND " + _MODE + " IS NOT NULL)::INTEGER", DESCRIPTIVE_CATEGORICAL_COLUMNS, " + ")} AS n_filled
FROM completed c"""

COLUMNS_BY_TYPE = f"""
WITH prepared AS ({PREPARED_FLIGHTS})
SELECT * FROM (
    {union("SELECT '{}', 'categorical', count(*), count({}) FROM prepared", DESCRIPTIVE_CATEGORICAL_COLUMNS)}
    UNION ALL
    {union("SELECT '{}', 'numerical', count(*), count({}) FROM prepared", [*DESCRIPTIVE_NUMERIC_COLUMNS, "depts", "csrdepts"])}
) t(column_name, table_name, n_rows, n_known)"""
