"""DuckDB SQL equivalents of the ``history`` jobs."""

from latebird.plans.processing_sql import format_each, typed_subquery
from latebird.record import COLUMNS, FLIGHT_KEY

KEY = format_each("{}", FLIGHT_KEY)

DISTINCT_REPORTS = typed_subquery("(SELECT DISTINCT * FROM flight_reports)")

WINNING_REPORTS = f"""(
SELECT *, count(*) OVER (PARTITION BY {KEY}) AS n_reports
FROM {DISTINCT_REPORTS} WHERE {format_each("{} IS NOT NULL", FLIGHT_KEY, " AND ")}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY reported_at DESC, report_id DESC) = 1)"""

ARCHIVED_FLIGHTS = (
    f"""SELECT {format_each("NULLIF({}, '') AS {}", COLUMNS)} FROM flights"""
)

MONTHLY_COUNTS = f"""
SELECT year, month, count(*) AS n_rows, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(arrdelay) AS n_known, sum(arrdelay)::BIGINT AS sum_arrdelay
FROM {typed_subquery("(FROM flights UNION ALL FROM old_flights)")}
WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 GROUP BY ALL"""

MERGED_HISTORY = f"""
WITH winners AS {WINNING_REPORTS}
SELECT {KEY}, deptime, depdelay, taxiout, arrdelay, cancelled, report_id FROM winners
UNION ALL
SELECT {KEY}, deptime, depdelay, taxiout, arrdelay, cancelled, NULL
FROM {typed_subquery("flights")} ANTI JOIN winners USING ({KEY})"""
