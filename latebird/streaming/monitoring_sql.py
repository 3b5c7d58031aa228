"""DuckDB SQL equivalents of the streams in ``monitoring``, computed in batch over the full feed."""

from latebird.plans.history_sql import DISTINCT_REPORTS
from latebird.plans.processing_sql import union
from latebird.record import FEATURES, LABEL

_CLOSED = f"(SELECT * FROM {DISTINCT_REPORTS} WHERE stage = 'closed' AND cancelled = 0)"

DAILY_CARRIER_DELAYS = f"""
SELECT reported_at::DATE AS report_date, uniquecarrier, count(*) AS n, avg(arrdelay) AS mean,
       stddev_samp(arrdelay) AS stddev, stddev_samp(arrdelay) / sqrt(count(*)) AS std_error,
       avg(arrdelay::BIGINT - depdelay) AS mean_resdelay
FROM {_CLOSED} WHERE arrdelay IS NOT NULL AND uniquecarrier IS NOT NULL GROUP BY ALL"""

WINDOWED_MISSING_VALUES = f"""
WITH windowed AS (
    SELECT *, date_trunc('day', received_at)::TIMESTAMP
              + to_hours(hour(received_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM {_CLOSED})
SELECT window_start, column_name, count(*) AS n_reports, count(*) FILTER (x IS NULL) AS null_count,
       null_count / n_reports AS null_share, null_count > 0.8 * n_reports AS too_sparse
FROM ({union("SELECT window_start, '{}' AS column_name, {} AS x FROM windowed", [LABEL, *FEATURES])})
GROUP BY 1, 2"""
