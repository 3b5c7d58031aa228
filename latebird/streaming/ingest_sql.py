"""DuckDB SQL equivalents of the report streams in ``ingest``, computed in batch over the full feed."""

from latebird.plans.history_sql import KEY, WINNING_REPORTS
from latebird.plans.processing_sql import processed_query

PROCESSED_REPORTS = processed_query(
    "(SELECT * FROM flight_reports WHERE stage = 'closed')"
)

CURRENT_FLIGHTS = f"""
SELECT {KEY}, report_id, reported_at, stage, depdelay, taxiout, arrdelay, cancelled, n_reports
FROM {WINNING_REPORTS}"""
