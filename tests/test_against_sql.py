"""Compare every job expressible in SQL with its reference query on realistic, dirty, extreme and empty tables."""

import pytest

from latebird.plans import (
    delays,
    delays_sql,
    features,
    features_sql,
    history,
    history_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    processing,
    processing_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    validation,
    validation_sql,
)
from latebird.streaming import ingest, ingest_sql, monitoring, monitoring_sql
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    delays.delay_box_by_weekday: delays_sql.BOX_BY_WEEKDAY,
    delays.delay_by_carrier_weekday: delays_sql.DELAY_BY_CARRIER_WEEKDAY,
    delays.delay_by_factor: delays_sql.DELAY_BY_FACTOR,
    delays.delay_by_route: delays_sql.DELAY_BY_ROUTE,
    delays.delay_outlier_flights: delays_sql.OUTLIER_FLIGHTS,
    delays.delay_scatter_bins: delays_sql.SCATTER_BINS,
    delays.factor_strength: delays_sql.FACTOR_STRENGTH,
    delays.worst_delays: delays_sql.WORST_DELAYS,
    features.assemble_numeric_features: features_sql.NUMERIC_FEATURES,
    features.index_categories: features_sql.CATEGORY_INDEXES,
    features.one_hot_features: features_sql.ONE_HOT_VECTORS,
    history.archive_as_bzip2: history_sql.ARCHIVED_FLIGHTS,
    history.merge_reports_into_history: history_sql.MERGED_HISTORY,
    history.write_monthly_table: history_sql.MONTHLY_COUNTS,
    ingest.stream_current_flights: ingest_sql.CURRENT_FLIGHTS,
    ingest.stream_process_flights: ingest_sql.PROCESSED_REPORTS,
    intake.check_run_requests: intake_sql.RUN_REQUEST_OUTCOMES,
    monitoring.stream_delay_by_carrier_day: monitoring_sql.DAILY_CARRIER_DELAYS,
    monitoring.stream_missing_value_monitor: monitoring_sql.WINDOWED_MISSING_VALUES,
    preparation.impute_text_mode: preparation_sql.IMPUTED_CODES,
    preparation.overnight_flights: preparation_sql.OVERNIGHT_FLIGHTS,
    preparation.split_columns_by_type: preparation_sql.COLUMNS_BY_TYPE,
    processing.cleaning_funnel: processing_sql.CLEANING_FUNNEL,
    processing.duplicate_flights: processing_sql.DUPLICATE_FLIGHTS,
    processing.process_flights: processing_sql.PROCESSED_FLIGHTS,
    profiles.column_cardinality: profiles_sql.COLUMN_CARDINALITY,
    profiles.compare_target_correlations: profiles_sql.TARGET_CORRELATION_COMPARISON,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    profiles.numeric_column_summary: profiles_sql.NUMERIC_SUMMARY,
    profiles.shared_flight_numbers: profiles_sql.SHARED_FLIGHT_NUMBERS,
    profiles.target_correlation_ranking: profiles_sql.TARGET_CORRELATION_RANKING,
    quality.cancelled_flight_check: quality_sql.CANCELLED_FLIGHT_COUNTS,
    quality.drop_sparse_columns: quality_sql.SPARSE_COLUMN_DECISIONS,
    quality.missing_value_study: quality_sql.MISSING_VALUES,
    quality.sparse_rows: quality_sql.SPARSE_ROWS,
    quality.timestamp_failure_audit: quality_sql.TIMESTAMP_FAILURES,
    quality.unreadable_number_report: quality_sql.UNPARSEABLE_NUMBERS,
    quality.yearly_column_drift: quality_sql.YEARLY_DRIFT,
    validation.baseline_error_metrics: validation_sql.BASELINE_ERRORS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, any_data_dir, job):
    assert_matches_sql(job(spark, any_data_dir), any_data_dir, REFERENCE_SQL[job])
