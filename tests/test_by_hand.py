"""Hand-computed test cases on synthetic flights, so that no job is verified only by its reference SQL."""

from datetime import date, datetime
from math import sqrt

import pytest

from latebird.plans import (
    delays,
    features,
    history,
    preparation,
    processing,
    profiles,
    quality,
    validation,
)
from latebird.record import COLUMNS
from latebird.streaming import ingest, monitoring
from tests.samples import flight, make_report, write_tables
from tests.support import assert_same_rows

# The default flight is QA 1423 from QHB to ZPC on Thursday, 3 January 2008, departing at 10:10 and due at 12:00.
A = flight(arrdelay=10, depdelay=0)
FLIGHT_A_DUPLICATE = flight(arrdelay=10, depdelay=0, taxiin=9)
FLIGHT_B = flight(
    arrdelay=40,
    depdelay=20,
    taxiout="NA",
    deptime=2400,
    crsdeptime=2300,
    crsarrtime=100,
    tailnum="NA",
)
C = flight(
    arrdelay="-20",
    depdelay=" -10",
    uniquecarrier="ZB",
    dest="XDN",
    dayofweek=5,
    deptime=5,
    year=2007,
)
D = flight(
    arrdelay=60,
    depdelay="12.5",
    uniquecarrier="ZB",
    origin="XDN",
    dayofweek=5,
    month=2,
    dayofmonth=30,
)
CANCELLED = flight(cancelled=1, arrdelay=3)
DIVERTED = flight(arrdelay="NA")
BLANK = dict.fromkeys(COLUMNS) | {"origin": " "}

REPORTS = [
    make_report(3, "closed", 120, arrdelay=30),
    make_report(1, "departed", 0, late=500, arrdelay="NA"),
    make_report(3, "closed", 120, arrdelay=30),
    make_report(4, "corrected", 120, arrdelay=35, flightnum="01423"),
    make_report(5, "closed", 300, arrdelay=10, flightnum=7, depdelay="NA", taxiout=""),
    make_report(6, "departed", 0, dest="NA"),
]

# Maps each job to (row filter, columns to select, expected rows).
CASES = {
    processing.process_flights: (
        "true",
        "*",
        [
            (1010, 1200, "QA", 10, 0, 15, 10, 12),
            (2400, 100, "QA", 40, 20, 0, 24, 1),
            (5, 1200, "ZB", -20, -10, 15, 0, 12),
            (1010, 1200, "ZB", 60, None, 15, 10, 12),
        ],
    ),
    processing.cleaning_funnel: (
        "source = 'flights'",
        "step rows_left rows_lost",
        [(1, 8, 0), (2, 7, 1), (3, 5, 2), (4, 4, 1), (5, 3, 1)],
    ),
    processing.duplicate_flights: (
        "true",
        "arrdelay cancellationcode n_copies n_variants",
        [("10", None, 2, 2)],
    ),
    features.assemble_numeric_features: (
        "true",
        "*",
        [
            ([0.0, 15.0, 1010.0, 1200.0], 10.0),
            ([20.0, 0.0, 2400.0, 100.0], 40.0),
            ([-10.0, 15.0, 5.0, 1200.0], -20.0),
        ],
    ),
    # Vector layout: 2 numeric features, 24 departure hours from index 2, 12 arrival hours from index 26, QA at 38.
    features.one_hot_features: (
        "true",
        "arrdelay vector_size vector_indices vector_values",
        [
            (10, 39, [1, 12, 38], [15.0, 1.0, 1.0]),
            (40, 39, [0, 27, 38], [20.0, 1.0, 1.0]),
            (-20, 39, [0, 1, 2], [-10.0, 15.0, 1.0]),
        ],
    ),
    features.index_categories: (
        "true",
        "uniquecarrier_idx tailnum_idx origin_idx dest_idx",
        [(0, 0, 0, 0), (0, 0, 0, 0), (0, None, 0, 0), (1, 0, 0, 1), (1, 0, 1, 0)],
    ),
    # The five completed flights have arrdelay 10, 10, 40, -20 and 60: mean 20, total sum of squares 3,800.
    # The first four have resdelay 10, 10, 20 and -10: mean 7.5, total sum of squares 475.
    delays.factor_strength: (
        "factor IN ('origin', 'dest')",
        "*",
        [
            ("origin", "arrdelay", 5, 2, 2000 / 3800),
            ("origin", "resdelay", 4, 1, 0.0),
            ("dest", "arrdelay", 5, 2, 2000 / 3800),
            ("dest", "resdelay", 4, 2, (475 - 200 / 3) / 475),
        ],
    ),
    delays.delay_by_route: (
        "measure = 'arrdelay' OR origin = 'XDN'",
        "*",
        [
            ("QHB", "ZPC", "arrdelay", 3, 20.0, sqrt(300), 10.0, 10.0),
            ("QHB", "XDN", "arrdelay", 1, -20.0, None, None, 10.0),
            ("XDN", "ZPC", "arrdelay", 1, 60.0, None, None, 60.0),
            ("XDN", "ZPC", "resdelay", 0, None, None, None, None),
        ],
    ),
    delays.delay_by_carrier_weekday: (
        "true",
        "uniquecarrier dayofweek measure n mean std_error",
        [
            ("QA", 4, "arrdelay", 3, 20.0, 10.0),
            ("QA", 4, "resdelay", 3, 40 / 3, 10 / 3),
            ("ZB", 5, "arrdelay", 2, 20.0, 40.0),
            ("ZB", 5, "resdelay", 1, -10.0, None),
        ],
    ),
    delays.delay_by_factor: (
        "factor = 'dephour' AND measure = 'arrdelay'",
        "level n mean stddev",
        [("10", 4, 15.0, sqrt(1100)), ("23", 1, 40.0, None)],
    ),
    delays.delay_box_by_weekday: (
        "true",
        "*",
        [
            (4, 3, 10.0, 10.0, 25.0, 10, 40, 0, 0),
            (5, 2, 0.0, 20.0, 40.0, -20, 60, 0, 0),
        ],
    ),
    # The quartiles at QHB are 2.5 and 17.5, so -20 and 40 lie exactly on the 1.5 * IQR fences.
    delays.delay_outlier_flights: ("true", "*", []),
    delays.delay_scatter_bins: (
        "x_name = 'depdelay'",
        "x_low y_low n mean_y",
        [(0, 10, 2, 10.0), (20, 40, 1, 40.0), (-10, -20, 1, -20.0)],
    ),
    delays.worst_delays: (
        "true",
        "row_position arrdelay resdelay",
        [(1, 60, None), (2, 40, 20), (3, 10, 10), (4, 10, 10), (5, -20, -10)],
    ),
    # The three model rows have arrdelay 10, 40 and -20, and depdelay 0, 20 and -10.
    validation.baseline_error_metrics: (
        "true",
        "*",
        [
            ("on_time", 3, sqrt(700), 70 / 3, -1 / 6),
            ("overall_mean", 3, sqrt(600), 20.0, 0.0),
            ("departure_delay", 3, sqrt(200), 40 / 3, 2 / 3),
            ("carrier_residual", 3, sqrt(50 / 3), 10 / 3, 35 / 36),
        ],
    ),
    quality.yearly_column_drift: (
        "column_name = 'arrdelay'",
        "year n_rows null_share too_sparse mean stddev mean_change",
        [
            (1990, 10, 0.9, True, 5.0, None, None),
            (2007, 1, 0.0, False, -20.0, None, -25.0),
        ]
        + [(2008, 5, 0.2, False, 30.0, sqrt(600), 50.0)],
    ),
    quality.cancelled_flight_check: (
        "true",
        "*",
        [
            ("flights", 8, 1, 6, 1, 1, 1, False),
            ("old_flights", 10, 0, 10, 0, 0, 9, True),
        ],
    ),
    quality.drop_sparse_columns: (
        "dropped",
        "threshold_percent column_name null_count",
        [
            (80, "arrdelay", 9),
            (80, "cancellationcode", 10),
            (90, "cancellationcode", 10),
        ],
    ),
    quality.missing_value_study: (
        "column_name IN ('origin', 'depdelay', 'cancellationcode')",
        "*",
        [
            ("origin", 0, False, 0.0, False, 0, None, 0),
            ("depdelay", 2, True, 0.25, False, 0, 0.0, 1),
            ("cancellationcode", 8, True, 1.0, True, 1, 0.125, 5),
        ],
    ),
    quality.sparse_rows: ("true", "origin null_share", [(" ", 18 / 19)]),
    quality.timestamp_failure_audit: (
        "clock_column = 'deptime'",
        "outcome n_rows share",
        [("ok", 3, 0.6), ("midnight_2400", 1, 0.2), ("bad_date", 1, 0.2)],
    ),
    quality.unreadable_number_report: (
        "n_unreadable > 0",
        "*",
        [("depdelay", 1, 6, 1, 1 / 7, "12.5")],
    ),
    preparation.impute_text_mode: ("n_filled > 0", "tailnum n_filled", [("T1", 1)]),
    preparation.overnight_flights: (
        "true",
        "crsdeptime crsarrtime arrival_date",
        [(2300, 100, date(2008, 1, 4))],
    ),
    preparation.split_columns_by_type: (
        "column_name IN ('tailnum', 'depts')",
        "*",
        [("tailnum", "categorical", 5, 4), ("depts", "numerical", 5, 3)],
    ),
    profiles.column_cardinality: (
        "column_name IN ('tailnum', 'arrdelay', 'depts')",
        "*",
        [("tailnum", 4, 2), ("arrdelay", 5, 4), ("depts", 3, 3)],
    ),
    profiles.numeric_column_summary: (
        "column_name = 'depdelay'",
        "*",
        [("depdelay", 4, 2.5, sqrt(475 / 3), -10, -2.5, 0.0, 5.0, 20)],
    ),
    profiles.shared_flight_numbers: ("true", "*", [(1423, 2, 3, 7, "QA")]),
    profiles.correlation_matrix: (
        "column_a = 'arrdelay' AND column_b IN ('depdelay', 'distance')",
        "column_b n_pairs correlation",
        [("depdelay", 4, 900 / sqrt(475 * 1800)), ("distance", 5, None)],
    ),
    profiles.target_correlation_ranking: (
        "row_position IN (1, 9, 10)",
        "column_name correlation row_position",
        [
            ("crsarrtime", -20 / sqrt(0.8 * 3800), 1),
            ("arrdelay", 1.0, 9),
            ("crselapsedtime", None, 10),
        ],
    ),
    # The cancelled flight adds the (depdelay, arrdelay) pair (10, 3) to corr_full.
    profiles.compare_target_correlations: (
        "column_name = 'depdelay'",
        "corr_prepared corr_full",
        [(900 / sqrt(475 * 1800), 858 / sqrt(520 * 1839.2))],
    ),
    history.write_monthly_table: (
        "true",
        "*",
        [
            (1990, 1, 10, 0, 1, 5),
            (2007, 1, 1, 0, 1, -20),
            (2008, 1, 5, 1, 4, 63),
            (2008, 2, 1, 0, 1, 60),
        ],
    ),
    history.merge_reports_into_history: (
        "true",
        "flightnum arrdelay report_id",
        [
            (1423, 35, 4),
            (7, 10, 5),
            (1423, -20, None),
            (1423, 60, None),
            (None, None, None),
        ],
    ),
    ingest.stream_current_flights: (
        "true",
        "flightnum report_id stage arrdelay n_reports",
        [(1423, 4, "corrected", 35, 3), (7, 5, "closed", 10, 1)],
    ),
    ingest.stream_process_flights: (
        "true",
        "arrdelay depdelay taxiout",
        [(30, 10, 15), (10, None, 0)],
    ),
    monitoring.stream_delay_by_carrier_day: (
        "true",
        "*",
        [(date(2009, 3, 7), "QA", 2, 20.0, sqrt(200), 10.0, 20.0)],
    ),
    monitoring.stream_missing_value_monitor: (
        "column_name = 'taxiout'",
        "window_start n_reports null_share too_sparse",
        [
            (datetime(2009, 3, day, hour), 2, 0.5, False)
            for day, hour in ((6, 6), (6, 12), (6, 18), (7, 0))
        ],
    ),
}


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        flights=[A, FLIGHT_A_DUPLICATE, FLIGHT_B, C, D, CANCELLED, DIVERTED, BLANK],
        old_flights=[flight(year=1990, arrdelay=delay) for delay in [5, *["NA"] * 9]],
        flight_reports=REPORTS,
    )


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(spark, small, job):
    condition, columns, expected = CASES[job]
    assert_same_rows(
        job(spark, small).filter(condition).select(columns.split()), expected
    )


def test_delay_just_outside_iqr_fence_is_outlier(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flights=[flight(arrdelay=delay) for delay in (-6, 10, 15, 20, 36)]
    )
    outliers_df = delays.delay_outlier_flights(spark, data_dir).select(
        "arrdelay", "side", "fence"
    )
    assert_same_rows(outliers_df, [(-6, "low", -5.0), (36, "high", 35.0)])
