"""Compare the model diagnostics with NumPy results computed on the same rows."""

import math

import numpy as np
import pytest

from latebird.plans import diagnostics, training, validation
from latebird.plans.explanation import CANDIDATE_FEATURES
from latebird.plans.preparation_sql import COMPLETED
from latebird.record import FEATURES
from latebird.sources.tables import read_table
from tests.samples import random_flights, write_tables
from tests.support import (
    assert_same_rows,
    build_design_matrix,
    fit,
    group,
    least_squares_rmse,
    compute_residuals,
    root_mean_square,
    sql_rows,
    table_rows,
    typed_row,
)


@pytest.fixture(scope="module")
def split(spark, dirty):
    """Return the training rows and test rows, with predictions from the tuned linear model."""
    subsets = group(validation.holdout_predictions(spark, dirty).collect(), "subset")
    return subsets["train",], subsets["test",]


def test_learning_curve_ends_at_full_training_set_fit(spark, dirty, split):
    train, test = split
    curve = diagnostics.learning_curve(spark, dirty).orderBy("train_share").collect()
    assert len(curve) >= 4
    for point in curve:
        expected_size = point.train_share * len(train)
        assert abs(point.n_train - expected_size) <= 4 * math.sqrt(expected_size) + 1
    expected_rmses = least_squares_rmse(train), root_mean_square(
        compute_residuals(test, fit(train))
    )
    assert_same_rows(curve[-1:], [(1.0, len(train), *expected_rmses)])


def test_vif_matches_inverse_correlation_matrix_diagonal(spark, data_dir):
    rows = [
        row
        for row in sql_rows(data_dir, COMPLETED)
        if None not in map(row.get, CANDIDATE_FEATURES)
    ]
    vifs = np.linalg.inv(
        np.corrcoef(build_design_matrix(rows, CANDIDATE_FEATURES)[:, 1:].T)
    ).diagonal()
    expected = [
        (name, len(rows), 1 - 1 / vif, vif)
        for name, vif in zip(CANDIDATE_FEATURES, vifs)
    ]
    assert_same_rows(diagnostics.feature_collinearity(spark, data_dir), expected)


def test_vif_is_null_for_constant_and_collinear_features(spark, tmp_path):
    flights = [
        row | {"crsdeptime": row["deptime"]} for row in random_flights(60, month=5)
    ]
    report_df = diagnostics.feature_collinearity(
        spark, write_tables(tmp_path, flights=flights)
    )
    assert_same_rows(
        report_df.filter("variance_inflation IS NULL").select(
            "feature", "explained_share"
        ),
        [("month", None), ("deptime", 1.0), ("crsdeptime", 1.0)],
    )


def test_prediction_intervals_are_fitted_on_train_and_evaluated_on_test(
    spark, dirty, split
):
    train, test = (group(rows, "uniquecarrier") for rows in split)
    expected = []
    for carrier in train.keys() - {(None,)}:
        low, high = np.quantile(
            [round(row.residual) for row in train[carrier]], [0.125, 0.875]
        )
        covered = [low <= round(row.residual) <= high for row in test.get(carrier, [])]
        expected.append(
            (
                *carrier,
                len(train[carrier]),
                low,
                high,
                len(covered),
                np.mean(covered) if covered else None,
            )
        )
    assert_same_rows(
        diagnostics.prediction_intervals(spark, dirty, level=0.75), expected
    )


def test_prediction_intervals_cover_about_90_percent_of_test_rows(spark, realistic):
    intervals_df = diagnostics.prediction_intervals(spark, realistic)
    assert (
        0.88
        <= intervals_df.selectExpr("sum(coverage * n_test) / sum(n_test)").first()[0]
        <= 0.93
    )


def test_alert_metrics_are_computed_on_test_rows(spark, dirty, split):
    _, test = split
    is_late = np.array([row.arrdelay >= 15 for row in test])
    expected = []
    for threshold in diagnostics.ALERT_MINUTES:
        has_alert = np.array([row.prediction >= threshold for row in test])
        counts = map(
            int,
            (len(test), is_late.sum(), has_alert.sum(), (is_late & has_alert).sum()),
        )
        expected.append(
            (threshold, *counts, is_late[has_alert].mean(), has_alert[is_late].mean())
        )
    assert_same_rows(diagnostics.late_arrival_alerts(spark, dirty), expected)


def test_feature_shift_matches_kolmogorov_smirnov_statistic(spark, any_data_dir):
    typed = [
        row | {"taxiout": row["taxiout"] or 0}
        for row in map(typed_row, table_rows(any_data_dir, "departures"))
    ]
    departures = [
        row
        for row in typed
        if row["cancelled"] == 0 and None not in map(row.get, FEATURES)
    ]
    train = (
        validation.holdout_predictions(spark, any_data_dir)
        .filter("subset = 'train'")
        .collect()
    )
    expected = []
    for name in FEATURES:
        old, new = (
            np.sort([row[name] for row in rows]) for rows in (train, departures)
        )
        stats = [None] * 3
        if train:
            values = np.union1d(old, new)
            cdf_diffs = old.searchsorted(values, "right") / len(old) - new.searchsorted(
                values, "right"
            ) / len(new)
            stats = [old.mean(), new.mean(), abs(cdf_diffs).max()]
        expected.append((name, len(old), len(new), *stats))
    assert_same_rows(diagnostics.departure_feature_shift(spark, any_data_dir), expected)


def test_feature_shift_baseline_count_matches_linear_training_count(
    spark, dirty, tmp_path
):
    report_df = training.train(
        read_table(spark, dirty, "flights"), "linear_regression", str(tmp_path)
    )
    shifts = diagnostics.departure_feature_shift(spark, dirty).collect()
    assert {row.n_old for row in shifts} == {report_df.first().n_train}
