"""Tests for saved model inspection and validation, checked against NumPy results on the same rows."""

import numpy as np
import pytest

from latebird.models.algorithms import ALGORITHMS, LINEAR
from latebird.models.store import load_model, save_models
from latebird.plans.processing import materialize_model_rows
from latebird.plans.saved_models import inspect_linear_model, validate_on_delivery
from latebird.plans.training import train, tune_all
from latebird.record import FEATURES, LABEL, typed_schema
from latebird.sources.tables import read_table, create_small_dataframe
from tests.samples import random_flights, write_tables
from tests.support import (
    assert_same_rows,
    iter_data_lines,
    get_labels,
    least_squares_rmse,
    compute_residuals,
    root_mean_square,
    sql_model_rows,
)


@pytest.fixture(scope="module")
def model_dir(spark, dirty, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("models"))
    save_models(
        spark,
        tune_all(materialize_model_rows(read_table(spark, dirty, "flights"))),
        output_dir,
    )
    return output_dir


def test_coefficients_reproduce_rmse_and_model_uses_best_regularization(
    spark, data_dir, tmp_path
):
    flights_df = read_table(spark, data_dir, "flights")
    rows = sql_model_rows(data_dir)
    best = train(flights_df, LINEAR, str(tmp_path)).filter("is_best").first()
    terms = inspect_linear_model(flights_df, str(tmp_path)).collect()
    assert [row.term for row in terms] == ["intercept", *FEATURES]
    rmse = root_mean_square(
        compute_residuals(rows, np.array([row.coefficient for row in terms]))
    )
    expected_summary = (best.reg_param, best.elastic_net, best.cv_rmse, len(rows), rmse)
    assert_same_rows([row[2:] for row in terms], [expected_summary] * 5)
    assert 1 <= rmse / least_squares_rmse(rows) <= 1.03


def test_zero_coefficient_feature_is_still_reported(spark, empty, tmp_path):
    flights_df = read_table(
        spark, write_tables(tmp_path, flights=random_flights(80, taxiout=7)), "flights"
    )
    train(flights_df, LINEAR, str(tmp_path))
    terms_df = inspect_linear_model(read_table(spark, empty, "flights"), str(tmp_path))
    assert terms_df.filter("term = 'taxiout'").select(
        "coefficient", "n_rows", "rmse"
    ).collect() == [(0.0, 0, None)]


def test_validation_scores_each_readable_record_once(spark, dirty, model_dir, tmp_path):
    rows = sql_model_rows(
        write_tables(
            tmp_path, flights=[line["record"] for line in iter_data_lines(dirty)]
        )
    )
    columns = (*FEATURES, LABEL)
    df = create_small_dataframe(
        spark, [[row[name] for name in columns] for row in rows], typed_schema(columns)
    )
    baseline_rmse = root_mean_square(
        get_labels(rows) - get_labels(sql_model_rows(dirty)).mean()
    )
    expected = []
    for name in ALGORITHMS.values():
        tuned_model = load_model(spark, f"{model_dir}/{name}")
        residuals = np.array(
            [
                row[LABEL] - row.prediction
                for row in tuned_model.model.transform(df).collect()
            ]
        )
        error_metrics = (
            root_mean_square(residuals),
            abs(residuals).mean(),
            residuals.mean(),
        )
        expected.append(
            (
                name,
                len(rows),
                min(tuned_model.metrics.cv_rmse),
                *error_metrics,
                baseline_rmse,
            )
        )
    assert_same_rows(
        validate_on_delivery(read_table(spark, dirty, "flight_files"), model_dir),
        expected,
    )


def test_empty_delivery_yields_null_error_metrics(spark, empty, model_dir):
    report_df = validate_on_delivery(
        read_table(spark, empty, "flight_files"), model_dir
    )
    expected = [(name, 0, None, None, None, None) for name in ALGORITHMS.values()]
    assert_same_rows(report_df.filter("cv_rmse > 0").drop("cv_rmse"), expected)
