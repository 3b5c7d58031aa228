"""End-to-end tests for the training and scoring jobs: reports, accuracy and saved models."""

import math

import numpy as np
import pytest

from latebird.errors import RefusedInput
from latebird.models import store
from latebird.models.algorithms import parse_algorithm
from latebird.models.store import load_model
from latebird.plans import (
    diagnostics,
    explanation,
    exploration,
    intake,
    scoring,
    training,
    validation,
)
from latebird.record import FEATURES, FLIGHT_KEY
from latebird.sources import storage
from latebird.streaming import prediction
from tests.samples import csv_bytes, flight, random_flights, write_tables
from tests.support import (
    assert_same_rows,
    iter_data_lines,
    build_design_matrix,
    fit,
    get_labels,
    least_squares_rmse,
    sql_model_rows,
    table_rows,
    typed_row,
)


def check_report_and_get_best_row(report: list, grid_size: int, n_rows: int):
    """Assert the invariants shared by all tuning reports and return the row with the best hyperparameters."""
    (best,) = [row for row in report if row.is_best]
    assert len({row[:2] for row in report}) == len(report) == grid_size
    assert best == min(report, key=lambda row: (row.cv_rmse, *row[:2]))
    assert {(row.n_rows, row.test_rmse) for row in report} == {(n_rows, best.test_rmse)}
    return best


def assert_close_to_least_squares(report: list, rows: list, features=FEATURES) -> None:
    check_report_and_get_best_row(report, 6, len(rows))
    assert len({row.cv_rmse for row in report if row.reg_param == 0}) == 1
    expected_rmse = pytest.approx(
        least_squares_rmse(rows, features), rel=0.02 + 8 / math.sqrt(len(rows))
    )
    assert all(
        row.cv_rmse == expected_rmse and row.test_rmse == expected_rmse
        for row in report
    )


def train_on_csv(spark, flights: list[dict], algorithm, work_dir) -> list:
    (work_dir / "flights.csv").write_bytes(csv_bytes(flights))
    return training.train_from_csv(
        spark, str(work_dir / "flights.csv"), algorithm, str(work_dir)
    ).collect()


def test_linear_model_is_accurate_and_replaced_on_rerun(spark, data_dir, tmp_path):
    train_on_csv(spark, random_flights(40), 1, tmp_path)
    report = train_on_csv(spark, table_rows(data_dir, "flights"), "1", tmp_path)
    rows = sql_model_rows(data_dir)
    assert_close_to_least_squares(report, rows)
    assert train_on_csv(spark, [flight(cancelled=1)], 1, tmp_path) == []
    metrics = load_model(spark, str(tmp_path / "linear_regression")).metrics
    assert (metrics.cv_rmse, metrics.n_train + metrics.n_test) == (
        [row.cv_rmse for row in report],
        len(rows),
    )

    predictions = (
        validation.holdout_predictions(spark, data_dir).toPandas().set_index("subset")
    )
    train = predictions.loc["train"]
    test = predictions.loc["test"]
    assert (report[0].n_train, report[0].n_test) == (len(train), len(test))
    assert report[0].test_rmse == pytest.approx(math.sqrt((test.residual**2).mean()))
    assert report[0].baseline_rmse == pytest.approx(
        math.sqrt(((test.arrdelay - train.arrdelay.mean()) ** 2).mean())
    )


def test_saved_linear_model_exposes_coefficients(spark, tmp_path):
    flights = [
        row | {"arrdelay": str(2 * int(row["depdelay"]) - 7)}
        for row in random_flights(60)
    ]
    train_on_csv(spark, flights, 1, tmp_path)
    linear_model = load_model(spark, str(tmp_path / "linear_regression")).linear
    assert dict(linear_model.terms()) == pytest.approx(
        dict.fromkeys(FEATURES, 0) | {"intercept": -7, "depdelay": 2}
    )


def test_interrupted_save_keeps_previous_model_active(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    path = str(tmp_path / "linear_regression")
    train_on_csv(spark, random_flights(40), 1, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "write_new_text", raise_disk_full)
        train_on_csv(spark, random_flights(50), 1, tmp_path)
    assert load_model(spark, path).metrics.n_rows == 40
    for n in (60, 70):
        train_on_csv(spark, random_flights(n), 1, tmp_path)
    assert load_model(spark, path).metrics.n_rows == 70
    assert len(list(tmp_path.glob(f"linear_regression/*/{store.SUMMARY_FILE}"))) == 2


def test_training_cleans_up_scratch_tables(spark, dirty, tmp_path, monkeypatch):
    # Use an isolated directory, since other applications may be using the session's shared folder.
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "shared"))
    assert training.train_linear_onehot_job(spark, dirty, str(tmp_path)).count() == 6
    assert list((tmp_path / "shared" / "latebird").iterdir()) == []


@pytest.mark.parametrize(
    "algorithm, folder", [(2, "decision_tree"), (3, "random_forest")]
)
def test_tree_models_beat_mean_baseline_on_holdout(
    spark, realistic, tmp_path, algorithm, folder
):
    report = train_on_csv(spark, table_rows(realistic, "flights"), algorithm, tmp_path)
    best = check_report_and_get_best_row(report, 4, len(sql_model_rows(realistic)))
    assert best.test_rmse <= 0.8 * best.baseline_rmse
    saved_model = load_model(spark, str(tmp_path / folder)).model.stages[-1]
    assert (saved_model.getMaxDepth(), saved_model.getMaxBins()) == best[:2]


def test_deep_forest_beats_mean_baseline_on_holdout(spark, realistic, tmp_path):
    report = training.train_deep_forest_job(spark, realistic, str(tmp_path)).collect()
    best = check_report_and_get_best_row(report, 2, len(sql_model_rows(realistic)))
    assert best.max_depth == 15 and best.test_rmse <= 0.8 * best.baseline_rmse
    assert (
        len(load_model(spark, str(tmp_path / "random_forest")).model.stages[-1].trees)
        == 4
    )


def test_entry_point_and_request_validation_parse_algorithms_consistently(spark, dirty):
    def try_parse(argument):
        try:
            return "ok", parse_algorithm(argument)
        except RefusedInput as error:
            return error.reason, None

    results_by_id = {
        row.request_id: row[1:]
        for row in intake.check_run_requests(spark, dirty).collect()
    }
    for request in table_rows(dirty, "run_requests"):
        assert request["file_name"] != "plain.csv" or results_by_id[
            request["request_id"]
        ] == try_parse(request["algorithm"])


def test_training_deduplicates_records_across_files(spark, data_dir, tmp_path):
    lines = list(iter_data_lines(data_dir))
    report = training.train_from_delivered_files(
        spark, data_dir, str(tmp_path)
    ).collect()
    combined_dir = write_tables(
        tmp_path / "data", flights=[line["record"] for line in lines]
    )
    assert_close_to_least_squares(report, sql_model_rows(combined_dir))
    assert report[0].n_files == len({line["file_name"] for line in lines})


def test_training_on_old_years_excludes_missing_taxiout_feature(
    spark, data_dir, tmp_path
):
    report = training.train_on_old_years(spark, data_dir, str(tmp_path)).collect()
    rows = sql_model_rows(
        write_tables(tmp_path / "data", flights=table_rows(data_dir, "old_flights"))
    )
    assert report[0].features == "depdelay,deptime,crsarrtime"
    assert_close_to_least_squares(
        report, rows, load_model(spark, str(tmp_path / "linear_regression")).features
    )


def test_training_on_old_years_returns_empty_report_without_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, old_flights=random_flights(20, **dict.fromkeys(FEATURES, "NA"))
    )
    assert training.train_on_old_years(spark, data_dir).isEmpty()


def test_one_hot_rmse_matches_least_squares_on_dummy_variables(
    spark, realistic, tmp_path
):
    categorical_cols = ["procdeptime", "procarrtime", "uniquecarrier"]
    rows = [
        row for row in sql_model_rows(realistic) if row["uniquecarrier"] is not None
    ]
    rows = [
        row
        for row in rows
        if 0 <= row["procdeptime"] <= 24 and 0 <= row["procarrtime"] <= 24
    ]
    levels = list({(name, row[name]) for row in rows for name in categorical_cols})
    encoded = [
        row | {(name, level): row[name] == level for name, level in levels}
        for row in rows
    ]
    best = check_report_and_get_best_row(
        training.train_linear_onehot_job(spark, realistic, str(tmp_path)).collect(),
        6,
        len(rows),
    )
    expected_rmse = least_squares_rmse(encoded, ["depdelay", "taxiout", *levels])
    assert [best.cv_rmse, best.test_rmse] == pytest.approx(
        [expected_rmse] * 2, rel=0.02 + 10 / math.sqrt(len(rows))
    )


def test_algorithm_with_lowest_cv_rmse_is_saved(spark, dirty, tmp_path):
    report = training.compare_algorithms(spark, dirty, str(tmp_path)).collect()
    assert [row.is_winner for row in sorted(report, key=lambda row: row.cv_rmse)] == [
        True,
        False,
        False,
    ]
    assert load_model(spark, str(tmp_path / "best_model")).metrics.best_cv_rmse == min(
        row.cv_rmse for row in report
    )
    for row in report:
        assert row.test_mae <= row.test_rmse < row.baseline_rmse
        assert row.test_r2 == pytest.approx(
            1 - (row.test_rmse / row.baseline_rmse) ** 2, abs=0.02
        )
        assert (
            (row.max_depth is None)
            == (row.reg_param is not None)
            == (row.algorithm == "linear_regression")
        )


def test_reloaded_models_preserve_predictions_and_metrics(spark, dirty):
    report = training.save_and_reload_models(spark, dirty).collect()
    rows = sql_model_rows(dirty)
    assert [row[1:4] for row in report] == [
        (grid_size, len(rows), 0) for grid_size in (6, 4, 4)
    ]
    for row in report:
        assert (
            row.cv_rmse_saved == row.cv_rmse_loaded
            and row.rmse_saved == row.rmse_loaded < get_labels(rows).std()
        )


def test_departures_are_scored_by_all_three_models(spark, data_dir, tmp_path):
    rows = scoring.score_departures(spark, data_dir, str(tmp_path)).collect()
    non_cancelled = [
        row
        for row in map(typed_row, table_rows(data_dir, "departures"))
        if row["cancelled"] == 0
    ]
    expected = [
        map((row | {"taxiout": row["taxiout"] or 0}).get, [*FLIGHT_KEY, *FEATURES])
        for row in non_cancelled
    ]
    assert_same_rows([row[:11] for row in rows], expected)
    for row in rows:
        assert {row.is_scored, *(value is not None for value in row[-3:])} == {
            None not in row[7:11]
        }

    scored_rows = [row for row in rows if row.is_scored]
    training_rows = sql_model_rows(data_dir)
    linear_predictions, *tree_predictions = np.array(
        [row[-3:] for row in scored_rows]
    ).T
    assert (
        abs(
            linear_predictions - build_design_matrix(scored_rows) @ fit(training_rows)
        ).mean()
        <= 2
    )
    for predictions in tree_predictions:
        assert (
            get_labels(training_rows).min() <= predictions.min()
            and predictions.max() <= get_labels(training_rows).max()
        )
        assert (
            len(scored_rows) < 1000
            or np.corrcoef(linear_predictions, predictions)[0, 1] >= 0.5
        )


MODEL_JOBS = [
    diagnostics.feature_collinearity,
    diagnostics.late_arrival_alerts,
    diagnostics.learning_curve,
    diagnostics.prediction_intervals,
    explanation.forest_feature_importance,
    explanation.forward_feature_selection,
    explanation.linear_coefficients,
    explanation.linear_models_by_origin,
    explanation.tree_nodes,
    exploration.explore_delays_job,
    prediction.stream_prediction_error,
    prediction.stream_refit_linear,
    prediction.stream_score_departures,
    scoring.score_departures,
    training.compare_algorithms,
    training.save_and_reload_models,
    training.train_from_delivered_files,
    training.train_linear_onehot_job,
    training.train_on_old_years,
    validation.holdout_predictions,
    validation.model_error_by_segment,
    validation.monthly_backtest,
    validation.out_of_fold_predictions,
]


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_empty_or_zero_results(spark, empty, job):
    rows = job(spark, empty).collect()
    assert not rows or {(row.n_rows, row.importance) for row in rows} == {(0, 0)}


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_extreme_values_do_not_overflow(spark, extreme, job):
    assert all(
        math.isfinite(value)
        for row in job(spark, extreme).collect()
        for value in row
        if isinstance(value, float)
    )
