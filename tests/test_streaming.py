"""Tests that streaming results are correct regardless of input batching and after a mid-batch failure."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from latebird.models.store import get_latest_version_path
from latebird.record import FEATURES, FLIGHT_KEY, LABEL
from latebird.sources.deliveries import watch_delivery_folder
from latebird.sources.partitioned import KeyedTable, PartitionedTable
from latebird.sources.tables import create_small_dataframe
from latebird.streaming import (
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    prediction,
)
from latebird.streaming.feed import (
    await_queries,
    deduplicate_stream,
    start_appends,
    stream_table,
)
from tests.samples import (
    append_parquet_file,
    make_delivery,
    random_flights,
    make_report,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    iter_data_lines,
    build_design_matrix,
    parse_delivered_file,
    fit,
    group,
    root_mean_square,
    sql_model_rows,
    table_rows,
    typed_row,
)


@pytest.fixture
def run_in_parts(spark, tmp_path):
    """Run a job once per third of its input, deleting the second run's checkpoint commit to simulate a crash."""

    def run(job, data_dir: str, table: str = "flight_reports"):
        rows = table_rows(data_dir, table)
        output_dir = tmp_path / "output"
        input_dir = write_tables(
            tmp_path / "data", flights=table_rows(data_dir, "flights")
        )
        for part in range(3):
            append_parquet_file(input_dir, table, rows[part::3])
            result_df = job(spark, input_dir, str(output_dir))
            if part == 1:
                commits = list(output_dir.glob("*.checkpoint/commits/*1*"))
                assert commits
                for commit in commits:
                    commit.unlink()
        return result_df

    return run


def get_non_cancelled_reports(data_dir: str, stage: str) -> list[dict]:
    reports = {
        row["report_id"]: typed_row(row)
        for row in table_rows(data_dir, "flight_reports")
    }.values()
    return [
        row | {"taxiout": row["taxiout"] or 0}
        for row in reports
        if (row["stage"], row["cancelled"]) == (stage, 0)
    ]


def compute_expected_predictions(data_dir: str) -> list[dict]:
    weights = fit(sql_model_rows(data_dir))
    return [
        row
        | {
            "prediction": (
                None
                if None in map(row.get, FEATURES)
                else (build_design_matrix([row]) @ weights).item()
            )
        }
        for row in get_non_cancelled_reports(data_dir, "departed")
    ]


REFERENCE_SQL = {
    ingest.stream_process_flights: ingest_sql.PROCESSED_REPORTS,
    ingest.stream_current_flights: ingest_sql.CURRENT_FLIGHTS,
    monitoring.stream_delay_by_carrier_day: monitoring_sql.DAILY_CARRIER_DELAYS,
    monitoring.stream_missing_value_monitor: monitoring_sql.WINDOWED_MISSING_VALUES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_restarts_do_not_lose_or_duplicate_reports(run_in_parts, dirty, job):
    assert_matches_sql(run_in_parts(job, dirty), dirty, REFERENCE_SQL[job])


def test_each_file_is_ingested_or_rejected_exactly_once(
    spark, run_in_parts, data_dir, tmp_path
):
    rows = [
        {"file_name": line["file_name"]} | typed_row(line["record"])
        for line in iter_data_lines(data_dir)
    ]
    expected = []
    for (name,), file_rows in group(rows, "file_name").items():
        delays = [
            row[LABEL]
            for row in file_rows
            if row["cancelled"] == 0 and row[LABEL] is not None
        ]
        expected.append(
            (name, len(file_rows), len(delays), sum(delays) if delays else None)
        )
    assert_same_rows(
        run_in_parts(ingest.stream_ingest_files, data_dir, "flight_files"), expected
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/flights")).drop("batch"), rows
    )

    files = table_rows(data_dir, "flight_files")
    parse_results = [
        (file["file_name"], parse_delivered_file(file["file_name"], file["content"]))
        for file in files
    ]
    rejected = [result for result in parse_results if isinstance(result[1], str)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output/refused")).drop("batch"), rejected
    )


def test_running_stream_ingests_new_files_from_watched_directory(
    spark, tmp_path_factory
):
    input_dir = tmp_path_factory.mktemp("inbox")
    output_dir = tmp_path_factory.mktemp("output")
    query = ingest.start_file_ingest(
        watch_delivery_folder(spark, str(input_dir)), str(output_dir), every="1 second"
    )
    try:
        for name in ("plain.csv", "packed.CSV.BZ2"):
            (input_dir / f".{name}").write_bytes(make_delivery()[name])
            (input_dir / f".{name}").rename(input_dir / name)
            for _ in range(2):
                query.processAllAvailable()
    finally:
        query.stop()
    ingested_df = spark.read.parquet(str(output_dir / "flights"))
    assert_same_rows(
        ingested_df.groupBy("file_name").count(),
        [("plain.csv", 100), ("packed.CSV.BZ2", 120)],
    )


def test_each_departure_is_scored_exactly_once(run_in_parts, data_dir):
    result_df = run_in_parts(prediction.stream_score_departures, data_dir)
    assert_same_rows(
        result_df,
        [
            map(row.get, result_df.columns)
            for row in compute_expected_predictions(data_dir)
        ],
    )


def test_resumed_stream_reuses_model_after_training_data_grows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    for report_id, delay in enumerate([7, 90]):
        append_parquet_file(data_dir, "flights", random_flights(20, arrdelay=delay))
        append_parquet_file(
            data_dir, "flight_reports", [make_report(report_id, "departed", 0)]
        )
        result_df = prediction.stream_score_departures(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_same_rows(result_df.select("report_id", "prediction"), [(0, 7.0), (1, 7.0)])


def test_daily_errors_match_brute_force_join(run_in_parts, data_dir):
    closed_by_key = group(get_non_cancelled_reports(data_dir, "closed"), *FLIGHT_KEY)
    errors_by_day = {}
    for row in compute_expected_predictions(data_dir):
        join_key = tuple(map(row.get, FLIGHT_KEY))
        outcomes = sorted(
            (report["reported_at"], report["report_id"], report[LABEL])
            for report in ([] if None in join_key else closed_by_key.get(join_key, []))
            if report[LABEL] is not None
            and timedelta()
            <= report["reported_at"] - row["reported_at"]
            <= timedelta(1)
        )
        if row["prediction"] is not None:
            error = outcomes[0][2] - row["prediction"] if outcomes else None
            errors_by_day.setdefault(row["reported_at"].date(), []).append(error)
    expected = []
    for day, errors in errors_by_day.items():
        matched = [error for error in errors if error is not None]
        metrics = (
            (root_mean_square(matched), np.mean(matched)) if matched else (None, None)
        )
        expected.append((day, len(errors), len(matched), *metrics))
    assert_same_rows(
        run_in_parts(prediction.stream_prediction_error, data_dir), expected
    )


def test_late_arriving_outcome_replaces_previous_day_match(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", flights=random_flights(20, arrdelay=0))
    steps = [
        (make_report(1, "closed", 2900, arrdelay=1), []),
        (make_report(2, "departed", 1400), [(1, 0, None)]),
        (make_report(3, "closed", 2840, arrdelay=30), [(1, 1, 30.0)]),
        (make_report(5, "closed", 1500, arrdelay=20), [(1, 1, 20.0)]),
        (make_report(4, "closed", 1500, arrdelay=10), [(1, 1, 10.0)]),
    ]
    for report, expected in steps:
        append_parquet_file(data_dir, "flight_reports", [report])
        result_df = prediction.stream_prediction_error(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_same_rows(
            result_df.select("n_predictions", "n_matched", "bias"), expected
        )


def test_retracting_outlier_outcome_preserves_precision_of_other_errors(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", flights=random_flights(20, arrdelay=0))
    first_batch = [make_report(n, "departed", 0, flightnum=n) for n in (1, 2)]
    first_batch += [
        make_report(3, "closed", 99, flightnum=1, arrdelay=2**31 - 1),
        make_report(4, "closed", 99, flightnum=2, arrdelay=7),
    ]
    for batch in (first_batch, [make_report(5, "closed", 90, flightnum=1, arrdelay=1)]):
        append_parquet_file(data_dir, "flight_reports", batch)
        result_df = prediction.stream_prediction_error(
            spark, data_dir, str(tmp_path / "output")
        )
    assert_same_rows(result_df.drop("report_date"), [(2, 2, 5.0, 4.0)])


@pytest.mark.parametrize(
    "job, closed",
    [
        (ingest.stream_current_flights, "n_reports - 1"),
        (prediction.stream_prediction_error, "n_matched"),
    ],
)
def test_late_reports_have_bounded_write_amplification(spark, tmp_path, job, closed):
    def list_output_files() -> set:
        return set(tmp_path.glob("output/**/*.parquet"))

    departures = [
        make_report(n, "departed", n % 4000, flightnum=n, dayofmonth=1 + n % 3)
        for n in range(5000)
    ]
    data_dir = write_tables(
        tmp_path / "data", flights=random_flights(20), flight_reports=departures
    )
    job(spark, data_dir, str(tmp_path / "output"))
    files_before = list_output_files()
    late_reports = [
        report | {"report_id": -1 - report["report_id"], "stage": "closed"}
        for report in departures[::500]
    ]
    append_parquet_file(data_dir, "flight_reports", late_reports)
    assert (
        job(spark, data_dir, str(tmp_path / "output"))
        .selectExpr(f"sum({closed})")
        .first()[0]
        == 10
    )
    assert (
        10
        <= sum(
            pq.read_metadata(file).num_rows
            for file in list_output_files() - files_before
        )
        <= 30
    )


def test_keyed_table_upsert_handles_compaction_and_replayed_batches(spark, tmp_path):
    schema = "key int, value int, day int"
    expected = {}
    table = KeyedTable(
        PartitionedTable(spark, str(tmp_path / "table"), schema, "day"),
        ["key"],
        ring_size=3,
    )
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5, 6):
        changes = {
            key: batch_id for key in (batch_id, 100 + batch_id % 2, 200 + batch_id % 4)
        }
        table.upsert(
            create_small_dataframe(
                spark, [(key, value, key % 3) for key, value in changes.items()], schema
            ),
            batch_id,
        )
        expected |= changes
        assert_same_rows(table.rows(), expected.items())
    assert len(list(tmp_path.glob("table.recent/*"))) == 3


def test_incremental_refit_matches_full_retraining(
    spark, run_in_parts, data_dir, tmp_path
):
    closed_reports = [
        row
        for row in get_non_cancelled_reports(data_dir, "closed")
        if None not in map(row.get, [*FEATURES, LABEL])
    ]
    rows = sql_model_rows(data_dir) + closed_reports
    expected = [
        (term, weight, len(rows))
        for term, weight in zip(["intercept", *FEATURES], fit(rows))
    ]
    assert_same_rows(run_in_parts(prediction.stream_refit_linear, data_dir), expected)
    ones_df = create_small_dataframe(
        spark, [(1, 1, 1, 1)], ", ".join(f"{name} int" for name in FEATURES)
    )
    saved_model = PipelineModel.load(
        get_latest_version_path(spark, str(tmp_path / "output/model"))
    )
    assert saved_model.transform(ones_df).first().prediction == pytest.approx(
        fit(rows).sum()
    )


def test_state_store_uses_rocksdb_without_changing_session_conf(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        n_files=3,
        flight_reports=[make_report(i % 5, "closed", 0) for i in range(300)],
    )
    original_conf = spark.conf.getAll
    ids_df = stream_table(spark, data_dir, "flight_reports", max_batch_bytes=1).select(
        "report_id"
    )
    query = start_appends(
        deduplicate_stream(ids_df, "report_id"), str(tmp_path / "ids"), every=None
    )
    await_queries(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [100] * 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ids")), [(i,) for i in range(5)]
    )
    assert spark.conf.getAll == original_conf
