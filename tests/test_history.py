"""Test the stored flight history after reruns, reloads and interrupted merges."""

import pytest
from pyspark.sql import functions as F

from latebird.plans import history
from latebird.plans.history_sql import ARCHIVED_FLIGHTS, MERGED_HISTORY
from latebird.record import FLIGHT_KEY
from latebird.sources import partitioned
from latebird.sources.csv_files import validate_csv_path, read_text_csv
from latebird.sources.tables import read_table
from tests.samples import flight, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sql_rows,
    table_rows,
    typed_row,
)


def test_archive_is_overwritten_on_rerun_and_is_valid_input(spark, dirty, tmp_path):
    for _ in range(2):
        history.archive_as_bzip2(spark, dirty, str(tmp_path))
    archive = tmp_path / "flights.csv.bz2"
    assert {
        (file.name[-8:], file.read_bytes()[:3]) for file in archive.glob("part-*")
    } == {(".csv.bz2", b"BZh")}
    validate_csv_path(spark, str(archive))
    assert_matches_sql(read_text_csv(spark, str(archive)), dirty, ARCHIVED_FLIGHTS)


def test_reloading_month_overwrites_only_its_partition(spark, tmp_path_factory):
    def load(load_name: str, *rows: dict):
        raw_df = read_table(
            spark,
            write_tables(tmp_path_factory.mktemp(load_name), flights=list(rows)),
            "flights",
        )
        return history.overwrite_monthly_partitions(
            raw_df, output_dir, load_name
        ).select("month", "arrdelay")

    output_dir = str(tmp_path_factory.mktemp("monthly"))
    load("first", flight(month=1), flight(month=1), flight(month=2), flight(month=13))
    for _ in range(2):
        assert_same_rows(
            load("second", flight(month=2, arrdelay=99), flight(year="?")),
            [(1, 15), (1, 15), (2, 99)],
        )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected").select(
        "load", "year", "month"
    )
    assert_same_rows(rejected_df, [("first", "2008", "13"), ("second", "?", "1")])


def test_merge_handles_overlapping_and_out_of_order_batches(spark, dirty, tmp_path):
    output_dir = str(tmp_path)
    reports_df = read_table(spark, dirty, "flight_reports")
    history.initialize_history(read_table(spark, dirty, "flights"), output_dir)
    for condition in (
        "day(reported_at) >= 9",
        "stage = 'closed'",
        "day(reported_at) < 9",
    ):
        history.merge_reports(reports_df.filter(F.expr(condition)), output_dir)
    expected = sql_rows(dirty, MERGED_HISTORY)
    assert_same_rows(
        history.history_table(spark, output_dir).rows().select(*expected[0]), expected
    )
    null_key_rows = [
        row
        for row in table_rows(dirty, "flight_reports")
        if None in map(typed_row(row).get, FLIGHT_KEY)
    ]
    assert null_key_rows
    assert_same_rows(
        history.quarantine_table(spark, output_dir).rows(),
        {tuple(row.values()) for row in null_key_rows},
    )


def test_merge_rerun_recovers_from_partial_partition_write(
    spark, dirty, tmp_path, monkeypatch
):
    def fail_after_partial_write(df, *args):
        replace_partitions(df.filter("report_id IS NOT NULL"), *args)
        raise InterruptedError

    replace_partitions = partitioned.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "replace_partitions", fail_after_partial_write)
        history.merge_reports_into_history(spark, dirty, str(tmp_path))
    assert_matches_sql(
        history.merge_reports_into_history(spark, dirty, str(tmp_path)),
        dirty,
        MERGED_HISTORY,
    )
