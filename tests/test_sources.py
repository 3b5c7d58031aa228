"""Tests for CSV I/O, delivery folders, partitioned tables and shared storage."""

import bz2
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latebird.errors import RefusedInput
from latebird.record import COLUMNS, PERMITTED_COLUMNS
from latebird.sources import partitioned, unpack
from latebird.sources.csv_files import (
    validate_csv_path,
    read_text_csv,
    read_written_csv,
    write_csv,
)
from latebird.sources.deliveries import (
    parse_flight_records,
    parse_lines,
    read_delivery_folder,
    extract_text_blocks,
)
from latebird.sources.partitioned import PartitionedTable
from latebird.sources.storage import materialize, shared_folder
from latebird.sources.tables import create_small_dataframe
from tests.samples import (
    EDGE_CASE_CODES,
    csv_bytes,
    make_delivery,
    flight,
    dirty_flights,
)
from tests.support import assert_same_rows, iter_data_lines, session_settings


@pytest.mark.parametrize("bzip2", [False, True])
def test_csv_round_trip_preserves_text_and_converts_empty_strings_to_null(
    spark, tmp_path, bzip2
):
    alphabet = 'a ,"\\\n\r\x00\ufeff'
    texts = [
        *EDGE_CASE_CODES,
        *("".join(chars) for n in (1, 2, 3) for chars in product(alphabet, repeat=n)),
    ]
    rows = [(text, "x", text) for text in texts] + [("a", "b", "c"), (None, None, None)]
    df = create_small_dataframe(spark, rows, "a string, b string, c string")
    path = str(tmp_path / "table")
    write_csv(df, path, bzip2)
    assert_same_rows(
        read_written_csv(spark, path, df.schema),
        [[value or None for value in row] for row in rows],
    )


@pytest.mark.parametrize("name", ["flights.csv", "flights.csv.bz2", "FLIGHTS.CSV.BZ2"])
def test_csv_columns_are_resolved_by_header_name(spark, tmp_path, name):
    content = b"\xef\xbb\xbf" + csv_bytes(
        dirty_flights(), [*reversed(PERMITTED_COLUMNS), "gate"], lineterminator="\r\n"
    )
    (tmp_path / name).write_bytes(
        bz2.compress(content) if name.lower().endswith("bz2") else content
    )
    expected = [
        [row[name] or None if name in PERMITTED_COLUMNS else None for name in COLUMNS]
        for row in dirty_flights()
    ]
    df = read_text_csv(spark, str(tmp_path / name))
    assert_same_rows(df, expected)
    assert df.count() == len(expected)


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(csv_bytes([flight()]))
    (tmp_path / "b.csv").write_bytes(csv_bytes([flight()], COLUMNS[::-1]))
    with pytest.raises(Exception, match="header"):
        read_text_csv(spark, str(tmp_path)).collect()


def test_csv_path_validation_reports_first_failing_check(spark, tmp_path):
    for name, content in make_delivery().items():
        (tmp_path / name).write_bytes(content)
    for name, reason in [
        ("gone.txt", "no_such_file"),
        ("empty.log", "not_csv"),
        ("empty.csv", "empty_file"),
    ]:
        with pytest.raises(RefusedInput) as exc_info:
            validate_csv_path(spark, str(tmp_path / name))
        assert exc_info.value.reason == reason
    for name in ("again_csv", "packed.CSV.BZ2"):
        validate_csv_path(spark, str(tmp_path / name))
    with pytest.raises(RefusedInput, match="lacks taxiout"):
        read_text_csv(spark, str(tmp_path / "narrow.csv"), required=["year", "taxiout"])


def test_delivery_folder_loads_same_records_as_files_table(spark, dirty, tmp_path):
    for name, content in make_delivery().items():
        (tmp_path / name).write_bytes(content)
    files_df = read_delivery_folder(spark, str(tmp_path))
    expected = [
        (line["file_name"], *line["record"].values()) for line in iter_data_lines(dirty)
    ]
    assert_same_rows(parse_flight_records(extract_text_blocks(files_df)), expected)
    assert_same_rows(files_df.select("file_name", "content"), make_delivery().items())


def test_large_file_is_parsed_in_blocks_with_original_line_numbers(spark):
    content = b"year,tailnum\r\n" + b"".join(
        b"%d,%s\r\n" % (i, b"x" * 200) for i in range(2, 20_000)
    )
    files_df = create_small_dataframe(
        spark,
        [("long.csv.bz2", bz2.compress(content))],
        "file_name string, content binary",
    )
    blocks_df = extract_text_blocks(files_df)
    assert (
        blocks_df.count() > 3
        and blocks_df.select(F.spark_partition_id()).distinct().count() > 1
    )
    assert_same_rows(
        parse_lines(blocks_df).select("line_number", "year"),
        [(i, str(i)) for i in range(2, 20_000)],
    )


def test_file_exceeding_buffer_limit_is_unpacked_atomically(monkeypatch):
    monkeypatch.setattr(unpack, "BLOCK_BYTES", 8)
    body = "1234567\n" * 500
    valid_bz2 = bz2.compress(f"header\n{body}".encode())
    # Simulate corruption by appending a second, truncated bzip2 stream.
    contents = [valid_bz2, valid_bz2 + valid_bz2[:-5]]
    batch = pa.record_batch(
        {
            "name": ["sound", "cut"],
            "refusal": [None] * 2,
            "packed": [True] * 2,
            "bytes": contents,
        }
    )
    *blocks, rejected_row = pa.Table.from_batches(
        unpack.unpack_files(iter([batch]))
    ).to_pylist()
    assert (
        len(blocks) > unpack.BLOCKS_IN_MEMORY
        and "".join(block["text"] for block in blocks) == body
    )
    assert (rejected_row["file_name"], rejected_row["refusal"]) == ("cut", "unreadable")


@pytest.fixture
def table(spark, tmp_path):
    target = PartitionedTable(
        spark, str(tmp_path / "table"), "key int, value string, month int", "month"
    )
    target.upsert(
        create_small_dataframe(
            spark, [(1, "a", 1), (2, "b", 1), (3, "c", 2)], target.schema
        ),
        ["key"],
    )
    return target


def test_upsert_leaves_other_partitions_untouched(spark, table):
    original_files = set(Path(table.path, "month=2").iterdir())
    table.upsert(
        create_small_dataframe(spark, [(1, "new", 1), (4, "d", 3)], table.schema),
        ["key"],
    )
    assert_same_rows(table.rows(), [(1, "new"), (2, "b"), (3, "c"), (4, "d")])
    assert set(Path(table.path, "month=2").iterdir()) == original_files


def test_next_upsert_recovers_partition_after_interrupted_overwrite(
    spark, table, monkeypatch
):
    def truncate_partition_and_fail(df, path, _):
        df.limit(0).drop("month").write.mode("overwrite").parquet(f"{path}/month=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitioned, "replace_partitions", truncate_partition_and_fail)
        table.upsert(
            create_small_dataframe(spark, [(1, "new", 1)], table.schema), ["key"]
        )
    assert_same_rows(table.rows(), [(3, "c")])
    table.upsert(create_small_dataframe(spark, [(5, "e", 2)], table.schema), ["key"])
    assert_same_rows(table.rows(), [(1, "new"), (2, "b"), (3, "c"), (5, "e")])


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_materialize_limits_file_count_for_small_table_without_aqe_coalescing(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        materialized_df = materialize(spark.range(5000).repartition(300, "id"))
    assert (
        materialized_df.count() == 5000
        and len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )
