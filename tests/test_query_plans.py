"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from latebird.plans import delays, intake, preparation, processing, profiles, quality
from latebird.record import COLUMNS, PERMITTED_COLUMNS
from latebird.sources.tables import read_table
from tests.support import session_settings

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000

DELAY_COLUMNS = ("arrdelay", "depdelay", "cancelled")


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns the full query plan as text without executing the query."""

    def get_plan_text(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield get_plan_text


@pytest.mark.parametrize(
    "job, columns",
    [
        (processing.process_flights, PERMITTED_COLUMNS),
        (processing.split_train_test, PERMITTED_COLUMNS),
        (
            delays.delay_by_carrier_weekday,
            ["uniquecarrier", "dayofweek", *DELAY_COLUMNS],
        ),
        (delays.delay_scatter_bins, ["distance", "taxiout", *DELAY_COLUMNS]),
        (
            delays.delay_by_factor,
            [*delays.FACTORS[:6], "crsdeptime", "crsarrtime", *DELAY_COLUMNS],
        ),
    ],
)
def test_single_scan_is_pruned_filtered_and_aggregated_before_single_shuffle(
    spark, dirty, explain, job, columns
):
    plan = explain(job(spark, dirty))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):string", read_schema)) == set(columns)
    nodes = re.findall(r"^\(\d+\) (Filter|Exchange|\w*Aggregate)", plan, re.MULTILINE)
    assert nodes[0] == "Filter" and nodes.count("Exchange") == 1
    assert nodes[nodes.index("Exchange") - 1].endswith("HashAggregate")


def test_worst_delays_uses_top_k_without_global_sort(spark, dirty, explain):
    plan = explain(delays.worst_delays(spark, dirty))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_filter_on_parsed_columns_does_not_duplicate_split_expression(
    spark, dirty, explain
):
    records_df = preparation.cast_records(intake.load_csv_files(spark, dirty))
    plan = explain(records_df.dropna(how="all", subset=COLUMNS))
    assert len(re.findall(r"split\(line#", plan)) == 1


def typed_flights(spark, data_dir):
    return preparation.cast_records(read_table(spark, data_dir, "flights"))


@pytest.mark.parametrize(
    "job",
    [
        typed_flights,
        delays.delay_by_factor,
        intake.check_delivered_files,
        intake.infer_column_kinds,
        intake.load_csv_files,
        processing.process_flights,
        profiles.column_cardinality,
        quality.missing_value_study,
        quality.sparse_rows,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(spark, dirty, explain, job):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(job(spark, dirty), "codegen")
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
