"""Tests for flight data preparation, sampling, splitting and exploratory analysis."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latebird.operators.correlation import target_correlations
from latebird.operators.quantiles import box_statistics
from latebird.plans import (
    delays,
    exploration,
    features,
    preparation,
    processing,
    profiles,
    quality,
)
from latebird.plans.preparation_sql import COMPLETED, PREPARED_FLIGHTS, TYPED_FLIGHTS
from latebird.plans.processing_sql import PROCESSED_FLIGHTS
from latebird.record import (
    DESCRIPTIVE_CATEGORICAL_COLUMNS,
    DESCRIPTIVE_NUMERIC_COLUMNS,
    FEATURES,
    PERMITTED_COLUMNS,
)
from tests.samples import csv_bytes, flight, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    group,
    sql_model_rows,
    sql_rows,
    table_rows,
    typed_row,
)


@pytest.fixture
def raw_csv(data_dir, tmp_path):
    (tmp_path / "flights.csv").write_bytes(csv_bytes(table_rows(data_dir, "flights")))
    return str(tmp_path / "flights.csv")


def test_read_typed_csv_casts_each_value(spark, data_dir, raw_csv):
    assert_matches_sql(
        preparation.read_typed_csv(spark, raw_csv), data_dir, TYPED_FLIGHTS
    )


def test_prepare_csv_round_trips_and_overwrites_on_rerun(
    spark, data_dir, raw_csv, tmp_path
):
    preparation.prepare_csv(spark, raw_csv, str(tmp_path))
    assert_matches_sql(
        preparation.prepare_csv(spark, raw_csv, str(tmp_path)),
        data_dir,
        PREPARED_FLIGHTS,
    )


def test_existing_departure_timestamps_are_preserved(spark):
    df = spark.range(1).selectExpr("1 AS DepTS", "2 AS CSRDepTS")
    assert preparation.with_departure_timestamps(df) is df


def test_sample_has_exact_size_and_is_proportional_across_groups(spark, any_data_dir):
    flights = sql_rows(any_data_dir, COMPLETED)
    sample = preparation.sample_flights(spark, any_data_dir).collect()
    assert len(sample) == round(9 * len(flights) / 10)
    assert Counter(map(tuple, sample)) <= Counter(
        tuple(row.values()) for row in flights
    )
    for name in ("uniquecarrier", "origin", "month"):
        sample_counts = Counter(row[name] for row in sample)
        for level, size in Counter(row[name] for row in flights).items():
            assert size < 100 or abs(
                sample_counts[level] - 0.9 * size
            ) <= 2 * math.sqrt(size)


def test_train_test_split_is_balanced_and_ignores_row_order_file_count_and_duplicates(
    spark, data_dir, tmp_path
):
    split_df = processing.split_train_test(spark, data_dir)
    assert_matches_sql(split_df.drop("subset", "fold"), data_dir, PROCESSED_FLIGHTS)
    rows = split_df.collect()
    for segment in [
        rows,
        *(
            segment
            for segment in group(rows, "uniquecarrier").values()
            if len(segment) >= 100
        ),
    ]:
        sizes = Counter((row.subset, row.fold) for row in segment)
        assert sizes.keys() == {
            ("test", None),
            ("train", 0),
            ("train", 1),
            ("train", 2),
        }
        assert all(
            abs(size - len(segment) / 4) <= 2.5 * math.sqrt(len(segment))
            for size in sizes.values()
        )
    reordered_dir = write_tables(
        tmp_path, n_files=5, flights=table_rows(data_dir, "flights")[::-1] * 2
    )
    assert_same_rows(processing.split_train_test(spark, reordered_dir), rows)


def test_sparse_columns_are_dropped_from_output_tables(spark, dirty, tmp_path):
    report = quality.drop_sparse_columns(spark, dirty, str(tmp_path)).collect()
    decisions = group(report, "threshold_percent", "dropped")
    flights = [typed_row(row) for row in table_rows(dirty, "old_flights")]
    for percent, dropped in [
        (80, {"tailnum", "taxiout", "cancellationcode"}),
        (90, {"cancellationcode"}),
    ]:
        assert {row.column_name for row in decisions[percent, True]} == dropped
        output_df = spark.read.parquet(str(tmp_path / f"threshold_{percent}"))
        assert output_df.columns == [
            name for name in PERMITTED_COLUMNS if name not in dropped
        ]
        assert_same_rows(
            output_df, [[row[name] for name in output_df.columns] for row in flights]
        )


def test_categorical_and_numeric_tables_join_back_to_prepared_flights(
    spark, dirty, tmp_path
):
    preparation.split_columns_by_type(spark, dirty, str(tmp_path))
    categorical_df, numeric_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("categorical", "numerical")
    )
    expected = sql_rows(dirty, PREPARED_FLIGHTS)
    assert_same_rows(
        categorical_df.join(numeric_df, "row_id").select(*expected[0]), expected
    )


def test_rows_with_missing_features_are_quarantined(spark, dirty, tmp_path):
    features.assemble_numeric_features(spark, dirty, str(tmp_path))
    incomplete_rows = [
        row
        for row in sql_rows(dirty, PROCESSED_FLIGHTS)
        if None in map(row.get, FEATURES)
    ]
    assert incomplete_rows
    assert_same_rows(spark.read.parquet(str(tmp_path / "incomplete")), incomplete_rows)


def test_flight_number_history_is_complete_and_sorted_by_month(spark, any_data_dir):
    history = sorted(
        profiles.flight_number_history(spark, any_data_dir).collect(),
        key=lambda row: row.row_position,
    )
    assert [row.row_position for row in history] == list(range(1, len(history) + 1))
    months = [math.inf if row.month is None else row.month for row in history]
    assert months == sorted(months)
    sql = f"SELECT {', '.join(PERMITTED_COLUMNS)} FROM ({TYPED_FLIGHTS}) WHERE flightnum = 1423"
    assert_same_rows([row[1:] for row in history], sql_rows(any_data_dir, sql))


def test_features_are_binned_at_exact_quantiles(spark, any_data_dir):
    rows, expected = sql_model_rows(any_data_dir), []
    for name in FEATURES if rows else []:
        x, y = np.array([(row[name], row["arrdelay"]) for row in rows]).T
        for n_bins in (10, 15):
            bin_edges = [
                np.sort(x)[(i * len(x) - 1) // n_bins] for i in range(1, n_bins)
            ]
            bins = np.searchsorted(bin_edges, x)
            for bin_index, mask in enumerate(
                bins == label for label in np.unique(bins)
            ):
                bin_stats = map(int, (x[mask].min(), x[mask].max(), mask.sum()))
                expected.append((name, n_bins, bin_index, *bin_stats, y[mask].mean()))
    assert_same_rows(features.feature_quantile_bins(spark, any_data_dir), expected)


def test_approx_cardinalities_are_within_five_percent(spark, any_data_dir):
    flights = [
        typed_row(row)
        for name in ("flights", "old_flights")
        for row in table_rows(any_data_dir, name)
    ]
    periods = {
        str(year): rows
        for (year,), rows in group(flights, "year").items()
        if year is not None
    }
    periods |= {"all": flights}
    estimates = profiles.approx_column_cardinality(spark, any_data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, name) for period in periods for name in PERMITTED_COLUMNS
    )
    for period, name, n_non_null, estimate in estimates:
        values = [row[name] for row in periods[period]]
        assert n_non_null == len(values) - values.count(None)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bounds(spark, any_data_dir):
    rows_by_origin = group(
        sql_rows(any_data_dir, f"FROM {COMPLETED} WHERE origin IS NOT NULL"), "origin"
    )
    estimates = delays.approx_delay_quantiles(spark, any_data_dir).collect()
    assert len(estimates) == len(rows_by_origin)
    for origin, n, *quantiles in estimates:
        values = np.array([row["arrdelay"] for row in rows_by_origin[origin,]])
        assert (
            n == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for p, estimate in zip([0.25, 0.5, 0.75, 0.95, 0.99], quantiles):
            assert (values < estimate).sum() <= (p + 0.002) * n + 1
            assert (values <= estimate).sum() >= (p - 0.002) * n - 1


def test_approx_frequent_codes_includes_frequent_and_excludes_rare_values(
    spark, any_data_dir
):
    flights = sql_rows(any_data_dir, COMPLETED)
    estimates = profiles.approx_frequent_codes(spark, any_data_dir).collect()
    for name in DESCRIPTIVE_CATEGORICAL_COLUMNS:
        counts = Counter(row[name] for row in flights if row[name] is not None)
        estimates_by_code = {
            row.code: row for row in estimates if row.column_name == name
        }
        assert estimates_by_code.keys() >= {
            code for code, n in counts.items() if n >= 0.01 * counts.total()
        }
        for code, row in estimates_by_code.items():
            assert row.n_known == counts.total() and counts[code] >= 0.005 * row.n_known
            assert abs(row.approx_count - counts[code]) <= 0.0025 * row.n_known


def test_all_exploration_outputs_use_same_sample(spark, dirty, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    first_run = exploration.explore_delays_job(spark, dirty, str(tmp_path)).collect()
    means_df = exploration.explore_delays_job(spark, dirty, str(tmp_path))
    assert_same_rows(means_df, first_run)

    prepared = sql_rows(dirty, PREPARED_FLIGHTS)
    sample = read_output("sample").drop("depts", "csrdepts").toPandas()
    assert abs(len(sample) - 0.9 * len(prepared)) <= math.sqrt(len(prepared))
    assert Counter(map(tuple, read_output("sample").collect())) <= Counter(
        tuple(row.values()) for row in prepared
    )

    assert {row.factor for row in first_run} == {*delays.FACTORS, "carrier_weekday"}
    carrier_weekday_stats = sample.groupby(["uniquecarrier", "dayofweek"]).arrdelay.agg(
        ["count", "mean"]
    )
    assert_same_rows(
        means_df.where("factor = 'carrier_weekday' AND measure = 'arrdelay'").select(
            "level", "n", "mean"
        ),
        [
            (f"{carrier}/{day:.0f}", n, mean)
            for (carrier, day), n, mean in carrier_weekday_stats.itertuples()
        ],
    )
    iter_correlations = sample[list(DESCRIPTIVE_NUMERIC_COLUMNS)].corr().arrdelay.items
    assert_same_rows(
        read_output("correlation_ranking").select("column_name", "correlation"),
        iter_correlations(),
    )
    assert_same_rows(
        read_output("correlation_comparison").select("column_name", "corr_prepared"),
        iter_correlations(),
    )
    assert read_output("correlation_comparison").where("difference IS NULL").isEmpty()
    assert read_output("correlation_matrix").count() == 169
    assert read_output("column_counts").agg(F.count("*"), F.max("n_known")).first() == (
        19,
        len(sample),
    )
    assert (
        read_output("box_by_weekday").agg(F.sum("n")).first()[0]
        == sample.dayofweek.count()
    )
    assert (
        read_output("scatter_bins")
        .where("x_name = 'depdelay'")
        .agg(F.sum("n"))
        .first()[0]
        == sample.depdelay.count()
    )


def test_exploration_sample_is_unbiased_for_large_groups_and_duplicates(
    spark, data_dir
):
    sample_stats = {
        row[:3]: row
        for row in exploration.explore_delays_job(spark, data_dir).collect()
    }
    large_groups = delays.delay_by_factor(spark, data_dir).where("n >= 1000").collect()
    assert large_groups
    for row in large_groups:
        assert abs(sample_stats[row[:3]].n - 0.9 * row.n) <= 2 * math.sqrt(row.n)
        assert abs(sample_stats[row[:3]].mean - row.mean) <= 3 * row.std_error


def test_exploration_is_deterministic_with_equal_sized_csv_part_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        n_files=8,
        flights=[flight(arrdelay=delay) for delay in range(100, 900)],
    )
    first_df, second_df = (
        exploration.explore_delays_job(spark, data_dir, str(tmp_path / run))
        for run in "ab"
    )
    assert len(list(tmp_path.glob("a/prepared.csv/part-*"))) > 1
    assert_same_rows(first_df, second_df)


def test_residual_delay_supports_box_statistics_and_correlations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flights=[
            flight(arrdelay=0, depdelay=delay) for delay in (1, 2, 3, 4, -(2**31))
        ],
    )
    flights_df = delays.with_residual_delay(
        preparation.completed_flights(spark, data_dir)
    )
    assert box_statistics(flights_df, "resdelay", ["dayofweek"]).collect() == [
        (4, 5, -3, -2, -1, -4, -1, 0, 1)
    ]
    assert_same_rows(
        target_correlations(flights_df, ["depdelay"], "resdelay"),
        [("depdelay", 5, -1.0)],
    )


def test_prepare_csv_supports_multiline_values_when_enabled(spark, tmp_path):
    texts = ["two\nlines", 'a "quote"\n\n,', "plain"]
    (tmp_path / "flights.csv").write_bytes(
        csv_bytes([flight(tailnum=text, taxiout="7\n") for text in texts])
    )
    prepared_df = preparation.prepare_csv(
        spark, str(tmp_path / "flights.csv"), str(tmp_path), multiline=True
    )
    assert_same_rows(
        prepared_df.select("tailnum", "taxiout"), [(text, 7) for text in texts]
    )
