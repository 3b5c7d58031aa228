"""Tests for the generic operators on non-flight data, including their large-data code paths."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latebird.operators import sampling
from latebird.operators.cleaning import (
    fill_with_mode,
    null_counts,
    find_sparse_columns,
    split_by_type,
)
from latebird.operators.correlation import pairwise_correlations, target_correlations
from latebird.operators.encoding import build_frequency_index
from latebird.operators.joins import backward_fill, lookup, split_by_bloom_filter
from latebird.operators.moments import MAX_COLUMNS_IN_SQL, compute_moments, wide_moments
from latebird.operators.ordering import (
    count_duplicates,
    with_row_number,
    expand_duplicates,
)
from latebird.operators.profiling import approx_distinct_counts, approx_frequent_values
from latebird.operators.quantiles import box_statistics, summarize_numbers
from latebird.operators.sampling import exact_sample
from latebird.sources.tables import create_small_dataframe
from tests.samples import START
from tests.support import assert_same_rows, session_settings


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_column_exactly_at_threshold_is_not_sparse(spark):
    df = spark.range(10).selectExpr(
        "if(id < 2, id, NULL) AS at_80", "if(id < 1, id, NULL) AS at_90"
    )
    counts = null_counts(df, df.columns)
    assert (find_sparse_columns(counts, 80), find_sparse_columns(counts, 90)) == (
        ["at_90"],
        [],
    )


def test_fill_with_mode_breaks_ties_by_smallest_value_and_skips_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(code, None) for code in [*"bacba", None, None, None]],
        "code string, blank string",
    )
    filled_df = fill_with_mode(df, df.columns)
    assert_same_rows(
        filled_df, [(code, None, 0) for code in "bacba"] + [("a", None, 1)] * 3
    )


def test_split_by_type_outputs_join_back_to_input(spark):
    df = spark.range(500, numPartitions=4).selectExpr(
        "string(id % 7) AS text", "id % 5 AS number"
    )
    categorical_df, numeric_df = split_by_type(df)
    assert_same_rows(categorical_df.join(numeric_df, "row_id").drop("row_id"), df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_with_and_without_broadcast(spark, how):
    fact_df = spark.range(3000, numPartitions=8).selectExpr(
        "id", "string(elt(int(id % 3) + 1, 7, NULL, id)) AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("string(id) AS key", "-id AS value")
    for broadcast_threshold in (0, 10**6):
        assert_same_rows(
            lookup(fact_df, lookup_df, ["key"], how, broadcast_threshold),
            fact_df.join(lookup_df, "key", how),
        )


def test_bloom_filtered_left_join_does_not_shuffle_unmatched_rows(spark):
    fact_df = spark.range(4000, numPartitions=4).selectExpr(
        "id", "nullif(id, 1) AS key", "id DIV 1000 AS home"
    )
    lookup_df = spark.range(0, 4000, 100).selectExpr(
        "id AS key", "struct(-id AS n) AS value"
    )
    joined_df = lookup(fact_df, lookup_df, ["key"], max_broadcast_bytes=0, screen=True)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "key", "left"))
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "home")
        .count()
    )
    assert partition_counts_df.where("count > 900").count() == 4


def test_lookup_matches_int_and_bigint_keys_without_broadcast(spark):
    fact_df = spark.range(50).selectExpr("int(id) AS key")
    lookup_df = spark.range(0, 50, 5).toDF("key")
    assert_same_rows(
        lookup(fact_df, lookup_df, ["key"], "left_semi", max_broadcast_bytes=0),
        lookup_df,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    fact_df = spark.range(50_000).selectExpr(
        "struct(nullif(id, 0) AS n, string(id % 7) AS text) AS key", "id"
    )
    split_dfs = split_by_bloom_filter(
        fact_df, fact_df.where("id % 25 = 0"), ["key"], n_bits=128_000
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert set(candidate_ids) >= set(range(0, 50_000, 25)) and len(candidate_ids) < 3000


def test_lookup_distributes_skewed_keys_without_broadcast(spark, uncoalesced):
    fact_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 1) AS key"
    )
    joined_df = lookup(
        fact_df,
        spark.range(60_000).toDF("key"),
        ["key"],
        "inner",
        max_broadcast_bytes=0,
    )
    assert max(get_partition_sizes(joined_df)) < 30_000


def test_backward_fill_uses_next_value_within_and_across_minutes(spark):
    rng = random.Random(1)
    rows = [
        (key, START + timedelta(seconds=second), rng.choice([None, None, None, second]))
        for key, span in (("dense", 600), ("sparse", 300_000))
        for second in rng.sample(range(span), 200)
    ]
    expected = [
        (
            key,
            time,
            min(
                (v for k, t, v in rows if k == key and t >= time and v is not None),
                default=None,
            ),
        )
        for key, time, _ in rows
    ]
    df = create_small_dataframe(
        spark, rows, "key string, time timestamp_ntz, value int"
    )
    assert_same_rows(backward_fill(df, "value", ["key"], "time"), expected)


def test_expand_duplicates_distributes_heavily_duplicated_row_across_partitions(spark):
    df = spark.range(5000).selectExpr("if(id < 4001, -1, id) AS value")
    expanded_df = expand_duplicates(count_duplicates(df), chunk=100)
    assert_same_rows(
        expanded_df,
        [(-1, i) for i in range(4001)] + [(value, 0) for value in range(4001, 5000)],
    )
    assert len(get_partition_sizes(expanded_df.where("value = -1"))) > 1


def test_row_numbers_are_consecutive_with_nulls_last(spark):
    df = spark.range(6000).selectExpr(
        "nullif(least(id % 20, 12), 3) - 2 AS month", "if(id < 2000, 0, id) AS other"
    )
    numbered_rows = sorted(with_row_number(df, "month").collect())
    assert [row.row_position for row in numbered_rows] == list(range(1, 6001))
    months = [99 if row.month is None else row.month for row in numbered_rows]
    assert months == sorted(months)
    assert_same_rows([row[1:] for row in numbered_rows], df)


def test_frequency_index_is_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(9000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 4000)) AS a", "string(id % 11) AS b"
    )
    expected = []
    for name in df.columns:
        counts = Counter(row[name] for row in df.collect())
        expected += [
            (name, value, i)
            for i, value in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
        ]
    assert_same_rows(build_frequency_index(df, df.columns), expected)


@pytest.mark.parametrize(
    "n, fraction, size",
    [(0, 0.9, 0), (5, 0.9, 4), (15, 0.9, 14), (50, 0, 0), (50, 1, 50)],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, n, fraction, size):
    assert exact_sample(spark.range(n), fraction, seed=1).count() == size


def test_sample_depends_on_seed_but_not_on_partitioning_or_sort_limit(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    sample = exact_sample(df, 0.9, seed=1).collect()
    assert len(sample) == 27_000
    assert abs(sum(row.value is None for row in sample) - 9000) < 200
    assert_same_rows(
        exact_sample(df.repartition(7), 0.9, seed=1, max_rows_to_sort=0), sample
    )
    assert set(exact_sample(df, 0.9, seed=2).collect()) != set(sample)


def test_sample_size_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "row_hash", lambda *_: F.col("id") % 3)
    assert exact_sample(spark.range(100), 0.5, seed=1).distinct().count() == 50


def test_quartiles_are_interpolated_and_single_row_has_no_outliers(spark):
    rows = [("six", value) for value in (1, 2, 4, 8, 16, 40, None)] + [
        ("one", 5),
        (None, 9),
    ]
    assert_same_rows(
        box_statistics(
            create_small_dataframe(spark, rows, "name string, y int"), "y", ["name"]
        ),
        [
            ("six", 6, 2.5, 6.0, 14.0, 1, 16, 0, 1),
            ("one", 1, 5.0, 5.0, 5.0, 5, 5, 0, 0),
        ],
    )


def test_summary_statistics_handle_full_integer_range(spark):
    df = spark.range(4002).selectExpr("hash(id % 3000) AS x")
    x = np.array([row.x for row in df.collect()], dtype=float)
    expected = (
        "x",
        4002,
        x.mean(),
        x.std(ddof=1),
        int(x.min()),
        *np.quantile(x, [0.25, 0.5, 0.75]),
        int(x.max()),
    )
    assert_same_rows(summarize_numbers(df, ["x"]), [expected])


@pytest.mark.parametrize("n_more", [0, MAX_COLUMNS_IN_SQL])
def test_moments_are_exact_beyond_64_bits(spark, n_more):
    extra_exprs = (f"shiftright(hash(id, {i}), {4 * i}) AS x{i}" for i in range(n_more))
    df = spark.range(3000, numPartitions=5).selectExpr(
        "hash(id) AS a", "int(-2147483648) AS b", *extra_exprs
    )
    values = np.array([(1, *row) for row in df.collect()], dtype=object)
    assert (compute_moments(df, df.columns).matrix == values.T @ values).all()


def test_compute_moments_rejects_doubles_instead_of_truncating(spark):
    with pytest.raises(TypeError, match="double"):
        compute_moments(spark.range(3).selectExpr("id / 2 AS x"), ["x"])


@pytest.mark.parametrize("operator", [pairwise_correlations, summarize_numbers])
def test_statistics_reject_string_columns(spark, operator):
    with pytest.raises(TypeError, match="string"):
        operator(spark.range(3).selectExpr("string(id) AS x"), ["x"])


def test_correlations_and_box_statistics_support_bigint_double_and_decimal(spark):
    column_exprs = {
        "big": "id * id * 1000003 % 7777777777777",
        "fraction": "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE tan(id) + id / 900 END",
        "money": "CAST(id % 700 / 100 AS DECIMAL(9, 2))",
        "constant": "0.1D",
    }
    df = spark.range(0, 5000, numPartitions=3).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    pdf = df.toPandas().astype(float)
    for a, b, n_pairs, correlation in pairwise_correlations(df, df.columns).collect():
        assert n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert correlation == (
            None if "constant" in (a, b) else pytest.approx(pdf[a].corr(pdf[b]))
        )
    for name in column_exprs:
        (stats,) = box_statistics(
            df.withColumn("group", F.lit(1)), name, ["group"]
        ).collect()
        q1, median, q3 = pdf[name].quantile([0.25, 0.5, 0.75])
        assert (stats.n, stats.q1, stats.median, stats.q3) == pytest.approx(
            (pdf[name].count(), q1, median, q3)
        )
        assert stats.n_above == (pdf[name] > q3 + 1.5 * (q3 - q1)).sum()


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    df = spark.range(300).selectExpr(
        "nullif(int(id % 17), 3) AS a",
        "nullif(int(id % 17 + id % 5), 9) AS b",
        "2000000000 AS constant",
    )
    expected = df.toPandas().astype(float).corr()
    shifted_df = df.withColumn("a", F.col("a") + 2_000_000_000)
    for a, b, _, correlation in pairwise_correlations(shifted_df, df.columns).collect():
        assert correlation == (
            None
            if pd.isna(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-12)
        )


def test_target_correlations_handle_many_columns(spark):
    columns = [f"x{i}" for i in range(66)]
    df = spark.range(200).selectExpr(
        *(f"nullif(hash(id, '{name}') % 9, 4) AS {name}" for name in columns)
    )
    expected = df.toPandas().corr()["x0"]
    for name, _, correlation in target_correlations(df, columns, "x0").collect():
        assert correlation == pytest.approx(expected[name])


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    case_prefix = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 IN (1, 2, 4) THEN 'warm' WHEN id % 300 = 5 THEN 'cool' "
    df = spark.range(600_000, numPartitions=12).selectExpr(
        "id % 2 AS period", case_prefix + "ELSE string(id) END AS code"
    )
    frequent_counts = {
        row.value: row.approx_count
        for row in approx_frequent_values(df, ["code"], 0.01).collect()
    }
    assert frequent_counts == pytest.approx({"hot": 200_000, "warm": 6000}, abs=1500)
    overall = (
        approx_distinct_counts(df, ["code"], "period").where("period = 'all'").first()
    )
    assert overall.approx_distinct == pytest.approx(
        df.select("code").distinct().count(), rel=0.05
    )


def test_moments_are_exact_for_bigint_columns(spark):
    rows = [
        (2**62 - 1, -(2**31)),
        (-(2**62), 2**31 - 1),
        (-1, 5),
        (2**31, 0),
        (-(2**40) - 7, -3),
    ]
    values = np.array([(1, *row) for row in rows], dtype=object)
    moments = wide_moments(
        create_small_dataframe(spark, rows, "wide bigint, narrow int"),
        ["wide", "narrow"],
    )
    assert moments.matrix.tolist() == (values.T @ values).tolist()
