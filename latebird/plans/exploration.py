"""Exploratory analysis of prepared flights on a single sample, and exact numeric profiling of the full dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.errors import RefusedInput
from latebird.functions.cells import is_finite, numeric_columns, quoted
from latebird.operators.correlation import (
    select_target_correlations,
    compare_correlations,
    pairwise_correlations,
    pearson,
    rank_correlations,
    target_correlations,
)
from latebird.operators.group_stats import means_by_factor, scatter_bins
from latebird.operators.profiling import distinct_counts, with_placeholder_rows
from latebird.operators.quantiles import box_statistics
from latebird.plans.delays import (
    BIN_WIDTHS,
    FACTORS,
    MEASURES,
    SCATTER_CHARTS,
    with_chart_columns,
    with_residual_delay,
)
from latebird.plans.preparation import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    is_prepared_csv,
    read_any_prepared_csv,
    cast_records,
    write_prepared_csv,
)
from latebird.record import DESCRIPTIVE_NUMERIC_COLUMNS, LABEL
from latebird.session import run_concurrently
from latebird.sources.csv_files import validate_csv_path
from latebird.sources.storage import (
    materialize,
    materialize_steps,
    resolve_output_folder,
    scratch_scope,
    write_table,
)
from latebird.sources.tables import read_table

# Scheduled speed in miles per hour.
SPEED = "if(crselapsedtime > 0, 60D * distance / crselapsedtime, NULL)"


@scratch_scope()
def explore(prepared: DataFrame, raw: DataFrame | None, folder: str) -> DataFrame:
    """Write one table per analysis to ``folder`` and return the mean delays by factor.

    Rows are sampled independently, without a shuffle; the sample is deterministic for the same files and settings.
    ``raw`` optionally holds the records before preparation. If given, it is also sampled to check whether
    preparation changed the correlations with arrival delay.
    """
    spark = prepared.sparkSession

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{folder}/{name}")

    def write_sample() -> DataFrame:
        return write_output("sample", prepared.sample(SAMPLE_FRACTION, SAMPLE_SEED))

    def compute_raw_correlations() -> DataFrame | None:
        if raw is None:
            return None
        raw_sample = cast_records(
            raw.select(*DESCRIPTIVE_NUMERIC_COLUMNS).sample(
                SAMPLE_FRACTION, SAMPLE_SEED
            )
        )
        return target_correlations(raw_sample, DESCRIPTIVE_NUMERIC_COLUMNS, LABEL)

    sample, raw_correlations = run_concurrently(
        spark, [write_sample, compute_raw_correlations]
    )
    chart_df = with_chart_columns(sample).withColumn(
        "carrier_weekday", F.expr("uniquecarrier || '/' || dayofweek")
    )

    def write_correlations() -> None:
        matrix = pairwise_correlations(sample, DESCRIPTIVE_NUMERIC_COLUMNS)
        label_correlations = select_target_correlations(
            matrix, DESCRIPTIVE_NUMERIC_COLUMNS, LABEL
        )
        write_output("correlation_matrix", matrix.coalesce(1))
        write_output(
            "correlation_ranking",
            rank_correlations(label_correlations, len(DESCRIPTIVE_NUMERIC_COLUMNS)),
        )
        if raw_correlations is not None:
            write_output(
                "correlation_comparison",
                compare_correlations(label_correlations, raw_correlations).coalesce(1),
            )

    factor_means, *_ = run_concurrently(
        spark,
        [
            lambda: write_output(
                "delay_by_factor",
                means_by_factor(chart_df, [*FACTORS, "carrier_weekday"], MEASURES),
            ),
            lambda: write_output("column_counts", distinct_counts(sample)),
            lambda: write_output(
                "box_by_weekday", box_statistics(sample, LABEL, ["dayofweek"])
            ),
            lambda: write_output(
                "scatter_bins", scatter_bins(chart_df, SCATTER_CHARTS, BIN_WIDTHS)
            ),
            write_correlations,
        ],
    )
    return factor_means


@job
def explore_delays_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prepared CSV, then sample it, profile it and write the data for every chart."""
    folder = resolve_output_folder(spark, output)
    raw = read_table(spark, data_dir, "flights")
    return explore(write_prepared_csv(raw, folder), raw, folder)


def _profile_numbers(flights: DataFrame) -> DataFrame:
    column_names = numeric_columns(flights)
    # Materialize the numeric columns so the second pass does not parse the text again.
    numeric_df = materialize(flights.select(*map(quoted, column_names)))
    value_cols = [
        F.when(is_finite(name), F.col(quoted(name)).cast("double")).alias(name)
        for name in column_names
    ]
    unpivoted = numeric_df.unpivot(list(MEASURES), value_cols, "column_name", "value")
    correlation_exprs = [
        pearson("value", measure).alias(f"corr_{measure}") for measure in MEASURES
    ]
    correlations = (
        with_placeholder_rows(unpivoted, "column_name", column_names)
        .groupBy("column_name")
        .agg(*correlation_exprs)
    )
    box_stats = box_statistics(unpivoted, "value", ["column_name"])
    return box_stats.join(correlations, "column_name", "right").fillna(
        0, ["n", "n_below", "n_above"]
    )


def profile_prepared(prepared: DataFrame) -> DataFrame:
    """Compute each numeric column's exact box-plot statistics and correlations with arrival and residual delay.

    The residual delay and the scheduled ``speed`` are added first. All rows are used, including duplicates. A column
    with no values still gets a row, with counts of 0 and null statistics.
    """
    flights = with_residual_delay(prepared).withColumn("speed", F.expr(SPEED))
    return materialize_steps(prepared.sparkSession, lambda: _profile_numbers(flights))


def profile_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Run :func:`profile_prepared` on a prepared CSV, read as is. Raise ``RefusedInput`` for any other file."""
    validate_csv_path(spark, path)
    if not is_prepared_csv(spark, path):
        raise RefusedInput("not_prepared", path)
    return profile_prepared(read_any_prepared_csv(spark, path, multiline))
