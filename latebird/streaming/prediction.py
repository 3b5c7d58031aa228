"""Streaming jobs for the linear model: scoring departures, tracking prediction error and refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.functions.clock import to_date_key, to_month_key
from latebird.models.evaluation import with_prediction
from latebird.models.least_squares import fit_least_squares
from latebird.models.linear import build_linear_pipeline
from latebird.models.store import is_saved, load_published, publish
from latebird.operators.joins import backward_fill, lookup
from latebird.operators.moments import Moments, product_sums, streaming_product_sums
from latebird.plans.explanation import model_moments
from latebird.plans.processing import model_rows
from latebird.plans.scoring import prepare_scoring_records
from latebird.record import FEATURES, FLIGHT_KEY, LABEL, typed_schema
from latebird.sources.partitioned import PartitionedTable, replace_partitions
from latebird.sources.storage import (
    cached,
    exists,
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_table,
)
from latebird.sources.tables import read_if_written, read_table, create_small_dataframe
from latebird.streaming.feed import (
    await_queries,
    deduplicate_stream,
    start,
    start_appends,
    stream_table,
)

# Maximum time after departure for a closing report to match as the flight's outcome. Must not exceed one day.
OUTCOME_MATCH_WINDOW = "INTERVAL 24 HOURS"

_SCORED_COLUMNS = ("uniquecarrier", "flightnum", "origin")
PREDICTIONS_SCHEMA = f"report_id bigint, reported_at timestamp_ntz, {typed_schema(_SCORED_COLUMNS)}, prediction double"

_EVENTS_SCHEMA = (
    f"report_id bigint, reported_at timestamp_ntz, flight struct<{typed_schema(FLIGHT_KEY)}>, "
    "prediction double, arrdelay int, report_day int, batch bigint"
)
_ERROR_SUMS_SCHEMA = (
    "report_date date, magnitude bigint, n_predictions bigint, n_matched bigint, misses double, squares double, "
    "report_day int, batch bigint"
)


def _fit_and_save_model(spark: SparkSession, moments: Moments, path: str) -> None:
    """Fit the least-squares model and save it with its terms. With no training rows, the model predicts null."""
    fit = fit_least_squares(moments) if moments.n else None
    publish(
        spark,
        build_linear_pipeline(fit),
        {"n_rows": moments.n, "terms": fit.terms() if fit else []},
        path,
    )


def deploy_linear_model(raw: DataFrame, path: str) -> None:
    """Fit and save a least-squares model on raw flights unless one exists, so a resumed stream keeps its model."""
    if not is_saved(raw.sparkSession, path):
        _fit_and_save_model(raw.sparkSession, model_moments(raw), path)


def _score_reports(reports: DataFrame, model_path: str) -> DataFrame:
    model, _ = load_published(reports.sparkSession, model_path)
    return with_prediction(
        prepare_scoring_records(reports), model, FEATURES, "prediction"
    )


def start_scoring(
    reports: DataFrame, model_path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Score each departure report with a saved model and append the prediction to ``folder/predictions``."""
    scored = _score_reports(reports.filter("stage = 'departed'"), model_path)
    predictions = scored.select(
        "report_id", "reported_at", *_SCORED_COLUMNS, "prediction"
    )
    return start_appends(
        deduplicate_stream(predictions, "report_id"), f"{folder}/predictions", every
    )


@job
def stream_score_departures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Predict each flight's arrival delay as soon as its departure report arrives."""
    folder = resolve_output_folder(spark, output)
    deploy_linear_model(read_table(spark, data_dir, "flights"), f"{folder}/model")
    await_queries(
        start_scoring(
            stream_table(spark, data_dir, "flight_reports"),
            f"{folder}/model",
            folder,
            every,
        )
    )
    return read_if_written(spark, f"{folder}/predictions", PREDICTIONS_SCHEMA)


def _build_event_changelog(events: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate events by flight and report time into prediction statistics and the first ``outcome``, if any.

    Rows with ``sign`` -1 hold the state before the batch; rows with ``sign`` 1 hold the state after it.
    """
    outcome = "min_by(struct(reported_at, arrdelay), report_id) FILTER (WHERE arrdelay IS NOT NULL) AS outcome"
    sign = f"explode(if(batch < {batch_id}, array(-1, 1), array(1))) AS sign"
    return (
        events.selectExpr(
            "report_id", "reported_at", "flight", "prediction", "arrdelay", sign
        )
        .distinct()
        .groupBy("sign", "flight", "reported_at")
        .agg(
            F.count("prediction").alias("n"),
            F.avg("prediction").alias("mean"),
            F.var_pop("prediction").alias("variance"),
            F.expr(outcome),
        )
    )


def _compute_error_deltas(changelog: DataFrame) -> DataFrame:
    """Match each prediction to its flight's next outcome and sum the signed errors by prediction date.

    Errors are bucketed by magnitude so that retracting an outlier does not lose precision in the other sums.
    """
    residual = f"if(outcome.reported_at - reported_at <= {OUTCOME_MATCH_WINDOW}, outcome.arrdelay - mean, NULL)"
    return (
        backward_fill(changelog, "outcome", ["sign", "flight"], "reported_at")
        .filter("n > 0")
        .withColumn("miss", F.expr(residual))
        .withColumns(
            {"square": F.expr("miss * miss + variance"), "weight": F.expr("sign * n")}
        )
        .groupBy(
            F.expr("date(reported_at) AS report_date"),
            F.expr("floor(log2(1 + square) / 16) AS magnitude"),
        )
        .agg(
            F.sum("weight").alias("n_predictions"),
            F.expr("sum(if(miss IS NULL, 0, weight)) AS n_matched"),
            F.expr("sum(weight * miss) AS misses"),
            F.expr("sum(weight * square) AS squares"),
        )
    )


def _daily_errors(deltas: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in ("n_predictions", "n_matched", "misses", "squares")
    )
    return (
        deltas.groupBy("report_date", "magnitude")
        .agg(*totals)
        .groupBy("report_date")
        .agg(
            F.sum("n_predictions").alias("n_predictions"),
            F.sum("n_matched").alias("n_matched"),
            F.expr(
                "sqrt(sum(greatest(squares, 0)) FILTER (WHERE n_matched > 0) / nullif(sum(n_matched), 0)) AS rmse"
            ),
            F.expr(
                "sum(misses) FILTER (WHERE n_matched > 0) / nullif(sum(n_matched), 0) AS bias"
            ),
        )
    )


def daily_errors_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of model error metrics by departure date."""
    schema = "report_date date, n_predictions bigint, n_matched bigint, rmse double, bias double, report_month int"
    return PartitionedTable(spark, f"{folder}/daily_errors", schema, "report_month")


def start_error_tracking(
    reports: DataFrame, model_path: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`daily_errors_table`.

    A late report can replace an earlier match, which a stream-stream join cannot retract. Predictions and outcomes
    are therefore appended to a table partitioned by day. Each batch reads its flights' events from the same and
    adjacent days, computes the matches before and after the batch, and appends the deltas to the daily sums.
    """
    spark = reports.sparkSession
    events_table = PartitionedTable(
        spark, f"{folder}/events", _EVENTS_SCHEMA, "report_day"
    )
    sums_table = PartitionedTable(
        spark, f"{folder}/error_sums", _ERROR_SUMS_SCHEMA, "report_day"
    )
    errors_table = daily_errors_table(spark, folder)
    events = (
        _score_reports(reports, model_path)
        .select(
            "report_id",
            "reported_at",
            F.struct(*FLIGHT_KEY).alias("flight"),
            F.when(F.col("stage") == "departed", F.col("prediction")).alias(
                "prediction"
            ),
            F.when(
                (F.col("stage") == "closed") & all_not_null(FLIGHT_KEY), F.col(LABEL)
            ).alias(LABEL),
            to_date_key(F.col("reported_at")).alias("report_day"),
        )
        .filter("prediction IS NOT NULL OR arrdelay IS NOT NULL")
    )

    @scratch_scope()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def append_batch(df: DataFrame, table: PartitionedTable) -> None:
            replace_partitions(
                df.withColumn("batch", F.lit(batch_id)),
                table.path,
                "report_day",
                "batch",
            )

        with cached(batch):
            append_batch(batch, events_table)
            day_keys = (
                to_date_key(F.date_add(F.col("reported_at").cast("date"), offset))
                for offset in (-1, 0, 1)
            )
            day_windows = batch.select(*day_keys).distinct().collect()
            candidate_events = events_table.read(
                {day for window in day_windows for day in window}
            )
            flight_events = lookup(
                candidate_events,
                batch.select("flight").distinct(),
                ["flight"],
                "left_semi",
            )
            changelog = materialize(_build_event_changelog(flight_events, batch_id))
        # An outcome may match a prediction from the previous day, and a prediction an outcome from the next day.
        affected_days = {
            day
            for previous_day, current_day, _ in day_windows
            for day in (previous_day, current_day)
        }
        deltas = _compute_error_deltas(changelog).withColumn(
            "report_day", to_date_key(F.col("report_date"))
        )
        append_batch(deltas.filter(F.col("report_day").isin(affected_days)), sums_table)
        updates = _daily_errors(sums_table.read(affected_days))
        errors_table.upsert(
            updates.withColumn(
                errors_table.partition, to_month_key(F.col("report_date"))
            ),
            ["report_date"],
        )

    return start(
        spark,
        events.writeStream.foreachBatch(process_batch),
        f"{errors_table.path}.checkpoint",
        every,
    )


@job
def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the deployed model by matching departure predictions with outcomes and reporting the daily error."""
    folder = resolve_output_folder(spark, output)
    deploy_linear_model(read_table(spark, data_dir, "flights"), f"{folder}/model")
    await_queries(
        start_error_tracking(
            stream_table(spark, data_dir, "flight_reports"),
            f"{folder}/model",
            folder,
            every,
        )
    )
    return daily_errors_table(spark, folder).rows()


def start_refitting(
    history: DataFrame, reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally refit the least-squares model in ``folder/model`` on raw ``history`` plus newly closed flights.

    The history is aggregated once, on the first run. After that, only the stream's running sums are updated.
    """
    spark = reports.sparkSession
    columns = [*FEATURES, LABEL]
    model_path = f"{folder}/model"
    sums_path = f"{folder}/history_sums"
    checkpoint = f"{folder}/model.checkpoint"
    if not exists(spark, f"{sums_path}/_SUCCESS"):
        write_table(product_sums(model_rows(history), columns), sums_path)
    history_moments = Moments.from_sums(
        columns, spark.read.parquet(sums_path).first().sums
    )
    if not exists(spark, checkpoint):
        _fit_and_save_model(spark, history_moments, model_path)

    def refit(batch: DataFrame, _: int) -> None:
        for (sums,) in batch.collect():
            _fit_and_save_model(
                spark, history_moments + Moments.from_sums(columns, sums), model_path
            )

    closed_reports = (
        prepare_scoring_records(reports.filter("stage = 'closed'"))
        .filter(all_not_null(columns))
        .select("report_id", *columns)
    )
    totals = deduplicate_stream(closed_reports, "report_id").agg(
        streaming_product_sums(columns)
    )
    return start(
        spark,
        totals.writeStream.outputMode("complete").foreachBatch(refit),
        checkpoint,
        every,
    )


@job
def stream_refit_linear(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refit the linear model as flights close. The result matches a full retraining."""
    folder = resolve_output_folder(spark, output)
    history = read_table(spark, data_dir, "flights")
    reports = stream_table(spark, data_dir, "flight_reports")
    await_queries(start_refitting(history, reports, folder, every))
    _, metadata = load_published(spark, f"{folder}/model")
    rows = [(*term, metadata["n_rows"]) for term in metadata["terms"]]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, n_rows bigint"
    )
