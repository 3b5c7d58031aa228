"""Batch scoring of arrival delays for flights that have departed but not yet landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.models.algorithms import FOREST, LINEAR, TREE
from latebird.models.evaluation import with_predictions
from latebird.models.store import is_saved, load_models, save_models
from latebird.plans.preparation import cast_records
from latebird.plans.processing import materialize_model_rows, with_model_inputs
from latebird.plans.training import tune_all
from latebird.record import FEATURES, FLIGHT_KEY
from latebird.sources.storage import resolve_output_folder, scratch_scope, write_table
from latebird.sources.tables import read_table

PREDICTION_COLUMNS = {LINEAR: "pred_linear", TREE: "pred_tree", FOREST: "pred_forest"}


def prepare_scoring_records(raw_df: DataFrame) -> DataFrame:
    """Return typed records for non-cancelled flights, with the same model inputs used in training."""
    return with_model_inputs(cast_records(raw_df).filter("cancelled = 0"))


def list_saved_algorithms(spark: SparkSession, model_dir: str) -> list[str]:
    """List the algorithms that have a saved model in ``model_dir``."""
    return [
        name for name in PREDICTION_COLUMNS if is_saved(spark, f"{model_dir}/{name}")
    ]


def score(departures: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Write each departure's predictions to ``output_dir/predictions``, overwriting existing output.

    A prediction is null if any feature is null, or if ``model_dir`` has no model for that algorithm.
    """
    spark = departures.sparkSession
    models = load_models(spark, list_saved_algorithms(spark, model_dir), model_dir)
    is_scored = all_not_null(FEATURES).alias("is_scored")
    predictions = (
        (F.col(name) if name in models else F.lit(None).cast("double")).alias(column)
        for name, column in PREDICTION_COLUMNS.items()
    )
    scored = with_predictions(prepare_scoring_records(departures), models).select(
        *FLIGHT_KEY, *FEATURES, is_scored, *predictions
    )
    return write_table(scored, f"{output_dir}/predictions")


@job
@scratch_scope()
def score_departures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and save all three models, then use each to predict arrival delays for the ``departures`` table."""
    output_dir = resolve_output_folder(spark, output)
    save_models(
        spark,
        tune_all(materialize_model_rows(read_table(spark, data_dir, "flights"))),
        output_dir,
    )
    return score(read_table(spark, data_dir, "departures"), output_dir, output_dir)
