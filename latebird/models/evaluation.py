"""Model scoring and regression error metrics."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import all_not_null, quoted
from latebird.models.tuning import TunedModel
from latebird.operators.profiling import aggregate_columns


def with_prediction(
    df: DataFrame, model: Transformer, features: Sequence[str], output_col: str
) -> DataFrame:
    """Add a prediction column, dropping the model's intermediate columns. It is null exactly when a feature is null."""
    prediction = F.when(all_not_null(features), F.col("prediction")).alias(output_col)
    return model.transform(df).select(*map(quoted, df.columns), prediction)


def with_predictions(df: DataFrame, models: Mapping[str, TunedModel]) -> DataFrame:
    """Add one prediction column per tuned model, named after its key in ``models``."""
    for name, tuned in models.items():
        df = with_prediction(df, tuned.model, tuned.features, name)
    return df


def compute_error_metrics(
    df: DataFrame, prediction_cols: Sequence[str], label: str, **extra_metrics: str
) -> DataFrame:
    """Compute ``n_rows``, ``rmse``, ``mae``, ``r2`` and any ``extra_metrics`` per prediction column in one pass."""
    residual_sql = f"double({quoted(label)}) - {{}}"
    return aggregate_columns(
        df,
        prediction_cols,
        n_rows="count(*)",
        rmse=f"sqrt(avg(pow({residual_sql}, 2)))",
        mae=f"avg(abs({residual_sql}))",
        r2=f"1 - try_divide(avg(pow({residual_sql}, 2)), var_pop({quoted(label)}))",
        **extra_metrics,
    )
