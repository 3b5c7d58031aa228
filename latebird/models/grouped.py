"""Per-group least-squares regression. Spark aggregates each group; only the sufficient statistics reach Python."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.models.least_squares import has_unique_fit, fit_least_squares
from latebird.operators.moments import Moments, merge_sums, product_sums


def fit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    min_rows: int,
) -> DataFrame:
    """Return the fit and RMSE for each group with at least ``min_rows`` rows, or nulls if the fit is not unique."""
    columns = [*features, label]
    output_cols = ["intercept", *(f"coef_{name}" for name in features), "rmse"]

    @F.udf(
        returnType=", ".join(f"{name} double" for name in output_cols), useArrow=True
    )
    def fit_group(sums):
        moments = Moments.from_sums(columns, sums)
        if not has_unique_fit(moments):
            return None
        fit = fit_least_squares(moments)
        return fit.intercept, *fit.coefficients.values(), fit.rmse(moments)

    return (
        product_sums(df, columns, group_cols)
        .withColumn("n_rows", F.expr("bigint(sums[0])"))
        .filter(F.col("n_rows") >= min_rows)
        .withColumn("fit", fit_group("sums"))
        .select(*group_cols, "n_rows", "fit.*")
    )


def expanding_backtest(
    df: DataFrame,
    period_cols: Sequence[str],
    features: Sequence[str],
    label: str,
    min_rows: int,
) -> DataFrame:
    """Return each period's ``rmse`` and ``bias`` for a fit on all earlier periods, if they total at least ``min_rows``.

    The input is scanned once; the cumulative window then runs over one aggregated row per period.
    """
    columns = [*features, label]

    @F.udf(returnType="rmse double, bias double", useArrow=True)
    def evaluate_period(train_sums, test_sums):
        fit = fit_least_squares(Moments.from_sums(columns, train_sums))
        moments = Moments.from_sums(columns, test_sums)
        return fit.rmse(moments), fit.bias(moments)

    train_window = f"ORDER BY {', '.join(period_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        product_sums(df, columns, period_cols)
        .withColumn("earlier", merge_sums(columns, over=train_window))
        .withColumns(
            {
                "n_train": F.expr("bigint(earlier[0])"),
                "n_test": F.expr("bigint(sums[0])"),
            }
        )
        .filter(F.col("n_train") >= min_rows)
        .withColumn("errors", evaluate_period("earlier", "sums"))
        .select(*period_cols, "n_train", "n_test", "errors.*")
    )
