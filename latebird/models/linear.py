"""Single-pass linear regression with optional one-hot encoded categorical features."""

import math
import zlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebird.errors import RefusedInput
from latebird.functions.cells import quoted, sql_text
from latebird.models.elastic_net import DesignSums, fit_elastic_net
from latebird.models.least_squares import LinearFit
from latebird.models.tuning import FOLD_COLUMN, Fold, Hyperparams, merge_fold_sums
from latebird.operators.group_stats import unpivot_factors
from latebird.operators.moments import (
    Moments,
    merge_sums,
    compute_moments_by_key,
    product_sums,
)
from latebird.sources.storage import materialize

# Maximum sums per fold, enough for about 100,000 carriers plus the hour levels. Larger models are rejected.
MAX_SUMS = 5_000_000

_LEVELS_PER_MAP = 32


def _level_effect_sql(column: str, effects: Mapping[str, float]) -> str:
    """Build the SQL lookup of a level's effect. Spark scans maps linearly, so levels are hashed into small buckets."""
    buckets = [[] for _ in range(math.ceil(len(effects) / _LEVELS_PER_MAP))]
    level_sql = f"string({quoted(column)})"
    for level, effect in effects.items():
        buckets[zlib.crc32(level.encode()) % len(buckets)].append(
            f"{sql_text(level)}, {effect!r}D"
        )
    maps_sql = ", ".join(f"map({', '.join(entries)})" for entries in buckets)
    return f"coalesce(try_element_at(array({maps_sql})[crc32({level_sql}) % {len(buckets)}], {level_sql}), 0D)"


def _prediction_sql(fit: LinearFit) -> str:
    terms = [f"{fit.intercept!r}D"]
    effects = defaultdict(dict)
    for name, coefficient in fit.coefficients.items():
        if isinstance(name, str):
            terms.append(f"{coefficient!r}D * {quoted(name)}")
        else:
            column, level = name
            effects[column][level] = coefficient
    return " + ".join(
        [
            *terms,
            *(_level_effect_sql(column, levels) for column, levels in effects.items()),
        ]
    )


def linear_prediction(fit: LinearFit) -> Column:
    """Return the prediction expression. A coefficient keyed by ``(column, level)`` applies only to that level."""
    return F.expr(_prediction_sql(fit))


def build_linear_pipeline(fit: LinearFit | None) -> PipelineModel:
    """Wrap a fit in a pipeline that any Spark application can load. Predictions are null if ``fit`` is None."""
    formula = _prediction_sql(fit) if fit else "double(NULL)"
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {formula} AS prediction FROM __THIS__")]
    )


class LinearLearner:
    """Fits and evaluates elastic net models from per-fold sufficient statistics."""

    def __init__(self, sums: Mapping[Fold, DesignSums]):
        self.sums = sums
        self.moments = {fold: design.moments for fold, design in sums.items()}

    def fit(self, params: Hyperparams, folds: Collection[int]) -> LinearFit:
        fitted = fit_elastic_net(merge_fold_sums(self.sums, folds), **params)
        # Drop levels with a zero coefficient, including those absent from these folds and therefore constant.
        coefficients = {
            name: value
            for name, value in fitted.coefficients.items()
            if value or isinstance(name, str)
        }
        return LinearFit(fitted.intercept, coefficients)

    def rmse(self, fitted: LinearFit, fold: Fold) -> float:
        return self.sums[fold].rmse(fitted)

    def model(self, fitted: LinearFit) -> PipelineModel:
        return build_linear_pipeline(fitted)


def _level_struct_sql(name: str) -> str:
    return f"struct({sql_text(name)} AS column, string({quoted(name)}) AS level)"


def _compute_one_hot_moments(
    sums_df: DataFrame,
    columns: Sequence[str],
    categorical_cols: Sequence[str],
    levels: Sequence[tuple[str, str]],
) -> dict[Fold, Moments]:
    """Compute per-fold moments of the one-hot levels followed by ``columns``, without materialising the encoding.

    An indicator's cross product with a numeric column is that column's sum over the level's rows; with another
    indicator it is a co-occurrence count.
    """
    margins = (
        f"array({', '.join(map(_level_struct_sql, names))})"
        for k in range(3)
        for names in combinations(categorical_cols, k)
    )
    marginal_sums_df = (
        sums_df.selectExpr(
            FOLD_COLUMN, "sums", f"explode(array({', '.join(margins)})) AS margin"
        )
        .groupBy(FOLD_COLUMN, "margin")
        .agg(merge_sums(columns))
    )
    index_by_name = {name: i for i, name in enumerate([*levels, *columns], start=1)}
    numeric_idx = [0, *map(index_by_name.get, columns)]
    moments = defaultdict(lambda: Moments.zero(list(index_by_name)))
    for fold, margin, values in marginal_sums_df.collect():
        matrix = moments[fold].matrix
        level_idx = [index_by_name[tuple(name)] for name in margin]
        if not level_idx:
            for row, entries in zip(
                numeric_idx, Moments.from_sums(columns, values).matrix
            ):
                matrix[row, numeric_idx] = entries
            continue
        matrix[level_idx[0], level_idx[-1]] = matrix[level_idx[-1], level_idx[0]] = int(
            values[0]
        )
        if len(level_idx) == 1:
            matrix[level_idx[0], numeric_idx] = matrix[numeric_idx, level_idx[0]] = (
                Moments.from_sums(columns, values).matrix[0]
            )
    return dict(moments)


def _sum_by_level(
    sums_df: DataFrame,
    columns: Sequence[str],
    categorical_col: str,
    other_levels: Sequence[tuple[str, str]],
) -> DataFrame:
    """Aggregate the row count, ``other_levels`` indicators and ``columns`` by fold and ``categorical_col`` level."""
    counts = (
        f"if(string({quoted(name)}) = {sql_text(level)}, sums[0], 0)"
        for name, level in other_levels
    )
    terms = ["sums[0]", *counts, *(f"sums[{i + 1}]" for i in range(len(columns)))]
    totals = F.expr(
        f"array({', '.join(f'double(sum({term}))' for term in terms)}) AS totals"
    )
    return sums_df.groupBy(
        FOLD_COLUMN, F.col(quoted(categorical_col)).cast("string").alias("level")
    ).agg(totals)


def build_linear_learner(
    df: DataFrame,
    numeric_cols: Sequence[str],
    label: str,
    categorical_cols: Sequence[str] = (),
) -> LinearLearner:
    """Build a learner from the per-fold sums of ``df``, which must have a fold column and no nulls elsewhere.

    Only the categorical column with the most levels may have very high cardinality.
    """
    columns = [*numeric_cols, label]
    if not categorical_cols:
        moments_by_fold = compute_moments_by_key(df, columns, FOLD_COLUMN)
        return LinearLearner(
            {
                fold: DesignSums.without_levels(moments)
                for fold, moments in moments_by_fold.items()
            }
        )
    sums_df = materialize(product_sums(df, columns, [FOLD_COLUMN, *categorical_cols]))
    levels_df = (
        unpivot_factors(sums_df, categorical_cols, keep=[])
        .distinct()
        .toDF("column", "level")
    )
    cardinalities = dict.fromkeys(categorical_cols, 0) | dict(
        levels_df.groupBy("column").count().collect()
    )
    *other_cols, high_card_col = sorted(categorical_cols, key=cardinalities.get)
    if (
        sum(cardinalities.values())
        * (sum(map(cardinalities.get, other_cols)) + len(columns))
        > MAX_SUMS
    ):
        raise RefusedInput("too_many_levels", cardinalities)
    levels = sorted(map(tuple, levels_df.collect()))
    other_levels = [level for level in levels if level[0] != high_card_col]
    high_card_levels = [level for level in levels if level[0] == high_card_col]
    sums = {
        fold: DesignSums(
            moments,
            tuple(high_card_levels),
            np.zeros((len(high_card_levels), len(moments.names) + 1)),
        )
        for fold, moments in _compute_one_hot_moments(
            sums_df, columns, other_cols, other_levels
        ).items()
    }
    index_by_level = {level: i for i, (_, level) in enumerate(high_card_levels)}
    for fold, level, totals in zip(
        *_sum_by_level(sums_df, columns, high_card_col, other_levels).toArrow().columns
    ):
        sums[fold.as_py()].by_level[index_by_level[level.as_py()]] = totals.values
    return LinearLearner(sums)
