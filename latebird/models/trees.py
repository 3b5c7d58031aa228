"""Spark ML regression trees and random forests, trained on pre-aggregated histogram cells instead of raw rows.

A split depends only on which bin a feature falls in. Rows with the same bins for all features can therefore be
aggregated into one cell, labelled with their mean and weighted by their count; every split then reduces the
squared error by the same amount as on the raw rows. Four features with 15 bins give at most 50,625 cells per
fold, so the cost of a grid search is independent of the input size.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from threading import Lock

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latebird.functions.cells import row_hash
from latebird.models.binning import Cuts, compute_feature_cuts
from latebird.models.tuning import FOLD_COLUMN, TEST_FOLD, Fold, Hyperparams
from latebird.operators.moments import Moments, compute_moments_by_key
from latebird.operators.sampling import hash_uniform
from latebird.session import run_concurrently
from latebird.sources.storage import cached
from latebird.sources.tables import create_small_dataframe

FOREST_SIZE = 4
CELLS_PER_TASK = 250_000

# Prevents splits on gains that are only floating-point noise.
_MIN_GAIN = 1e-9

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(10)))

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")


def single_tree(seed: int) -> list[Estimator]:
    """Build a single decision tree estimator that splits on variance reduction."""
    return [DecisionTreeRegressor(weightCol="n", minInfoGain=_MIN_GAIN, seed=seed)]


def forest(seed: int) -> list[Estimator]:
    """Build one estimator per random forest tree, each with feature subsampling and its own bootstrap sample.

    The samples are pre-aggregated into the cells. Spark's bootstrap is disabled because it would resample whole cells.
    """
    shared_params = {
        "numTrees": 1,
        "bootstrap": False,
        "featureSubsetStrategy": "onethird",
        "minInfoGain": _MIN_GAIN,
    }
    return [
        RandomForestRegressor(
            weightCol=f"n{t}", labelCol=f"label{t}", seed=seed + t, **shared_params
        )
        for t in range(FOREST_SIZE)
    ]


def _poisson_inverse_cdf(uniform_col: str) -> Column:
    return F.expr(
        " + ".join(f"int({uniform_col} >= {bound!r}D)" for bound in _POISSON_CDF)
    )


def _with_bootstrap_weights(
    rows: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a Poisson bootstrap weight per tree. Weights are hashed from row values, so partitioning has no effect."""
    tree_ids = range(FOREST_SIZE)
    return (
        rows.withColumn("_row", row_hash(columns))
        .withColumns(
            {f"_share{t}": hash_uniform("_row", seed, f"tree {t}") for t in tree_ids}
        )
        .withColumns(
            {f"_drawn{t}": _poisson_inverse_cdf(f"_share{t}") for t in tree_ids}
        )
    )


@dataclass(frozen=True)
class Binning:
    """A feature binning: each bin's inclusive upper bound, the stages that apply it, and the aggregated cells."""

    cuts: Cuts
    stages: list
    cells: DataFrame


@dataclass(frozen=True)
class BinnedRows:
    """Pre-aggregated input for tree training: a binning per ``max_bins`` value and label moments per fold."""

    binnings: Mapping[int, Binning]
    moments: Mapping[Fold, Moments]


def _build_binning(
    rows: DataFrame,
    label: str,
    cuts: Cuts,
    fold_sizes: Collection[int],
    n_bootstraps: int,
) -> Binning:
    bin_cols = [f"{name}_bin" for name in cuts]
    bucketizer = Bucketizer(
        inputCols=list(cuts),
        outputCols=bin_cols,
        splitsArray=[
            [-math.inf, *(cut + 0.5 for cut in values), math.inf]
            for values in cuts.values()
        ],
    )
    assembler = VectorAssembler(
        inputCols=bin_cols, outputCol="features", handleInvalid="keep"
    )
    max_cells = sum(
        min(size, math.prod(map(len, cuts.values()))) for size in fold_sizes
    )
    y = F.col(label).cast("double")
    weights = [F.col(f"_drawn{t}") for t in range(n_bootstraps)]
    cells_df = (
        bucketizer.transform(rows)
        # The cast drops the Bucketizer metadata, which would make the trees treat bins as unordered categories.
        .groupBy(
            FOLD_COLUMN, *(F.col(name).cast("int").alias(name) for name in bin_cols)
        )
        .agg(
            F.count("*").alias("n"),
            F.avg(y).alias("label"),
            F.greatest(F.sum(y * y) - F.sum(y) * F.avg(y), F.lit(0.0)).alias(
                "error_within"
            ),
            *(F.sum(weight).alias(f"n{t}") for t, weight in enumerate(weights)),
            *(
                (F.sum(y * w) / F.greatest(F.sum(w), F.lit(1))).alias(f"label{t}")
                for t, w in enumerate(weights)
            ),
        )
        # Seeded fits are reproducible only with deterministic partitioning and row order.
        .repartition(math.ceil(max_cells / CELLS_PER_TASK), *bin_cols)
        .sortWithinPartitions(FOLD_COLUMN, *bin_cols)
    )
    return Binning(cuts, [bucketizer, assembler], assembler.transform(cells_df))


@contextmanager
def binned_rows(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    max_bins: Collection[int],
    forest_seed: int | None = None,
) -> Iterator[BinnedRows]:
    """Bin the features using edges from the training rows and cache the cells. ``rows`` is scanned several times.

    If ``forest_seed`` is set, the cells also include the bootstrap samples required by :func:`forest`.
    """
    spark = rows.sparkSession
    train_df = rows.filter(F.isnotnull(FOLD_COLUMN))
    cuts, moments = run_concurrently(
        spark,
        [
            lambda: compute_feature_cuts(train_df, features, max_bins),
            lambda: compute_moments_by_key(rows, [label], FOLD_COLUMN),
        ],
    )
    fold_sizes = [fold_moments.n for fold_moments in moments.values()]
    n_bootstraps = 0 if forest_seed is None else FOREST_SIZE
    if n_bootstraps:
        rows = _with_bootstrap_weights(
            rows, [FOLD_COLUMN, *features, label], forest_seed
        )
    binnings = {
        n_bins: _build_binning(rows, label, cuts[n_bins], fold_sizes, n_bootstraps)
        for n_bins in cuts
    }
    with ExitStack() as stack:
        for binning in binnings.values():
            stack.enter_context(cached(binning.cells))
        run_concurrently(spark, [binning.cells.count for binning in binnings.values()])
        yield BinnedRows(binnings, moments)


@dataclass(frozen=True)
class TreeFit:
    """A fitted tree or forest and its binning. If ``cut_at`` is set, scoring truncates the trees to that depth."""

    trees: Model
    binning: Binning
    cut_at: int | None = None

    def splits(self) -> dict[int, tuple[str, int]]:
        """Map a single tree's internal nodes to ``(feature, threshold)``.

        Values at or below the threshold go left. Node k has children 2k and 2k+1.
        """
        features = list(self.binning.cuts)
        splits = {}
        stack = [1]
        # PySpark exposes the tree structure only through the debug string, which lists nodes depth first.
        for feature_idx, bin_threshold in _SPLIT_PATTERN.findall(
            self.trees.toDebugString
        ):
            node = stack.pop()
            if feature_idx:
                name = features[int(feature_idx)]
                splits[node] = (
                    name,
                    self.binning.cuts[name][math.floor(float(bin_threshold))],
                )
                stack += [2 * node + 1, 2 * node]
        return splits

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared error reduction, averaged over the trees."""
        return dict(
            zip(self.binning.cuts, self.trees.featureImportances.toArray().tolist())
        )

    def score(self, cells_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the aggregated cells."""
        if self.cut_at is None:
            return self.trees.transform(cells_df)
        features = list(self.binning.cuts)

        def to_sql(node, depth: int) -> str:
            if not depth or not node.numDescendants():
                return f"{node.prediction()!r}D"
            split = node.split()
            left = to_sql(node.leftChild(), depth - 1)
            right = to_sql(node.rightChild(), depth - 1)
            return f"if({features[split.featureIndex()]}_bin <= {split.threshold()}, {left}, {right})"

        exprs = [
            to_sql(tree._java_obj.rootNode(), self.cut_at)
            for tree in getattr(self.trees, "trees", [self.trees])
        ]
        return cells_df.withColumn(
            "prediction", F.expr(f"({' + '.join(exprs)}) / {len(exprs)}")
        )


def _merge_forests(
    spark: SparkSession, forests: Sequence[RandomForestRegressionModel]
) -> Model:
    """Merge single-tree forests into one model through the JVM, since PySpark has no constructor for this."""
    regression = spark._jvm.org.apache.spark.ml.regression
    trees = spark.sparkContext._gateway.new_array(
        regression.DecisionTreeRegressionModel, len(forests)
    )
    for i, model in enumerate(forests):
        trees[i] = model._java_obj.trees()[0]
    first = forests[0]
    merged = RandomForestRegressionModel(
        regression.RandomForestRegressionModel(first.uid, trees, first.numFeatures)
    )
    return merged._set(
        numTrees=len(forests), maxDepth=first.getMaxDepth(), maxBins=first.getMaxBins()
    )


class TreeLearner:
    """Fits a tree or forest on aggregated cells and computes its exact error on the underlying rows.

    A shallow tree is a truncated deep one, so if ``deepest`` is set, validation trains only at that depth and truncates.
    """

    def __init__(
        self,
        binned: BinnedRows,
        estimators: Sequence[Estimator],
        deepest: int | None = None,
    ):
        self.binnings = binned.binnings
        self.moments = binned.moments
        self.estimators = estimators
        self.deepest = deepest
        self._grown: dict[tuple, TreeFit] = {}
        self._growing: dict[tuple, Lock] = {}

    def _grow(self, max_depth: int, max_bins: int, folds: Collection[int]) -> TreeFit:
        train_df = self.binnings[max_bins].cells.filter(
            F.col(FOLD_COLUMN).isin(list(folds))
        )
        tasks = (
            partial(est.fit, train_df, {est.maxDepth: max_depth, est.maxBins: max_bins})
            for est in self.estimators
        )
        trees = run_concurrently(train_df.sparkSession, tasks)
        model = (
            trees[0]
            if len(trees) == 1
            else _merge_forests(train_df.sparkSession, trees)
        )
        return TreeFit(model, self.binnings[max_bins])

    def fit(self, params: Hyperparams, folds: Collection[int]) -> TreeFit:
        depth = params["max_depth"]
        cache_key = (params["max_bins"], tuple(folds))
        is_final_fit = self.moments.keys() <= {*folds, TEST_FOLD}
        if is_final_fit or not self.deepest:
            return self._grow(depth, *cache_key)
        with self._growing.setdefault(cache_key, Lock()):
            if cache_key not in self._grown:
                self._grown[cache_key] = self._grow(self.deepest, *cache_key)
        return replace(
            self._grown[cache_key], cut_at=depth if depth < self.deepest else None
        )

    def rmse(self, fitted: TreeFit, fold: Fold) -> float:
        scored_df = fitted.score(
            fitted.binning.cells.filter(F.col(FOLD_COLUMN).eqNullSafe(fold))
        )
        return scored_df.selectExpr(
            "sqrt(sum(error_within + n * pow(label - prediction, 2)) / sum(n))"
        ).first()[0]

    def model(self, fitted: TreeFit) -> PipelineModel:
        return PipelineModel([*fitted.binning.stages, fitted.trees])


def describe_nodes(
    rows: DataFrame, label: str, splits: Mapping[int, tuple[str, int]]
) -> DataFrame:
    """Return one row per tree node with its split, row count, and label mean and variance."""

    def build_leaf_id_sql(node: int) -> str:
        if node not in splits:
            return str(node)
        feature, threshold = splits[node]
        return f"if({feature} <= {threshold}, {build_leaf_id_sql(2 * node)}, {build_leaf_id_sql(2 * node + 1)})"

    node_moments = defaultdict(lambda: Moments.zero([label]))
    for leaf, moments in compute_moments_by_key(
        rows.withColumn("leaf", F.expr(build_leaf_id_sql(1))), [label], "leaf"
    ).items():
        for levels_up in range(leaf.bit_length()):
            node_moments[leaf >> levels_up] += moments

    def build_row(node: int, moments: Moments) -> tuple:
        split = (
            (splits[node][0], float(splits[node][1]))
            if node in splits
            else (None, None)
        )
        return (
            node,
            *split,
            moments.n,
            moments.totals[0] / moments.n,
            moments.scatter()[0, 0] / moments.n**2,
        )

    schema = "node_id int, split_feature string, threshold double, n_rows bigint, prediction double, variance double"
    return create_small_dataframe(
        rows.sparkSession,
        [build_row(node, node_moments[node]) for node in sorted(node_moments)],
        schema,
    )
