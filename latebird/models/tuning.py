"""Hyperparameter tuning by cross-validation.

The ``fold`` column holds a fold number for training rows and null for held-out test rows. A learner
aggregates each fold once, so the grid search runs without rescanning the input.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from operator import add
from statistics import fmean
from typing import Any, Protocol, TypeVar

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from latebird.models.least_squares import LinearFit, fit_mean_baseline
from latebird.operators.moments import Moments
from latebird.session import run_concurrently

FOLD_COLUMN = "fold"
TEST_FOLD = None

Fold = int | None
Hyperparams = dict[str, float | int]
Sums = TypeVar("Sums")


class Learner(Protocol):
    """Interface for fitting and evaluating a model family on a fixed dataset."""

    # Moments for each non-empty fold, with the label as the last column.
    moments: Mapping[Fold, Moments]

    def fit(self, params: Hyperparams, folds: Collection[int]) -> Any:
        """Fit a model on the given folds."""

    def rmse(self, fitted: Any, fold: Fold) -> float:
        """Return the RMSE of a fitted model on one fold."""

    def model(self, fitted: Any) -> PipelineModel:
        """Convert a fitted model to a pipeline that adds a ``prediction`` column."""


@dataclass(frozen=True)
class Metrics:
    """Tuning results. An error metric is None if there were no rows to evaluate it on.

    ``label_mean`` covers both training and test rows, and is None for models saved without it.
    """

    settings: list[Hyperparams]
    cv_rmse: list[float | None]
    best: int
    test_rmse: float | None
    baseline_rmse: float | None
    n_train: int
    n_test: int
    label_mean: float | None = None

    @property
    def n_rows(self) -> int:
        return self.n_train + self.n_test

    @property
    def best_setting(self) -> Hyperparams:
        return self.settings[self.best]

    @property
    def best_cv_rmse(self) -> float | None:
        return self.cv_rmse[self.best]


@dataclass(frozen=True)
class TunedModel:
    """A model refitted on all training rows with the best hyperparameters, and its required feature columns.

    ``linear`` holds the intercept and the coefficients of a linear model, and is None for trees.
    """

    model: PipelineModel
    features: list[str]
    metrics: Metrics
    linear: LinearFit | None = None


def build_param_grid(**param_values: Sequence[float | int]) -> tuple[Hyperparams, ...]:
    """Return every combination of the hyperparameter values in ascending order."""
    return tuple(
        dict(zip(param_values, values))
        for values in sorted(product(*param_values.values()))
    )


def merge_fold_sums(sums: Mapping[Fold, Sums], folds: Collection[Fold]) -> Sums:
    """Merge the sufficient statistics of the given folds."""
    return reduce(add, (sums[fold] for fold in folds))


def tune(
    spark: SparkSession,
    learner: Learner,
    param_grid: Sequence[Hyperparams],
    features: Sequence[str],
) -> TunedModel | None:
    """Cross-validate the grid and refit with the hyperparameters that have the lowest mean RMSE.

    Ties go to the earliest grid entry. Return None if there are no training rows.
    """
    folds = sorted(fold for fold in learner.moments if fold is not TEST_FOLD)
    if not folds:
        return None

    def evaluate_fold(params: Hyperparams, fold: int) -> float:
        return learner.rmse(
            learner.fit(params, [other for other in folds if other != fold]), fold
        )

    cv_rmse, best_idx = [None] * len(param_grid), 0
    if len(folds) > 1:
        fold_rmses = run_concurrently(
            spark,
            [partial(evaluate_fold, *trial) for trial in product(param_grid, folds)],
        )
        cv_rmse = [
            fmean(fold_rmses[i : i + len(folds)])
            for i in range(0, len(fold_rmses), len(folds))
        ]
        best_idx = cv_rmse.index(min(cv_rmse))

    fitted = learner.fit(param_grid[best_idx], folds)
    train_moments = merge_fold_sums(learner.moments, folds)
    test_moments = learner.moments.get(TEST_FOLD)
    metrics = Metrics(
        settings=list(param_grid),
        cv_rmse=cv_rmse,
        best=best_idx,
        test_rmse=learner.rmse(fitted, TEST_FOLD) if test_moments else None,
        baseline_rmse=(
            fit_mean_baseline(train_moments).rmse(test_moments)
            if test_moments
            else None
        ),
        n_train=train_moments.n,
        n_test=test_moments.n if test_moments else 0,
        label_mean=fit_mean_baseline(
            train_moments + test_moments if test_moments else train_moments
        ).intercept,
    )
    return TunedModel(
        learner.model(fitted),
        list(features),
        metrics,
        fitted if isinstance(fitted, LinearFit) else None,
    )
