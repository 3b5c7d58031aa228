"""The three supported model families and their hyperparameter grids."""

import re
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from latebird.errors import RefusedInput
from latebird.models.linear import build_linear_learner
from latebird.models.trees import TreeLearner, binned_rows, forest, single_tree
from latebird.models.tuning import (
    FOLD_COLUMN,
    Hyperparams,
    TunedModel,
    build_param_grid,
    tune,
)
from latebird.session import run_concurrently

LINEAR = "linear_regression"
TREE = "decision_tree"
FOREST = "random_forest"

# Maps user-facing option numbers to algorithm names.
ALGORITHMS = {"1": LINEAR, "2": TREE, "3": FOREST}

# Matches an integer of any length in linear time, capturing its minus sign and its digits without leading zeros.
INTEGER_ARGUMENT_PATTERN = r"\s*(?:\+|(-))?0*([1-9][0-9]*|0)\s*"

LINEAR_GRID = build_param_grid(reg_param=[0.0, 0.5], elastic_net=[0.0, 0.5, 1.0])
TREE_GRID = build_param_grid(max_depth=[5, 10], max_bins=[10, 15])
DEEP_GRID = build_param_grid(max_depth=[15], max_bins=[10, 15])

_TREE_ESTIMATORS = {TREE: single_tree, FOREST: forest}


def parse_algorithm(argument: str | int | None) -> str:
    """Parse a user-supplied option (1, 2 or 3) into an algorithm name."""
    match = re.fullmatch(INTEGER_ARGUMENT_PATTERN, str(argument), re.ASCII)
    if not match:
        raise RefusedInput("algorithm_not_integer", repr(argument))
    name = ALGORITHMS.get("".join(match.groups("")))
    if not name:
        raise RefusedInput(
            "unknown_algorithm", f"{argument!r} is none of {', '.join(ALGORITHMS)}"
        )
    return name


def tune_algorithms(
    df: DataFrame,
    algorithms: Sequence[str],
    features: Sequence[str],
    label: str,
    seed: int,
    tree_grid: Sequence[Hyperparams] = TREE_GRID,
) -> dict[str, TunedModel]:
    """Tune the given algorithms on the same folds. Return an empty dict if there are no training rows.

    The linear model scans ``df`` once. Tree models scan it several times, so materialize it first when using them.
    """
    unknown = set(algorithms) - set(ALGORITHMS.values())
    if unknown:
        raise ValueError(f"Unknown algorithms: {', '.join(sorted(unknown))}")
    spark, df = df.sparkSession, df.select(FOLD_COLUMN, *features, label)
    with ExitStack() as stack:
        if any(name in _TREE_ESTIMATORS for name in algorithms):
            max_bins = {params["max_bins"] for params in tree_grid}
            forest_seed = seed if FOREST in algorithms else None
            binned = stack.enter_context(
                binned_rows(df, features, label, max_bins, forest_seed)
            )

        def tune_algorithm(name: str) -> TunedModel | None:
            if name == LINEAR:
                return tune(
                    spark,
                    build_linear_learner(df, features, label),
                    LINEAR_GRID,
                    features,
                )
            max_depth = max(params["max_depth"] for params in tree_grid)
            return tune(
                spark,
                TreeLearner(binned, _TREE_ESTIMATORS[name](seed), max_depth),
                tree_grid,
                features,
            )

        results = run_concurrently(
            spark, [partial(tune_algorithm, name) for name in algorithms]
        )
    return {name: model for name, model in zip(algorithms, results) if model}
