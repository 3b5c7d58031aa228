"""Feature binning: compute the candidate split thresholds for tree models.

Spark ML bins by quantile. For a long-tailed feature such as departure delay, that puts everything from one hour
to one day into the last bin, where no split can separate it. Here the bins are chosen to keep within-bin
variance low. The label is not used, so there is no target leakage into the validation folds.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebird.functions.cells import quoted, require_integers

# Values are bucketed by their leading bits. This is exact below 4,096 and gives under 90,000 buckets per feature.
_SIGNIFICANT_BITS = 12

# Bins are merged from this many roughly equal-frequency slices, so a few outliers cannot each take up a bin.
_SLICES = 1_024

# The inclusive upper bound of each bin, by feature.
Cuts = dict[str, list[int]]


def _compute_histograms(df: DataFrame, features: Sequence[str]) -> DataFrame:
    dropped_bits = (
        f"greatest(int(log2(abs(bigint(value)))) + 1 - {_SIGNIFICANT_BITS}, 0)"
    )
    return (
        df.unpivot([], [quoted(name) for name in features], "feature", "value")
        .groupBy(
            "feature", F.expr(f"value & shiftleft(-1, {dropped_bits}) AS leading_bits")
        )
        .agg(
            F.count("*").alias("n"),
            F.expr("sum(double(value)) AS total"),
            F.max("value").alias("end"),
        )
    )


def _merge(histogram: pd.DataFrame, max_bins: int) -> list[int]:
    """Greedily merge the adjacent slices that add the least variance (Ward's method) and return the upper bounds."""
    counts = histogram.sort_values("end")
    slices = counts.groupby((counts.n.cumsum() - counts.n) * _SLICES // counts.n.sum())
    sizes = np.array(slices.n.sum())
    totals = np.array(slices.total.sum())
    upper_bounds = slices.end.max().tolist()
    while len(upper_bounds) > max_bins:
        left = np.argmin(
            np.diff(totals / sizes) ** 2 / (1 / sizes[:-1] + 1 / sizes[1:])
        )
        sizes[left + 1] += sizes[left]
        totals[left + 1] += totals[left]
        sizes = np.delete(sizes, left)
        totals = np.delete(totals, left)
        del upper_bounds[left]
    return upper_bounds


def compute_feature_cuts(
    df: DataFrame, features: Sequence[str], max_bins: Collection[int]
) -> dict[int, Cuts]:
    """Compute bin bounds of non-null features for each ``max_bins`` value in one pass. Empty input gives ``{}``."""
    require_integers(df, features)
    histograms = dict(
        list(_compute_histograms(df, features).toArrow().to_pandas().groupby("feature"))
    )
    if not histograms:
        return {}
    return {
        n_bins: {name: _merge(histograms[name], n_bins) for name in features}
        for n_bins in max_bins
    }
