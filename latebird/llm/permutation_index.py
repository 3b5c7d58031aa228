"""A single shard of a permutation index, which represents each vector by a ranked list of its nearest pivots.

See Amato, Gennaro and Savino, "MI-File: Using Inverted Files for Scalable Approximate Similarity Search" (2014).
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from latebird.llm.batches import lengths_to_offsets

_VECTORS_PER_PRODUCT = 2048
_CALIBRATION_QUERIES = 256


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero vectors, returning the unit vectors and the original norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / max_abs / scaled_norms, (max_abs * scaled_norms).ravel()


@dataclass(frozen=True)
class Pivots:
    """Pivot data shared by all shards. ``cosines[d]`` is the expected cosine at footrule distance ``2 * d``."""

    points: np.ndarray
    prefix_length: int
    cosines: np.ndarray
    rerank_share: float = 1.0

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's ``prefix_length`` nearest pivots by cosine similarity, nearest first."""
        prefixes = []
        for start in range(0, len(vectors), _VECTORS_PER_PRODUCT):
            distances = -(
                normalize_vectors(vectors[start : start + _VECTORS_PER_PRODUCT])[0]
                @ self.points.T
            ).astype(np.float32)
            nearest = np.sort(
                np.argpartition(distances, self.prefix_length - 1)[
                    :, : self.prefix_length
                ]
            )
            order = np.take_along_axis(distances, nearest, 1).argsort(kind="stable")
            prefixes.append(np.take_along_axis(nearest, order, 1).astype(np.int16))
        return np.concatenate(prefixes)


class Shard:
    """An inverted index from each pivot to the vectors whose permutation contains it, and its position in each."""

    def __init__(self, pivots: Pivots, vectors: np.ndarray, permutations: np.ndarray):
        self._pivots = pivots
        self._lengths = normalize_vectors(vectors)[1]
        by_pivot = np.argsort(permutations, axis=None, kind="stable")
        bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=len(pivots.points))
        )[1:-1]
        self._rows = np.split(
            (by_pivot // pivots.prefix_length).astype(np.int32), bounds
        )
        self._positions = np.split(
            (by_pivot % pivots.prefix_length).astype(np.int16), bounds
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance to every vector. Pivots missing from a prefix rank just after it."""
        k = self._pivots.prefix_length
        query_pivots = permutation.tolist()
        postings = [self._rows[pivot] for pivot in query_pivots]
        query_positions = np.repeat(
            np.arange(k, dtype=np.int16), list(map(len, postings))
        )
        max_positions = np.maximum(
            np.concatenate([self._positions[pivot] for pivot in query_pivots]),
            query_positions,
        )
        return k * (k + 1) - 2 * np.bincount(
            np.concatenate(postings), k - max_positions, len(self._lengths)
        ).astype(np.intp)

    def promise(self, permutation: np.ndarray) -> np.ndarray:
        """Estimate each vector's inner product with the query. Vectors of equal norm rank by footrule distance."""
        return self._pivots.cosines[self.footrule(permutation) // 2] * self._lengths

    def candidates(self, permutation: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return the row indices to rerank: the top fraction of the shard by estimated score, including ties."""
        estimates = self.promise(permutation)
        n = min(
            max(math.ceil(self._pivots.rerank_share * len(estimates)), min_candidates),
            len(estimates),
        )
        return np.flatnonzero(estimates >= np.partition(estimates, -n)[-n])


def fit_pivots(
    sample: np.ndarray, n_pivots: int, prefix_length: int, n_wanted: int, recall: float
) -> Pivots:
    """Select distinct pivots from a shuffled sample and calibrate the rerank fraction on that sample.

    ``recall`` is the fraction of each calibration query's top ``n_wanted`` neighbours by inner product that must be
    among its candidates.
    """
    unit_vectors = normalize_vectors(sample)[0]
    points = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:n_pivots]
    ]
    k = min(prefix_length, len(points))
    levels = np.arange(k * (k + 1) // 2 + 1)
    pivots = Pivots(points, k, cosines=np.ones(len(levels)))
    permutations = pivots.permutations(sample)
    queries = range(max(len(sample) - _CALIBRATION_QUERIES, 0), len(sample))

    # Map the n-th smallest distance to the n-th largest cosine so that the lookup table is monotonic.
    shard = Shard(pivots, sample, permutations)
    observed, counts = np.unique(
        [shard.footrule(permutations[query]) // 2 for query in queries],
        return_counts=True,
    )
    cosines = np.sort(unit_vectors[queries] @ unit_vectors.T, axis=None)[::-1]
    pivots = replace(
        pivots,
        cosines=np.interp(
            levels, observed, cosines[lengths_to_offsets(counts)[:-1] + counts // 2]
        ),
    )

    shard, required_fractions = Shard(pivots, sample, permutations), []
    for query in queries:
        estimates = shard.promise(permutations[query])
        nearest = [
            row
            for row in np.argsort(-(sample @ unit_vectors[query]))[: n_wanted + 1]
            if row != query
        ][:n_wanted]
        required_fractions += [
            (estimates > estimates[row]).mean() + 1 / len(sample) for row in nearest
        ]
    return replace(
        pivots, rerank_share=float(np.quantile(required_fractions or [1], recall))
    )
