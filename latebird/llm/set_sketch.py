"""SetSketch: a mergeable set sketch whose register collision rate approximates Jaccard similarity.

Each register stores the minimum of one exponentially distributed hash over the elements, quantized on a logarithmic
scale with base ``BASE``. See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).
"""

from collections.abc import Collection

import numpy as np
import xxhash

REGISTER = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_ELEMENTS_PER_BLOCK = 512


class SetSketcher:
    """Builds mutually comparable sketches with ``n_registers`` registers."""

    def __init__(self, n_registers: int):
        seeds = (
            xxhash.xxh32_intdigest(b"register", seed) for seed in range(n_registers)
        )
        self._multipliers = np.fromiter(seeds, np.uint32) | 1

    def sketch(self, elements: Collection[bytes]) -> np.ndarray:
        """Compute the registers for a set. An empty set gives all zeros."""
        hashes = (
            np.fromiter(map(xxhash.xxh32_intdigest, elements), np.uint32, len(elements))
            | 1
        )
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _ELEMENTS_PER_BLOCK):
            block = (
                hashes[start : start + _ELEMENTS_PER_BLOCK, None] * self._multipliers
            )
            np.minimum(min_hashes, block.min(axis=0), out=min_hashes)
        exponential = -np.log1p(min_hashes / -(2.0**32)) / RATE
        return np.maximum(1 - np.log(exponential) / np.log(BASE), 0).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity between one non-empty set and each of several others.

    The likelihood is based on the counts of greater, smaller and equal registers, given the set sizes. With a base
    this close to 1, its maximum is a root of a quadratic.
    """
    n = len(sketch)
    n_greater = (sketch > other_sketches).sum(axis=1)
    n_smaller = (sketch < other_sketches).sum(axis=1)
    term = size / other_sizes * (n - n_greater)
    other_term = other_sizes / size * (n - n_smaller)
    return (
        term
        + other_term
        - np.sqrt((term - other_term) ** 2 + 4 * n_greater * n_smaller)
    ) / (2 * n)
