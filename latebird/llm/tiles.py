"""Pairwise document comparison within a tile: a group of candidates small enough for a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from latebird.llm.set_sketch import REGISTER, estimate_jaccard


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** n_bands``. With the
    defaults, this false negative rate is one in a million at exactly 0.8, and one in a billion at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_size: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent < 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 99"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.min_percent / 100) ** self.band_size))
        )

    @property
    def n_registers(self) -> int:
        return self.n_bands * self.band_size

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity worth verifying: six standard errors below the threshold."""
        threshold = self.min_percent / 100
        return threshold - 6 * math.sqrt(threshold * (1 - threshold) / self.n_registers)

    def shingles(self, words: list[bytes]) -> set[bytes]:
        """Return the distinct n-grams of ``shingle_words`` words. Shorter input gives one shingle, or none if empty."""
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))


def tokenize_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


class Tile:
    """Candidate documents with ``label``, ``n_shingles`` and ``registers``. A label identifies a connected component."""

    def __init__(self, rows: list[dict], similarity: SimilarityConfig):
        self._rows = sorted(rows, key=lambda row: row["label"])
        self._similarity = similarity
        self._least_estimate = similarity.least_estimate
        self._labels = np.array([row["label"] for row in self._rows])
        self._sizes = np.array([row["n_shingles"] for row in self._rows])
        registers = b"".join(row["registers"] for row in self._rows)
        self._registers = np.frombuffer(registers, REGISTER).reshape(len(rows), -1)

    def _likely_partners(self, i: int) -> np.ndarray:
        """Return the indices of rows after ``i`` that have a different label and pass the size and sketch filters."""
        sizes, size = self._sizes[i:], self._sizes[i]
        has_similar_size = 100 * np.minimum(
            sizes, size
        ) >= self._similarity.min_percent * np.maximum(sizes, size)
        candidates = i + np.flatnonzero(
            has_similar_size & (self._labels[i:] != self._labels[i])
        )
        if not len(candidates):
            return candidates
        estimates = estimate_jaccard(
            self._registers[i],
            size,
            self._registers[candidates],
            self._sizes[candidates],
        )
        return candidates[estimates >= self._least_estimate]

    def worth_reading(self, band: int) -> list[dict]:
        """Return the rows in any candidate pair. A pair that collides in several bands counts only in the first."""
        earlier_bands = self._registers.reshape(
            len(self._rows), -1, self._similarity.band_size
        )[:, :band]
        is_candidate = np.zeros(len(self._rows), bool)
        for i in range(len(self._rows) - 1):
            candidates = self._likely_partners(i)
            if len(candidates):
                candidates = candidates[
                    ~(earlier_bands[candidates] == earlier_bands[i])
                    .all(axis=2)
                    .any(axis=1)
                ]
                is_candidate[candidates] = True
                is_candidate[i] |= len(candidates) > 0
        return [self._rows[index] for index in np.flatnonzero(is_candidate)]

    def links(self) -> Iterator[tuple[int, int]]:
        """Verify candidate pairs on their ``text`` shingles and map each merged label to its component's minimum."""
        shingles: dict[int, set[bytes]] = {}
        for i in range(len(self._rows) - 1):
            for j in self._likely_partners(i).tolist():
                min_label, max_label = sorted(self._labels[[i, j]].tolist())
                if min_label == max_label:
                    continue
                for index in {i, j} - shingles.keys():
                    shingles[index] = self._similarity.shingles(
                        tokenize_words(self._rows[index]["text"])
                    )
                n_shared = len(shingles[i] & shingles[j])
                if 100 * n_shared >= self._similarity.min_percent * (
                    len(shingles[i]) + len(shingles[j]) - n_shared
                ):
                    self._labels[self._labels == max_label] = min_label
        label_map = {
            row["label"]: label for row, label in zip(self._rows, self._labels.tolist())
        }
        return (
            (old_label, new_label)
            for old_label, new_label in label_map.items()
            if old_label != new_label
        )
