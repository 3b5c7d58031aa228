"""Ordinary least squares, solved from the normal equations aggregated by Spark.

In every :class:`Moments` here, the last column is the label and the others are the features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from latebird.operators.moments import Moments

_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one coefficient per feature, on the original feature scale."""

    intercept: float
    coefficients: dict

    @classmethod
    def from_terms(cls, terms: list) -> "LinearFit":
        """Rebuild a fit from :meth:`terms`, restoring ``(column, level)`` tuples that JSON serialised as lists."""
        (_, intercept), *coefs = terms
        return cls(
            intercept,
            {
                name if isinstance(name, str) else tuple(name): value
                for name, value in coefs
            },
        )

    def residual_weights(self, moments: Moments) -> list[float]:
        """Express the residual (label minus prediction) as linear weights on ``(1, *moments.names)``."""
        return [
            -self.intercept,
            *(-self.coefficients.get(name, 0.0) for name in moments.names[:-1]),
            1.0,
        ]

    def _residual_sums(self, moments: Moments) -> tuple[Fraction, Fraction]:
        weights = self.residual_weights(moments)
        scale = max(Fraction(weight).denominator for weight in weights)
        int_weights = np.array(
            [int(Fraction(weight) * scale) for weight in weights], dtype=object
        )
        products = moments.matrix @ int_weights
        return Fraction(products[0], scale), Fraction(
            products @ int_weights, scale * scale
        )

    def bias(self, moments: Moments) -> float:
        """Return the mean residual (label minus prediction) over the rows summarised by ``moments``."""
        return float(self._residual_sums(moments)[0] / moments.n)

    def rmse(self, moments: Moments) -> float:
        """Return the root mean squared error over the rows summarised by ``moments``."""
        return math.sqrt(self._residual_sums(moments)[1] / moments.n)

    def r2(self, moments: Moments) -> float | None:
        """Return the fraction of label variance explained by the fit, or None if the label is constant."""
        label_scatter = moments.scatter()[-1, -1]
        return (
            float(1 - self._residual_sums(moments)[1] * moments.n / label_scatter)
            if label_scatter
            else None
        )

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and coefficients as ``(name, value)`` pairs."""
        return [("intercept", self.intercept), *self.coefficients.items()]


def _fit_intercept(moments: Moments, coefficients) -> LinearFit:
    coefs_by_name = dict(zip(moments.names, map(float, coefficients)))
    return LinearFit(LinearFit(0.0, coefs_by_name).bias(moments), coefs_by_name)


def fit_mean_baseline(moments: Moments) -> LinearFit:
    """Fit an intercept-only baseline that always predicts the mean label."""
    return _fit_intercept(moments, [])


def _eliminate(matrix: np.ndarray, pivot: int) -> np.ndarray:
    """Apply one exact Gauss-Jordan step. A constant or collinear feature has a zero pivot and is skipped."""
    if not matrix[pivot, pivot]:
        return matrix
    pivot_row = matrix[pivot] / Fraction(matrix[pivot, pivot])
    matrix = matrix - np.outer(matrix[:, pivot], pivot_row)
    matrix[pivot] = pivot_row
    return matrix


def _solve_normal_equations(moments: Moments) -> np.ndarray:
    matrix = moments.scatter()
    for pivot in range(len(matrix) - 1):
        matrix = _eliminate(matrix, pivot)
    return matrix


def fit_least_squares(moments: Moments) -> LinearFit:
    """Fit ordinary least squares. Features that are constant or collinear with earlier ones get coefficient 0."""
    return _fit_intercept(moments, _solve_normal_equations(moments)[:-1, -1])


def has_unique_fit(moments: Moments) -> bool:
    """Return True if no feature is constant or perfectly collinear with the others."""
    return all(_solve_normal_equations(moments).diagonal()[:-1])


def unexplained_variance_ratio(moments: Moments) -> float | None:
    """Return ``1 - r2`` for the least-squares fit: exactly 0 for a perfect fit, None if the label is constant."""
    label_scatter = moments.scatter()[-1, -1]
    return (
        float(_solve_normal_equations(moments)[-1, -1] / label_scatter)
        if label_scatter
        else None
    )


def forward_selection(moments: Moments) -> Iterator[tuple[str, float]]:
    """Yield ``(feature, rmse)`` for each step of greedy forward selection, breaking ties by feature name."""
    matrix, remaining = moments.scatter(), sorted(moments.names[:-1])
    while remaining:
        candidates = {
            name: _eliminate(matrix, moments.names.index(name)) for name in remaining
        }
        errors = {
            name: math.sqrt(candidate[-1, -1] / moments.n**2)
            for name, candidate in candidates.items()
        }
        best_feature = next(
            name
            for name in remaining
            if errors[name] <= min(errors.values()) * (1 + _TOLERANCE)
        )
        matrix = candidates[best_feature]
        remaining.remove(best_feature)
        yield best_feature, errors[best_feature]
