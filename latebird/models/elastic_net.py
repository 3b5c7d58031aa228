"""Elastic net regression from sufficient statistics aggregated by Spark.

The levels of a categorical feature are mutually exclusive, so their block of the normal equations is diagonal.
Storing that block separately keeps memory and time linear in the number of levels.
"""

import math
from dataclasses import dataclass

import numpy as np

from latebird.models.least_squares import LinearFit
from latebird.operators.moments import Moments

MAX_SWEEPS = 1_000

_TOLERANCE = 1e-12
_MIN_CURVATURE = 1e-13


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the sweep limit."""


@dataclass(frozen=True, eq=False)
class DesignSums:
    """Sufficient statistics: feature and label ``moments``, plus the one-hot ``levels`` of one more categorical.

    ``by_level`` has one row per level, holding the sums of ``(1, *moments.names)`` over the rows of that level.
    """

    moments: Moments
    levels: tuple
    by_level: np.ndarray

    @classmethod
    def without_levels(cls, moments: Moments) -> "DesignSums":
        return cls(moments, (), np.zeros((0, len(moments.names) + 1)))

    def __add__(self, other: "DesignSums") -> "DesignSums":
        return DesignSums(
            self.moments + other.moments, self.levels, self.by_level + other.by_level
        )

    def _effects(self, fit: LinearFit) -> np.ndarray:
        return np.array([fit.coefficients.get(level, 0.0) for level in self.levels])

    def bias(self, fit: LinearFit) -> float:
        """Return the mean residual (label minus prediction)."""
        return (
            fit.bias(self.moments)
            - float(self._effects(fit) @ self.by_level[:, 0]) / self.moments.n
        )

    def rmse(self, fit: LinearFit) -> float:
        """Return the root mean squared error."""
        effects = self._effects(fit)
        residual_sums = self.by_level @ fit.residual_weights(self.moments)
        mse_delta = (
            effects
            @ (effects * self.by_level[:, 0] - 2 * residual_sums)
            / self.moments.n
        )
        return math.sqrt(max(fit.rmse(self.moments) ** 2 + mse_delta, 0))


@dataclass(frozen=True)
class _ArrowheadMatrix:
    """The symmetric block matrix ``[[dense, border.T], [border, diag(diagonal)]]``."""

    dense: np.ndarray
    border: np.ndarray
    diagonal: np.ndarray

    def __matmul__(self, b: np.ndarray) -> np.ndarray:
        head, tail = np.split(b, [len(self.dense)])
        return np.concatenate(
            [
                self.dense @ head + tail @ self.border,
                self.border @ head + self.diagonal * tail,
            ]
        )

    def sweep(self, b: np.ndarray, target: np.ndarray, l1: np.ndarray) -> np.ndarray:
        """Run one coordinate descent sweep, updating the diagonal block in a single vectorised step."""

        def soft_threshold(value: np.ndarray, penalty: np.ndarray) -> np.ndarray:
            return value - np.clip(value, -penalty, penalty)

        k, b = len(self.dense), b.copy()
        dense_rhs = target[:k] - b[k:] @ self.border
        for j, row in enumerate(self.dense):
            b[j] = (
                soft_threshold(dense_rhs[j] - row @ b[:k] + row[j] * b[j], l1[j])
                / row[j]
            )
        b[k:] = soft_threshold(target[k:] - self.border @ b[:k], l1[k:]) / self.diagonal
        return b

    def solve(self, rhs: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Solve for the active coordinates via the Schur complement of the diagonal block; the others are 0."""
        k, solution = len(self.dense), np.zeros(len(rhs))
        dense_idx = np.flatnonzero(active[:k])
        border = self.border[:, dense_idx]
        inv_diag = active[k:] / self.diagonal
        eigvals, eigvecs = np.linalg.eigh(
            self.dense[np.ix_(dense_idx, dense_idx)] - border.T * inv_diag @ border
        )
        reduced_rhs = rhs[dense_idx] - (inv_diag * rhs[k:]) @ border
        solution[dense_idx] = eigvecs @ (
            reduced_rhs @ eigvecs / np.maximum(eigvals, _MIN_CURVATURE)
        )
        solution[k:] = inv_diag * (rhs[k:] - border @ solution[dense_idx])
        return solution


def _newton_step(
    gram: _ArrowheadMatrix, b: np.ndarray, target: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Take a Newton step with the current signs fixed, clipping penalised coefficients that would cross 0."""
    gradient = gram @ b - target
    step = gram.solve(-gradient - l1 * np.sign(b), (b != 0) | (l1 == 0))
    zero_crossings = np.divide(
        -b, step, out=np.full(len(b), np.inf), where=(l1 > 0) & (b * step < 0)
    )

    def objective_delta(b_new: np.ndarray) -> float:
        return (b_new - b) @ (gradient + gram @ (b_new - b) / 2) + l1 @ (
            np.abs(b_new) - np.abs(b)
        )

    step_sizes = (0, min(zero_crossings.min(), 1), 1 / 16, 1 / 4, 1)
    return min(
        (np.where(size < zero_crossings, b + size * step, 0) for size in step_sizes),
        key=objective_delta,
    )


def _minimize(
    gram: _ArrowheadMatrix, target: np.ndarray, l1: np.ndarray, max_sweeps: int
) -> np.ndarray:
    """Minimise ``b'Gb / 2 - target'b + l1'|b|``, using coordinate descent for signs and Newton steps for magnitudes."""
    b = np.zeros(len(target))
    for _ in range(max_sweeps):
        b_new = gram.sweep(b, target, l1)
        if np.abs(b_new - b).max() <= _TOLERANCE * np.abs([*target, *b]).max():
            return b_new
        b, n_active = b_new, math.inf
        while np.count_nonzero(b) < n_active:
            b, n_active = _newton_step(gram, b, target, l1), np.count_nonzero(b)
    raise ConvergenceError(f"The elastic net is still moving after {max_sweeps} sweeps")


def fit_elastic_net(
    sums: DesignSums, reg_param: float, elastic_net: float, max_sweeps: int = MAX_SWEEPS
) -> LinearFit:
    """Minimise :func:`elastic_net_objective` or raise ``ConvergenceError``. Constant features get coefficient 0.

    Without regularisation, only the differences between a categorical feature's levels are identifiable. Their
    coefficients are then centred to a row-weighted mean of 0, so an unseen level gets the average effect.
    """
    moments, n = sums.moments, sums.moments.n
    covariance = (moments.scatter() / n**2).astype(float)
    means = (moments.totals / n).astype(float)
    freqs = sums.by_level[:, 0] / n
    level_cov = sums.by_level[:, 1:] / n - np.outer(freqs, means)
    std = np.sqrt([*covariance.diagonal()[:-1], *(freqs * (1 - freqs))])
    dense_idx, level_idx = map(np.flatnonzero, np.split(std, [len(means) - 1]))
    coefficients = np.zeros(len(std))
    if covariance[-1, -1]:
        # Centring the levels would make their block dense, so prepend an unpenalised intercept instead.
        scale = np.array([1, *std[std > 0]])
        dense_scale, level_scale = np.split(scale, [len(dense_idx) + 1])
        is_penalised = np.arange(len(scale)) > 0
        ridge = reg_param * (1 - elastic_net) / math.sqrt(covariance[-1, -1])
        dense = np.pad(covariance[np.ix_(dense_idx, dense_idx)], (1, 0)) / np.outer(
            dense_scale, dense_scale
        )
        border = np.column_stack(
            [freqs[level_idx], level_cov[np.ix_(level_idx, dense_idx)]]
        ) / np.outer(level_scale, dense_scale)
        gram = _ArrowheadMatrix(
            dense + np.diag([1, *[ridge] * len(dense_idx)]),
            border,
            1 / (1 - freqs[level_idx]) + ridge,
        )
        target = (
            np.array([0, *covariance[dense_idx, -1], *level_cov[level_idx, -1]]) / scale
        )
        b = _minimize(gram, target, reg_param * elastic_net * is_penalised, max_sweeps)
        coefficients[std > 0] = (b / scale)[1:]
    names = [*moments.names[:-1], *sums.levels]
    weights = np.array([*means[:-1], *freqs])
    for column in (
        set() if reg_param else {name[0] for name in names if isinstance(name, tuple)}
    ):
        level_mask = np.array(
            [isinstance(name, tuple) and name[0] == column for name in names]
        ) & (weights > 0)
        coefficients[level_mask] -= coefficients[level_mask] @ weights[level_mask]
    coefs_by_name = dict(zip(names, coefficients.tolist()))
    return LinearFit(sums.bias(LinearFit(0.0, coefs_by_name)), coefs_by_name)


def elastic_net_objective(
    fit: LinearFit, moments: Moments, reg_param: float, elastic_net: float
) -> float:
    """Return half the MSE plus the penalty that Spark ML's ``LinearRegression`` uses on standardised features."""
    std = np.sqrt((moments.scatter().diagonal() / moments.n**2).astype(float))
    if not std[-1]:
        return 0.0
    b = std[:-1] * [fit.coefficients[name] for name in moments.names[:-1]]
    penalty = elastic_net * np.abs(b).sum() + (1 - elastic_net) * (b @ b) / (
        2 * std[-1]
    )
    return float(fit.rmse(moments) ** 2 / 2 + reg_param * penalty)
