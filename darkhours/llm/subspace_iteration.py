"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky 2006). Each matrix
product requires a full pass over the data, at a cost nearly independent of the column count. The
block is therefore oversampled, and one extra column estimates the lower bound of the spectrum.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from darkhours.errors import ConvergenceError

CovarianceProduct = Callable[[np.ndarray], np.ndarray]

_FIRST_DEGREE = 4
_MAX_DEGREE = 10

# Cap the filter's amplification of any one direction so the others are not lost to rounding error.
_MAX_GAIN = 1e10


class Eigenpairs(NamedTuple):
    """Descending eigenvalues, unit eigenvectors as columns, max relative residual and pass count."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    product: CovarianceProduct, dim: int, k: int, tolerance: float = 1e-13
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of a non-zero ``dim`` x ``dim`` covariance matrix V.

    Converges when every residual ``|Vq - eq|`` is at most ``tolerance`` times the largest
    eigenvalue. An iteration that fails to halve the residual indicates an eigenvalue cluster wider
    than the block. The block size is then doubled, which guarantees termination.
    """
    rng = np.random.default_rng(0)
    operator = _CovarianceOperator(product, rng.standard_normal(dim))
    block = rng.standard_normal((dim, min(2 * k + 8, dim)))
    degree, best_residual = _FIRST_DEGREE, np.inf
    while True:
        values, vectors, products = _rayleigh_ritz(
            basis := np.linalg.qr(block).Q, operator(basis)
        )
        residuals = np.linalg.norm(products - vectors * values, axis=0)[:k] / values[0]
        max_residual = residuals.max()
        block_size = len(values)
        if max_residual <= tolerance:
            return Eigenpairs(
                values[:k], vectors[:, :k], float(max_residual), operator.passes
            )
        if block_size == dim:
            raise ConvergenceError(
                f"Rounding errors keep the residual at {max_residual:.1e}"
            )

        n_converged = np.argmax(residuals > tolerance)
        locked = vectors[:, :n_converged]
        active = (array[..., n_converged:] for array in (values, vectors, products))
        damped_interval = min(operator.lower_bound(), values[-1]), values[-1]
        filtered = _apply_chebyshev_filter(
            operator, locked, *active, damped_interval, degree
        )
        stalled = degree == _MAX_DEGREE and max_residual > best_residual / 2
        new_vectors = rng.standard_normal(
            (dim, min(block_size, dim - block_size) if stalled else 0)
        )
        block = np.hstack([locked, filtered, new_vectors])
        # The first filter uses a rough spectrum estimate, so exclude it from stall detection.
        degree, best_residual = _MAX_DEGREE, (
            min(best_residual, max_residual) if degree == _MAX_DEGREE else np.inf
        )


class _CovarianceOperator:
    """Multiplies by the covariance matrix and performs one Lanczos step in the same pass."""

    def __init__(self, product: CovarianceProduct, start: np.ndarray):
        self._product, self._next = product, start
        self._basis = self._images = np.empty((len(start), 0))
        self.passes = 0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        basis_size = self._basis.shape[1]
        probe = np.linalg.qr(np.column_stack([self._basis, self._next])).Q[
            :, basis_size:
        ]
        products, probe_product = np.hsplit(
            self._product(np.hstack([block, probe])), [block.shape[1]]
        )
        self._basis = np.hstack([self._basis, probe])
        self._images = np.hstack([self._images, probe_product])
        self._next = self._images[:, -1]
        self.passes += 1
        return products

    def lower_bound(self) -> float:
        """Return the smallest Ritz value of the Lanczos basis minus its residual, clamped at 0."""
        values, vectors, products = _rayleigh_ritz(self._basis, self._images)
        return max(
            values[-1] - np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1]),
            0.0,
        )


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return an orthonormal basis's descending Ritz values, vectors and covariance products."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    operator: _CovarianceOperator,
    locked: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
    products: np.ndarray,
    damped_interval: tuple[float, float],
    max_degree: int,
) -> np.ndarray:
    """Apply a Chebyshev polynomial bounded by 1 on ``damped_interval`` that grows rapidly above it.

    Converged (``locked``) directions are projected out at each step of the recurrence.
    """
    low, high = damped_interval
    centre = (high + low) / 2
    radius = max((high - low) / 2, abs(values[0]) / _MAX_GAIN, np.finfo(float).tiny)
    growth_rate = np.arccosh(max((values[0] - centre) / radius, 1.01))
    degree = min(int(np.log(_MAX_GAIN) / growth_rate), max_degree)

    previous = vectors
    current = (products - centre * vectors) / radius
    for _ in range(degree - 1):
        current -= locked @ (locked.T @ current)
        previous, current = (
            current,
            2 * (operator(current) - centre * current) / radius - previous,
        )
    return current
