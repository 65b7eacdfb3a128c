"""Batched ridge regression for one half-step of implicit ALS.

The optimal factor x of a user or game solves (G + ridge * I + Z'Z) x = Z't, where G is the Gram
matrix of the fixed side's factors and each rating contributes one equation, a row of [Z | t]. See
Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008).

Equations are stored contiguously, and ``sizes`` holds the number of equations per problem.
"""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from meeplemill.functions.batches import sizes_to_offsets

_EQUATIONS_AT_ONCE, _SUMS_AT_ONCE = 1024, 64
# Small enough to leave a confidence of 1 unchanged in float64, while avoiding division by zero.
_MIN_WEIGHT = 2.0**-54
# Above this magnitude, one equation would dominate the Gram matrix and the others lose precision.
_MAX_GRAM_INPUT = 1e3


def equations(factors: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Build one row of [Z | t] per rating from its fixed-side factor."""
    sqrt_weights = np.sqrt(np.maximum(np.abs(strengths), _MIN_WEIGHT))
    rows = np.empty((len(factors), factors.shape[1] + 1), factors.dtype)
    np.multiply(factors, sqrt_weights[:, None], out=rows[:, :-1])
    rows[:, -1] = np.where(strengths > 0, (1 + strengths) / sqrt_weights, 0)
    return rows


@dataclass(frozen=True)
class LazyEquations:
    """``equations`` built on demand; ``others`` maps each rating to its row in ``factors``."""

    factors: np.ndarray
    others: np.ndarray
    strengths: np.ndarray

    def __getitem__(self, ratings: np.ndarray | slice) -> np.ndarray:
        return equations(
            self.factors.take(self.others[ratings], axis=0), self.strengths[ratings]
        )


class Sums:
    """Normal equation accumulator that stores the upper triangle of [Z | t]'[Z | t] per problem.

    ``values`` has one fixed-size row for each of the ``ids``.
    """

    def __init__(self, width: int, dtype: type):
        self.width = width
        self._upper = np.flatnonzero(np.triu(np.ones((width + 1, width + 1))))
        self.ids = np.empty(0, np.int64)
        self.values = np.zeros((0, len(self._upper)), dtype)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Merge partial sums for the given problem ids, which must be distinct."""
        slots = self._slots(ids)
        self.values[slots] += values.reshape(len(ids), len(self._upper))

    def absorb(
        self, ids: np.ndarray, rows: np.ndarray, sizes: np.ndarray, *, admit: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate the equations of tracked problems and return the remaining rows and sizes.

        With ``admit``, start tracking any problem whose equations take more space than their sums.
        """
        is_tracked = np.isin(ids, self.ids) | (
            admit & (sizes * rows.shape[1] > len(self._upper))
        )
        slots = np.zeros(len(ids), np.int64)
        slots[is_tracked] = self._slots(ids[is_tracked])
        for problems, row_idx in _batch_by_size(
            sizes, is_tracked & (sizes > 0), _SUMS_AT_ONCE
        ):
            batch = rows.take(row_idx, axis=0).astype(self.values.dtype, copy=False)
            # NumPy's matmul is slow for single rows, and when one operand is a view of the other.
            grams = batch.mT * batch if batch.shape[1] == 1 else batch.mT.copy() @ batch
            self.values[slots[problems]] += grams.reshape(len(batch), -1).take(
                self._upper, 1
            )
        return rows[np.repeat(~is_tracked, sizes)], np.where(is_tracked, 0, sizes)

    def solve(self, ridge: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, float]:
        """Solve the accumulated normal equations; equivalent to the module-level ``solve``."""
        width, loss_reduction = self.width, 0.0
        packed_idx = np.zeros((width + 1, width + 1), np.int64)
        packed_idx.flat[self._upper] = np.arange(len(self._upper))
        packed_idx = np.maximum(packed_idx, packed_idx.T)[:width]
        solutions = np.zeros((len(self.ids), width))
        active_idx = np.flatnonzero(ridge > 0)
        for start in range(0, len(active_idx), _SUMS_AT_ONCE):
            problems = active_idx[start : start + _SUMS_AT_ONCE]
            ztz, rhs = np.split(
                self.values[problems].take(packed_idx, axis=1), [width], axis=2
            )
            regularized_gram = gram + ridge[problems, None, None] * np.eye(width)
            x = np.linalg.solve(ztz + regularized_gram, rhs)
            solutions[problems] = x[:, :, 0]
            loss_reduction += float(np.vdot(x, rhs))
        return solutions, loss_reduction

    def _slots(self, ids: np.ndarray) -> np.ndarray:
        """Map distinct ids to row indices in ``values``, appending a zero row for each new id."""
        self.ids = np.append(self.ids, np.setdiff1d(ids, self.ids, assume_unique=True))
        self.values.resize((len(self.ids), len(self._upper)), refcheck=False)
        order = np.argsort(self.ids)
        return order[self.ids.searchsorted(ids, sorter=order)]


def compress(
    rows: np.ndarray | LazyEquations, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each tall problem to a square system with the same solution."""
    width, dtype = rows[:0].shape[1], rows[:0].dtype
    is_tall = sizes > 2 * width
    offsets = sizes_to_offsets(sizes)
    boundaries = [
        0,
        *np.column_stack([offsets[:-1], offsets[1:]])[is_tall].ravel(),
        offsets[-1],
    ]
    segments = [
        _gram_square_root(rows[start:end]) if i % 2 else rows[start:end]
        for i, (start, end) in enumerate(pairwise(boundaries))
    ]
    return np.concatenate(segments, dtype=dtype), np.where(is_tall, width, sizes)


def quantize_sums(
    values: np.ndarray, width: int, eigen_bounds: np.ndarray
) -> np.ndarray:
    """Return ``Sums.values`` with the bits below each system's precision zeroed.

    Z'Z is only used as part of G + ridge * I + Z'Z. ``eigen_bounds`` is a lower bound on that
    matrix's smallest eigenvalue, so the bits lost when adding the bound change a solution by only
    a few ULPs. Nothing is added to Z't, so it keeps full precision.
    """
    shift = eigen_bounds.astype(values.dtype)[:, None] * (
        np.triu_indices(width + 1)[1] < width
    )
    return values + shift - shift


def quantize_equations(
    rows: np.ndarray, sizes: np.ndarray, eigen_bounds: np.ndarray
) -> np.ndarray:
    """Return equivalent equations with Z'Z rounded to about the precision of ``quantize_sums``.

    A Householder reflection, which preserves inner products between columns, first moves all of a
    problem's t into its first equation. That row alone determines Z't and keeps full precision.
    """
    quantized = rows.copy()
    for problems, row_idx in _batch_by_size(sizes, sizes > 1):
        batch = rows[row_idx].astype(np.float64)
        normal = batch[:, :, -1:].copy()
        normal[:, 0] += np.copysign(np.linalg.norm(normal, axis=1), normal[:, 0])
        squared_norm = normal.mT @ normal
        batch -= (
            2
            * normal
            / np.where(squared_norm > 0, squared_norm, 1)
            * (normal.mT @ batch)
        )
        batch[:, 1:, -1] = 0
        max_norms = np.linalg.norm(batch[:, 1:], axis=1).max(axis=1)
        shift = eigen_bounds[problems] / np.maximum(
            4 * max_norms, np.finfo(rows.dtype).eps
        )
        batch = batch.astype(rows.dtype)
        shift = shift.astype(rows.dtype)[:, None, None]
        batch[:, 1:] = batch[:, 1:] + shift - shift
        quantized[row_idx] = batch
    return quantized


def solve(
    rows: np.ndarray | LazyEquations,
    sizes: np.ndarray,
    ridge: np.ndarray,
    gram: np.ndarray,
    output_dtype: type = np.float64,
) -> tuple[np.ndarray, float]:
    """Return each problem's exact solution and the total loss reduction over all-zero factors.

    A problem whose ridge is 0 has no positive rating and gets zeros. The shared part of the system
    is diagonal in the eigenbasis of G, so a problem with only n equations needs just an n-by-n
    system. For most users, n is small.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    solutions = np.zeros((len(sizes), len(gram)), output_dtype)
    loss_reduction = 0.0
    for problems, row_idx in _batch_by_size(sizes, ridge > 0):
        batch = rows[row_idx.ravel()].astype(np.float64, copy=False)
        unique_ridges, inverse = np.unique(ridge[problems], return_inverse=True)
        scale = ((np.maximum(eigenvalues, 0) + unique_ridges[:, None]) ** -0.5)[inverse]
        z = (batch[:, :-1] @ eigenvectors).reshape(*row_idx.shape, -1)
        z *= scale[:, None, :]
        t = batch[:, -1].reshape(*row_idx.shape, 1)
        num_equations, width = z.shape[1:]
        if _has_large_entries(batch):
            ridge_rows = np.broadcast_to(
                np.eye(width, width + 1), (len(z), width, width + 1)
            )
            r_factor = _qr_factor(np.hstack([np.dstack([z, t]), ridge_rows]))[:, :width]
            x = np.linalg.solve(r_factor[:, :, :-1], r_factor[:, :, -1:])
            loss_reduction += float(np.sum(r_factor[:, :, -1] ** 2))
        elif num_equations < width:
            dual = np.linalg.solve(z @ z.mT + np.eye(num_equations), t)
            x = z.mT @ dual
            loss_reduction += float(np.vdot(t - dual, t))
        else:
            rhs = z.mT @ t
            x = np.linalg.solve(z.mT @ z + np.eye(width), rhs)
            loss_reduction += float(np.vdot(x, rhs))
        solutions[problems] = (x[:, :, 0] * scale) @ eigenvectors.T
    return solutions, loss_reduction


def _gram_square_root(rows: np.ndarray) -> np.ndarray:
    """Return a square matrix R with R'R = rows'rows, which fully determines the solution."""
    rows_f64 = rows.astype(np.float64)
    if not _has_large_entries(rows_f64):
        with suppress(np.linalg.LinAlgError):
            return np.linalg.cholesky(rows_f64.T @ rows_f64, upper=True)
    return _qr_factor(rows_f64)


def _has_large_entries(rows: np.ndarray) -> bool:
    return max(rows.max(), -rows.min()) > _MAX_GRAM_INPUT


def _qr_factor(rows: np.ndarray) -> np.ndarray:
    """Compute ``_gram_square_root`` by QR, largest rows first to stay accurate for any weights."""
    order = np.argsort(
        -np.abs(rows[..., :-1]).max(axis=-1, keepdims=True), axis=-2, kind="stable"
    )
    return np.linalg.qr(np.take_along_axis(rows, order, axis=-2), mode="r")


def _batch_by_size(
    sizes: np.ndarray, mask: np.ndarray, max_problems: int = _EQUATIONS_AT_ONCE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-size problems selected by ``mask``, with their equation row indices."""
    offsets = sizes_to_offsets(sizes)
    for size in np.unique(sizes[mask]):
        same_size_idx = np.flatnonzero(mask & (sizes == size))
        batch_size = min(max(1, _EQUATIONS_AT_ONCE // size), max_problems)
        for start in range(0, len(same_size_idx), batch_size):
            problems = same_size_idx[start : start + batch_size]
            yield problems, offsets[problems, None] + np.arange(size)
