"""Picking each row's best scores out of a matrix, inside a task."""

import numpy as np

SCORE_DECIMALS = 6

_LANES = 256


def rounded(scores: np.ndarray) -> np.ndarray:
    """Scores in whole millionths, halves away from zero, so that float noise cannot order ties."""
    return np.trunc(scores * 10.0**SCORE_DECIMALS + np.copysign(0.5, scores))


def floors(reached: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row, a score below which none is among its best, given some that it has reached."""
    descending = -np.sort(-reached, axis=1)
    padded = np.pad(descending, ((0, 0), (0, 1)), constant_values=-np.inf)
    lowest = np.take_along_axis(
        padded, np.minimum(counts - 1, reached.shape[1])[:, None], axis=1
    )
    return np.fmax(lowest - 2 * 10.0**-SCORE_DECIMALS, np.finfo(float).min)


def contenders(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of the scores that may be among each row's best. -inf is no score."""
    lanes = scores
    if (depth := scores.shape[1] // _LANES) > 1:
        lanes = (
            scores[:, : depth * _LANES].reshape(len(scores), depth, _LANES).max(axis=1)
        )
    return np.divmod(
        np.flatnonzero(scores >= floors(lanes, counts)), max(scores.shape[1], 1)
    )


def winners(
    rows: np.ndarray, places: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which contenders are their row's best, and their ranks from 1; earlier places win ties."""
    order = np.lexsort((places, -rounded(scores), rows))
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows[order], rows[order])
    is_kept = ranks <= counts[rows[order]]
    return order[is_kept], ranks[is_kept].astype(np.int32)
