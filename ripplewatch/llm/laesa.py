"""Exact nearest-neighbor search in a codebook using LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot
is a lower bound on the distance between them. Entries are evaluated in order of that bound until it
exceeds the best distance found. The bounds are floats and are only used for pruning; the result is
always determined by exact integer distances.
"""

from typing import NamedTuple

import numpy as np

# Relative to the distances a bound is computed from; well above float32 rounding error.
_ROUNDING_TOLERANCE = 1e-6
# Points are searched in blocks of about this many lower bounds.
_MAX_BOUNDS_PER_BLOCK = 2**20


class NearestResult(NamedTuple):
    index: np.ndarray
    squared_distance: np.ndarray
    n_evaluations: np.ndarray
    """Number of exact distance computations for each point."""


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared distances from integer points to a single point, or row-wise to ``others``."""
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


def select_farthest_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select well-separated pivots by farthest-first traversal of the candidates."""
    pivot_indices = []
    min_distances = squared_distances(candidates, candidates[0])
    for _ in range(n_pivots):
        pivot_indices.append(min_distances.argmax())
        distances = squared_distances(candidates, candidates[pivot_indices[-1]])
        min_distances = (
            np.minimum(min_distances, distances)
            if len(pivot_indices) > 1
            else distances
        )
    return candidates[pivot_indices]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of shape ``(n_points, n_pivots)``."""
    sq_distances = np.column_stack(
        [squared_distances(points, pivot) for pivot in pivots]
    )
    return np.sqrt(sq_distances).astype(np.float32)


def nearest_entries(
    points: np.ndarray,
    point_pivots: np.ndarray,
    entries: np.ndarray,
    entry_pivots: np.ndarray,
) -> NearestResult:
    """Find each point's nearest entry given their pivot distances. Ties go to the lowest index."""
    block_size = max(1, _MAX_BOUNDS_PER_BLOCK // len(entries))
    block_results = [
        _search(
            points[i : i + block_size],
            point_pivots[i : i + block_size],
            entries,
            entry_pivots,
        )
        for i in range(0, len(points), block_size)
    ]
    return NearestResult(*map(np.concatenate, zip(*block_results)))


def _search(
    points: np.ndarray,
    point_pivots: np.ndarray,
    entries: np.ndarray,
    entry_pivots: np.ndarray,
) -> NearestResult:
    lower_bounds = np.zeros((len(points), len(entries)), np.float32)
    for point_distances, entry_distances in zip(point_pivots.T, entry_pivots.T.copy()):
        differences = point_distances[:, None] - entry_distances
        np.maximum(lower_bounds, np.abs(differences, out=differences), out=lower_bounds)
    lower_bounds -= _ROUNDING_TOLERANCE * (
        point_pivots.max(axis=1, keepdims=True) + entry_pivots.max()
    )

    best_indices, n_evaluations = np.zeros((2, len(points)), np.int64)
    best_sq_distances = np.full(len(points), np.iinfo(np.int64).max)
    active = np.arange(len(points))
    for candidates in lower_bounds.argsort(axis=1).T:
        entry_indices = candidates[active]
        can_improve = lower_bounds[active, entry_indices] <= np.sqrt(
            best_sq_distances[active]
        )
        active = active[can_improve]
        entry_indices = entry_indices[can_improve]
        if not len(active):
            break
        n_evaluations[active] += 1
        sq_distances = squared_distances(points[active], entries[entry_indices])
        improvement = best_sq_distances[active] - sq_distances
        is_better = (improvement > 0) | (
            (improvement == 0) & (entry_indices < best_indices[active])
        )
        best_indices[active[is_better]], best_sq_distances[active[is_better]] = (
            entry_indices[is_better],
            sq_distances[is_better],
        )
    return NearestResult(best_indices, best_sq_distances, n_evaluations)
