"""Exact nearest-neighbour search with LAESA pivot pruning (Micó, Oncina, Vidal, 1994).

By the triangle inequality, the difference between a point's and an entry's distances to any pivot
is a lower bound on the distance between them. Entries are evaluated in ascending order of that
bound until it exceeds the best distance found, which avoids many distance evaluations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pivot distances are stored as float32, so bounds are relaxed by more than their rounding error.
_ROUNDING_TOLERANCE = 2.0**-22


class NearestResult(NamedTuple):
    """Each point's nearest entry and squared distance, and the number of distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def select_pivots(candidates: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select `n_pivots` pivots by farthest-first traversal, starting from the first candidate."""
    pivots = candidates[:1]
    while len(pivots) < n_pivots:
        farthest = compute_pivot_distances(candidates, pivots).min(axis=1).argmax()
        pivots = np.vstack([pivots, candidates[farthest]])
    return pivots


def compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each integer point to each pivot."""
    squared_distances = np.column_stack(
        [_squared_distances(points, pivot) for pivot in pivots]
    )
    return np.sqrt(squared_distances).astype(np.float32)


def find_nearest(
    points: np.ndarray,
    pivot_distances: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> NearestResult:
    """Find each point's nearest entry, breaking ties by the lowest entry index.

    `pivot_distances` is the result of `compute_pivot_distances(points, pivots)`.
    """
    lower_bounds = np.zeros((len(points), len(entries)))
    for point_dists, entry_dists in zip(
        pivot_distances.T.astype(np.float64), compute_pivot_distances(entries, pivots).T
    ):
        pivot_bounds = np.abs(
            point_dists[:, None] - entry_dists
        ) - _ROUNDING_TOLERANCE * (point_dists[:, None] + entry_dists)
        np.maximum(lower_bounds, pivot_bounds, out=lower_bounds)
    order = np.argsort(lower_bounds, axis=1)

    best = order[:, 0].copy()
    errors = _squared_distances(points, entries[best])
    active = np.arange(len(points))
    evaluations = len(points)
    for next_entries in order.T[1:]:
        # Evaluate an entry even if it can only tie, because it may have a lower index.
        active = active[
            lower_bounds[active, next_entries[active]] ** 2 <= errors[active]
        ]
        candidates = next_entries[active]
        best_errors = errors[active]
        new_errors = _squared_distances(points[active], entries[candidates])
        is_better = (new_errors < best_errors) | (
            (new_errors == best_errors) & (candidates < best[active])
        )
        best[active[is_better]], errors[active[is_better]] = (
            candidates[is_better],
            new_errors[is_better],
        )
        evaluations += len(active)
    return NearestResult(best, errors, evaluations)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)
