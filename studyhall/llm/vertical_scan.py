"""Branch and bound on decomposed data (BOND; de Vries, Mamoulis, Nes and Kersten, 2002), for inner products.

Vectors are stored with one column per dimension. A scan reads the columns in descending order of the anchor's absolute
components, and only for rows still set in a candidate bitmap. The minima and maxima of the unread columns bound each
row's remaining score, and a row is pruned as soon as it cannot be in the top k of any score window.
"""

from collections.abc import Sequence

import numpy as np

# Maximum number of pruning passes over the candidate bitmap per scan.
_REVISIONS = 8

type Window = tuple[float, float]


class VerticalScan:
    """A columnar scanner for one vector block. ``cells_read`` counts the components read across all scans."""

    def __init__(self, columns: np.ndarray):
        self.columns, self.cells_read = columns, 0
        self._extremes = np.stack([columns.min(axis=1), columns.max(axis=1)])

    def best_in_windows(
        self,
        anchor: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[Window],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top ``k`` eligible rows in each score window (bounds inclusive).

        Results are sorted by descending score, with ties broken by the lower row index.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
        contribution_bounds = np.sort(self._extremes[:, order] * anchor[order], axis=0)
        is_candidate = eligible.copy()
        scores = np.zeros(len(eligible), self.columns.dtype)
        step = -(-len(order) // _REVISIONS) or 1
        for start in range(0, len(order), step):
            row_idx, dimensions = (
                np.flatnonzero(is_candidate),
                order[start : start + step],
            )
            scores[row_idx] += anchor[dimensions] @ np.stack(
                [self.columns[dim].take(row_idx) for dim in dimensions]
            )
            self.cells_read += len(dimensions) * len(row_idx)
            min_gain, max_gain = contribution_bounds[:, start + step :].sum(axis=1)
            is_candidate[row_idx] = _top_k_candidate_mask(
                scores[row_idx], min_gain, max_gain, windows, k
            )

        row_idx = np.flatnonzero(is_candidate)
        row_idx = row_idx[np.argsort(-scores[row_idx], kind="stable")]
        top_k = (
            row_idx[(scores[row_idx] >= lower) & (scores[row_idx] <= upper)][:k]
            for lower, upper in windows
        )
        return [(indices, scores[indices]) for indices in top_k]


def _top_k_candidate_mask(
    partial_scores: np.ndarray,
    min_gain: float,
    max_gain: float,
    windows: Sequence[Window],
    k: int,
) -> np.ndarray:
    """Return a mask of remaining candidates, given that unread columns add between ``min_gain`` and ``max_gain``."""
    is_candidate = np.zeros(len(partial_scores), bool)
    for lower, upper in windows:
        if upper - lower >= max_gain - min_gain:
            # If k rows are guaranteed to fall in the window, raise its lower bound to the k-th best worst-case score.
            guaranteed = partial_scores[
                (partial_scores + min_gain >= lower)
                & (partial_scores + max_gain <= upper)
            ]
            if len(guaranteed) >= k:
                lower = np.partition(guaranteed, -k)[-k] + min_gain
        is_candidate |= (partial_scores + max_gain >= lower) & (
            partial_scores + min_gain <= upper
        )
    return is_candidate
