"""Best-fit decreasing bin packing, with lower bounds for estimating the optimality gap."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_NUM_STEP_FUNCTIONS = 20
_MAX_THRESHOLDS = 128


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin that fits; return their 0-based bin IDs."""
    bin_ids = np.empty(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sorted_free_spaces: list[int] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        fit_index = bisect_left(sorted_free_spaces, length)
        if fit_index == len(sorted_free_spaces):
            bin_id, free_space = num_bins, capacity
            num_bins += 1
        else:
            free_space = sorted_free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_spaces[fit_index]
        bin_ids[item_index] = bin_id
        if not bins_by_free_space[free_space - length]:
            insort(sorted_free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that items that fit in one bin still do, so the
    transformed total bounds the bin count. This takes the best bound from the two families of
    Fekete and Schepers (2001) and their compositions. One ignores items below a threshold and
    assigns a whole bin to those that leave less free space than that threshold; the other rounds
    sizes down to steps of 1/k.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    threshold_step = max(1, capacity // (2 * _MAX_THRESHOLDS))
    thresholds = np.arange(0, capacity // 2 + 1, threshold_step)[:, None]
    transformed_sizes = np.where(
        sizes > capacity - thresholds, capacity, sizes * (sizes >= thresholds)
    )
    best_bound = -(-(transformed_sizes @ counts).max() // capacity)
    for k in range(1, _NUM_STEP_FUNCTIONS + 1):
        steps, remainder = np.divmod(transformed_sizes * (k + 1), capacity)
        rounded_sizes = np.where(
            remainder == 0, transformed_sizes * k, steps * capacity
        )
        best_bound = max(
            best_bound, -(-(rounded_sizes @ counts).max() // (k * capacity))
        )
    return int(best_bound)
