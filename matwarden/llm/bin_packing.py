"""Bin packing within a single partition, and lower bounds on the optimal bin count."""

from bisect import bisect_left, insort

import numpy as np

# Maximum number of steps to try for the Fekete-Schepers step functions.
_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's 0-based bin index and its offset within that bin.

    Items are processed by descending length, with ties in input order. Each item is assigned to the
    fullest bin that has enough free space.
    """
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_spaces: list[int] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[index]
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space - length not in bins_by_free_space:
            insort(free_spaces, free_space - length)
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function rescales lengths so that any set of items that fits in a bin still
    fits. The total rescaled length therefore also gives a lower bound, often a tighter one. This
    returns the best bound over the functions in Fekete and Schepers, "New classes of fast lower
    bounds for bin packing problems": the identity and the step functions. Each is applied after
    dropping items below a cutoff and counting items too large to share a bin with any remaining
    item as full bins.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    cutoffs = np.append(0, sizes[2 * sizes <= capacity])
    # With a cutoff of half the capacity, every item larger than that counts as a full bin.
    starts = np.searchsorted(2 * sizes, np.append(2 * cutoffs, capacity))
    ends = np.searchsorted(
        2 * sizes, np.append(2 * (capacity - cutoffs), capacity), "right"
    )
    full_bins = counts.sum() - np.append(0, np.cumsum(counts))[ends]

    def compute_bound(rescaled: np.ndarray, bin_size: int) -> int:
        prefix_sums = np.append(0, np.cumsum(rescaled * counts))
        return int(
            np.max(full_bins - (prefix_sums[starts] - prefix_sums[ends]) // bin_size)
        )

    best_bound = compute_bound(sizes, capacity)
    for steps in range(1, _MAX_STEPS + 1):
        quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
        rescaled = quotients * np.where(remainders == 0, steps, steps + 1)
        best_bound = max(best_bound, compute_bound(rescaled, steps * (steps + 1)))
    return best_bound
