"""Best-fit decreasing bin packing, with lower bounds that can prove a packing optimal."""

from bisect import bisect_left, insort

import numpy as np

_MAX_STAIRCASE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that can hold it.

    Returns each item's bin id (the index of the bin's first item) and offset in that bin. Ties are broken by position.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    residual_capacities: list[int] = []
    bins_by_residual: dict[int, list[int]] = {}
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(residual_capacities, length)
        if index == len(residual_capacities):
            bin_id, residual = item, capacity
        else:
            residual = residual_capacities[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[index], bins_by_residual[residual]
        bin_ids[item], offsets[item] = bin_id, capacity - residual
        residual -= length
        if residual not in bins_by_residual:
            insort(residual_capacities, residual)
        bins_by_residual.setdefault(residual, []).append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function rescales items so that any set that fits in one bin still does, which makes the scaled
    volume a lower bound. This uses Fekete and Schepers' compositions: items below a threshold count as zero, and those
    above the capacity minus the threshold count as full bins. The rest keep their size or are mapped by a k-step
    staircase function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.r_[0, sizes[2 * sizes <= capacity], (capacity + 1) // 2]
    starts = np.searchsorted(sizes, thresholds)
    ends = np.searchsorted(sizes, capacity - thresholds, "right")
    bound = 0
    scalings = [(sizes, capacity)]
    for steps in range(1, _MAX_STAIRCASE_FUNCTIONS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        scalings.append(
            (
                np.where(remainder == 0, steps * sizes, quotient * capacity),
                steps * capacity,
            )
        )
    for scaled_sizes, scaled_capacity in scalings:
        cum_volume = np.r_[0, np.cumsum(scaled_sizes * counts)]
        cum_count = np.r_[0, np.cumsum(counts)]
        volumes = (
            cum_volume[ends]
            - cum_volume[starts]
            + scaled_capacity * (cum_count[-1] - cum_count[ends])
        )
        bound = max(bound, -(-int(volumes.max()) // scaled_capacity))
    return bound
