"""A k-d tree over count vectors, with batched range queries."""

from collections.abc import Iterator

import numpy as np

_VISIT_BATCH_SIZE = 1 << 15


class KdTree:
    """An array-backed k-d tree. Node k holds the points `order[first[k]:last[k]]`, bounded by `low[k]` and `high[k]`.

    An internal node's children are `left[k]` and `left[k] + 1`; a leaf has `left[k] == 0`. Bounding boxes fit their
    points tightly unless `tiling` is set. In that case they extend to the splitting planes, so every vector falls in
    exactly one leaf, even if it was not used to build the tree.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 1, tiling: bool = False):
        self.order = np.arange(len(points))
        root_box = np.zeros(points.shape[1], points.dtype), np.full_like(
            points[0], np.iinfo(points.dtype).max
        )
        spans, boxes, left = [(0, len(points))], [root_box], []
        for node, (start, end) in enumerate(spans):
            indices = self.order[start:end]
            subset = points[indices]
            mins, maxs = (
                (subset[0], subset[0])
                if len(subset) == 1
                else (subset.min(axis=0), subset.max(axis=0))
            )
            if not tiling:
                boxes[node] = mins, maxs
            if len(subset) <= leaf_size or (mins == maxs).all():
                left.append(0)
                continue
            axis, threshold = _find_balanced_split(subset)
            is_above = subset[:, axis] > threshold
            indices[:] = np.concatenate([indices[~is_above], indices[is_above]])
            middle = end - np.count_nonzero(is_above)
            low, high = boxes[node]
            right_low, left_high = low.copy(), high.copy()
            left_high[axis], right_low[axis] = threshold, threshold + 1
            left.append(len(spans))
            spans += [(start, middle), (middle, end)]
            boxes += [(low, left_high), (right_low, high)]
        self.left = np.array(left)
        self.first, self.last = np.array(spans).T
        self.low, self.high = (np.array(corners) for corners in zip(*boxes))

    def leaves_near(
        self, queries: np.ndarray, max_surplus: int, max_deficit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaf indices) for the leaves whose bounding box is in range of each query.

        A box is in range if the query's counts exceed it by at most `max_surplus` in total and fall short of it by at
        most `max_deficit`, so the L1 distance is at most their sum. Subtrees whose box is out of range are pruned.
        """
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.intp))]
        while stack:
            query_idx, nodes = stack.pop()
            if len(nodes) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(query_idx, 2), np.array_split(nodes, 2))
                continue
            counts = queries[query_idx]
            deltas = counts - np.minimum(
                np.maximum(counts, self.low[nodes]), self.high[nodes]
            )
            distance = np.einsum("ij->i", np.abs(deltas))
            net_delta = np.einsum("ij->i", deltas)
            in_range = (distance + net_delta <= 2 * max_surplus) & (
                distance - net_delta <= 2 * max_deficit
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            children = self.left[nodes]
            yield query_idx[children == 0], nodes[children == 0]
            query_idx = query_idx[children > 0]
            children = children[children > 0]
            if len(query_idx):
                stack.append(
                    (np.r_[query_idx, query_idx], np.r_[children, children + 1])
                )


def _find_balanced_split(points: np.ndarray) -> tuple[int, int]:
    """Return the axis where splitting at the mean is most balanced, and the left side's inclusive upper bound."""
    thresholds = points.sum(axis=0, dtype=np.int64) // len(points)
    axis = np.abs(2 * (points > thresholds).sum(axis=0) - len(points)).argmin()
    return axis, thresholds[axis]
