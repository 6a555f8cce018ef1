"""An R-tree over count vectors for set similarity search (Zhang, Wu, Wang and Xing 2020).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. Within
a bucket, two sets share at most the smaller count, so the sum of the minima is an upper bound on
their overlap. The same bound holds between a set and the upper corner of a bounding box, which
allows whole subtrees to be pruned.
"""

import math
from fractions import Fraction

import numpy as np

FAN_OUT = 8


def count_vectors(
    token_hashes: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Build each set's count vector from the concatenated token hashes of all sets."""
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + token_hashes % n_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
        .astype(np.int32)
        .reshape(-1, n_buckets)
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether set pairs meet the Jaccard threshold, given their overlap and summed sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


class PackedRTree:
    """A packed R-tree: each level is an array of bounding boxes with up to ``FAN_OUT`` children.

    Each box stores only its upper corner and minimum set size, which is all the bound requires.
    """

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._entries = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._entries], sizes[self._entries])]
        while len(self._levels[0][0]) > FAN_OUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), FAN_OUT)
            level = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, level)

    def candidates(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of all sets that may meet the Jaccard threshold, most likely first."""
        size, boxes = point.sum(), np.zeros(1, np.intp)
        for corners, min_sizes in self._levels:
            boxes = (FAN_OUT * boxes[:, None] + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(corners)]
            overlap = np.minimum(corners[boxes], point).sum(axis=1)
            size_sum = size + np.maximum(min_sizes[boxes], overlap)
            is_candidate = meets_jaccard_threshold(overlap, size_sum, threshold)
            boxes = boxes[is_candidate]
        return self._entries[
            boxes[np.argsort((size_sum - 2 * overlap)[is_candidate], kind="stable")]
        ]


def _packing_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading, splitting the widest axis at subtree boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    points = coordinates[indices]
    indices = indices[
        np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
    ]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    halves = np.split(
        indices, [subtree_size * (math.ceil(len(indices) / subtree_size) // 2)]
    )
    return np.concatenate([_packing_order(coordinates, half) for half in halves])
