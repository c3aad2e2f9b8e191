"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions points by their distance from a vantage point. By the triangle inequality, two
points within ``reach`` of each other differ by at most ``reach`` in that distance. Extending the
inner partition past the boundary by that margin puts every close pair entirely in one partition,
so no cross-partition comparisons are needed.

Distances over all 64 bits concentrate so tightly around 32 that a wide overlap would duplicate many
of a node's points. However, a pair that differs in at most ``r`` bits differs in at most ``r // 2``
on one 32-bit half. One tree is therefore built per half, using the distance on that half wherever
it gives a better split. Every close pair is found by at least one of the two trees.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ALL_BITS = 2**64 - 1
_HALF_MASKS = (2**32 - 1, 2**64 - 2**32)

LEAF_SIZE = 256
_NUM_CANDIDATES = 6
_SPLIT_SAMPLE_SIZE = 1024
# Split a node only if its children retain at most this fraction of its candidate pairs.
_MAX_PAIR_SHARE = 0.97
_TILE_SIZE = 1024


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the maximum match distance."""

    mask: int
    reach: int


class Split(NamedTuple):
    metric: HammingMetric
    vantage: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.metric.mask)
        return (
            points[distances < self.radius + self.metric.reach],
            points[distances >= self.radius],
        )


def build_tree_metrics(max_distance: int) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return the candidate split metrics for each tree."""
    return [
        (HammingMetric(mask, max_distance // 2), HammingMetric(_ALL_BITS, max_distance))
        for mask in _HALF_MASKS
    ]


@dataclass(frozen=True)
class Router:
    """The upper levels of a tree, with one shard per leaf. Node n has children 2n and 2n + 1."""

    splits: dict[int, Split]
    shards: dict[int, int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, metrics: tuple[HammingMetric, ...], leaf_size: int
    ) -> "Router":
        splits, shards, stack = {}, {}, [(1, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (split := choose_split(points, metrics)):
                splits[node] = split
                stack += zip((2 * node, 2 * node + 1), split.sides(points))
            else:
                shards[node] = len(shards)
        return cls(splits, shards)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard id with its points. Points near a boundary are replicated to both sides."""
        stack = [(1, points)]
        while stack:
            node, points = stack.pop()
            if node in self.shards:
                yield self.shards[node], points
            elif len(points):
                stack += zip((2 * node, 2 * node + 1), self.splits[node].sides(points))


def choose_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> Split | None:
    """Return the sampled split with the fewest candidate pairs, or None if none prunes enough."""
    sample = points[:: 1 + len(points) // _SPLIT_SAMPLE_SIZE]
    candidates = sample[:: 1 + len(sample) // _NUM_CANDIDATES]
    best_split = None
    min_pairs = _MAX_PAIR_SHARE * len(sample) ** 2
    for metric in metrics:
        distances = np.bitwise_count((candidates[:, None] ^ sample) & metric.mask)
        num_bins = 65 + metric.reach
        bin_ids = (distances + num_bins * np.arange(len(candidates))[:, None]).ravel()
        cum_counts = (
            np.bincount(bin_ids, minlength=num_bins * len(candidates))
            .reshape(-1, num_bins)
            .cumsum(1)
        )
        pair_counts = (
            cum_counts[:, metric.reach :] ** 2 + (len(sample) - cum_counts[:, :65]) ** 2
        )
        candidate_idx, max_inner_distance = np.unravel_index(
            pair_counts.argmin(), pair_counts.shape
        )
        if pair_counts.min() < min_pairs:
            best_split = Split(
                metric, int(candidates[candidate_idx]), int(max_inner_distance) + 1
            )
            min_pairs = pair_counts.min()
    return best_split


def find_close_pairs(
    points: np.ndarray,
    metrics: tuple[HammingMetric, ...],
    max_distance: int,
    leaf_size: int = LEAF_SIZE,
) -> Iterator[np.ndarray]:
    """Yield close pairs of distinct points as (2, n) arrays. Pairs near a boundary may be duplicated."""
    stack = [np.sort(points)]
    while stack:
        points = stack.pop()
        if len(points) > leaf_size and (split := choose_split(points, metrics)):
            stack += split.sides(points)
        else:
            yield from _brute_force_pairs(points, max_distance)


def _brute_force_pairs(
    sorted_points: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    tiles = [
        sorted_points[start : start + _TILE_SIZE]
        for start in range(0, len(sorted_points), _TILE_SIZE)
    ]
    for i, left in enumerate(tiles):
        for right in tiles[i:]:
            matches = np.flatnonzero(
                np.bitwise_count(left[:, None] ^ right) <= max_distance
            )
            pairs = np.stack([left[matches // len(right)], right[matches % len(right)]])
            if (is_ordered := pairs[0] < pairs[1]).any():
                yield pairs[:, is_ordered]
