"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each tree node computes every point's distance to its vantage point. By the triangle inequality,
two points within `radius` of each other differ by at most `radius` in that distance. The outer
branch holds points beyond a boundary and the inner branch holds points up to boundary + `radius`,
so every close pair shares at least one branch and no cross-branch comparison is needed.

Over all 64 bits, distances concentrate around 32, so the overlap would contain most points. The
bits are therefore partitioned into bands with smaller radii, such that a close pair is within the
radius of at least one band. Each band has its own tree, which falls back to the full fingerprint
when the band no longer separates the points.

The top of each tree is built from a sample, and its leaves are the shards that Spark shuffles the
points to. Tasks build the remaining levels. The sample affects only load balance, never the result.
"""

import math
from collections.abc import Iterator
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripstrata.runtime.session import group_count

ALL_BITS = 2**64 - 1
MIN_SHARD_POINTS = 1_000
MAX_SHARD_POINTS = 500_000
SAMPLE_PER_SHARD, MAX_SAMPLE = 50, 1_000_000
BATCHES_PER_DESCENT = 10
LEAF_POINTS = 256
VANTAGE_TRIALS = 3
PAIRS_PER_STEP = 1 << 20


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with an inclusive search `radius`."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


class Split(NamedTuple):
    """The split rule of a vantage-point tree node."""

    metric: HammingMetric
    vantage: np.uint64
    boundary: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split points into inner and outer branches that overlap by the search radius."""
        distances = self.metric.distances(points, self.vantage)
        is_inner = distances <= self.boundary + self.metric.radius
        return points[is_inner], points[distances > self.boundary]


class Shard(NamedTuple):
    """A leaf of a top tree. Oversized shards are searched one pair of blocks (tile) at a time."""

    number: int
    n_blocks: int


class Fork(NamedTuple):
    """An internal node of a top tree."""

    split: Split
    inner: "Fork | Shard"
    outer: "Fork | Shard"


def find_near_duplicate_edges(
    points_df: DataFrame, max_distance: int, max_shard_points: int = MAX_SHARD_POINTS
) -> DataFrame:
    """Return edges (`one`, `other`) between distinct `fingerprint` values within `max_distance`.

    Every close pair is found, but each shard emits only a spanning forest of its pairs, so the
    edge count of a dense cluster is linear in its size rather than quadratic. Each edge also has
    a `hub`: the representative point of its connected component within the shard.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    full_metric = HammingMetric(ALL_BITS, max_distance)
    tree_metrics = [(band, full_metric) for band in build_bands(max_distance)]
    trees = _build_top_trees(points_df, tree_metrics, max_shard_points)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, BATCHES_PER_DESCENT):
            fingerprints = (
                pa.Table.from_batches(batch_group)["fingerprint"]
                .to_numpy()
                .view(np.uint64)
            )
            for tree_id, tree in enumerate(trees):
                shard_ids, tile_ids, routed_points = map(
                    np.concatenate, zip(*_route_to_shards(tree, fingerprints))
                )
                yield pa.record_batch(
                    [
                        np.full(len(routed_points), tree_id),
                        shard_ids,
                        tile_ids,
                        routed_points.view(np.int64),
                    ],
                    names=["tree", "shard", "tile", "fingerprint"],
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["fingerprint"].to_numpy().view(np.uint64))
        pairs = find_close_pairs(
            fingerprints, tree_metrics[shard["tree"][0].as_py()], max_distance
        )
        src, dst, hub = _compute_spanning_edges(fingerprints, pairs)
        return pa.table({"one": src, "other": dst, "hub": hub})

    return (
        points_df.select("fingerprint")
        .mapInArrow(
            route_batches, "tree bigint, shard bigint, tile bigint, fingerprint bigint"
        )
        .groupBy("tree", "shard", "tile")
        .applyInArrow(search_shard, "one bigint, other bigint, hub bigint")
    )


def build_bands(max_distance: int) -> list[HammingMetric]:
    """Build disjoint bit bands such that every close pair is within at least one band's radius."""
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    return [
        HammingMetric(sum(1 << bit for bit in range(band, 64, len(radii))), radius)
        for band, radius in enumerate(radii)
    ]


def find_close_pairs(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse a tree over sorted points and yield each leaf's close pairs as (2, n) arrays."""
    rng, stack = np.random.default_rng(0), [points]
    while stack:
        node = stack.pop()
        split = _choose_split(node, metrics, rng) if len(node) > LEAF_POINTS else None
        if split:
            stack.extend(split.branches(node))
            continue
        chunk_size = max(1, PAIRS_PER_STEP // len(node))
        for start in range(0, len(node), chunk_size):
            chunk = node[start : start + chunk_size]
            candidates = node[start:]
            is_close = np.bitwise_count(chunk[:, None] ^ candidates) <= max_distance
            left_idx, right_idx = np.divmod(np.flatnonzero(is_close), len(candidates))
            if (above_diagonal := left_idx < right_idx).any():
                yield np.array(
                    [
                        chunk[left_idx[above_diagonal]],
                        candidates[right_idx[above_diagonal]],
                    ]
                )


def _choose_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], rng: np.random.Generator
) -> Split | None:
    """Return the best sampled split for the first metric that reduces comparisons, or None."""
    for metric in metrics:
        best_split = None
        min_pairs = 0.97 * len(points) ** 2
        for vantage in points[rng.integers(len(points), size=VANTAGE_TRIALS)]:
            histogram = np.bincount(
                metric.distances(points, vantage), minlength=65 + metric.radius
            )
            cumulative_counts = np.cumsum(histogram)
            pair_counts = (
                cumulative_counts[metric.radius :] ** 2
                + (len(points) - cumulative_counts[:65]) ** 2
            )
            if pair_counts.min() < min_pairs:
                best_split = Split(metric, vantage, int(pair_counts.argmin()))
                min_pairs = pair_counts.min()
        if best_split:
            return best_split
    return None


def _build_top_trees(
    points_df: DataFrame,
    tree_metrics: list[tuple[HammingMetric, ...]],
    max_shard_points: int,
) -> list[Fork | Shard]:
    n_points = points_df.count()
    n_shards = group_count(
        points_df.sparkSession, n_points, MIN_SHARD_POINTS, max_shard_points
    )
    if n_shards == 1:
        return [Shard(0, 1) for _ in tree_metrics]
    fraction = min(SAMPLE_PER_SHARD * n_shards, MAX_SAMPLE, n_points / 4) / n_points
    sample = (
        points_df.select("fingerprint").sample(fraction, seed=0).toArrow()[0].to_numpy()
    )
    rng, shard_ids = np.random.default_rng(0), count()

    def build_subtree(
        node: np.ndarray, metrics: tuple[HammingMetric, ...]
    ) -> Fork | Shard:
        split = (
            _choose_split(node, metrics, rng) if len(node) > SAMPLE_PER_SHARD else None
        )
        if split:
            return Fork(
                split,
                *[build_subtree(branch, metrics) for branch in split.branches(node)],
            )
        return Shard(
            next(shard_ids), math.ceil(2 * len(node) / fraction / max_shard_points)
        )

    return [build_subtree(sample.view(np.uint64), metrics) for metrics in tree_metrics]


def _route_to_shards(
    node: Fork | Shard, points: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (shard IDs, tile IDs, points) arrays covering every tile each point is assigned to."""
    if isinstance(node, Fork):
        for child, child_points in zip(
            (node.inner, node.outer), node.split.branches(points)
        ):
            if len(child_points):
                yield from _route_to_shards(child, child_points)
        return
    n_blocks = max(node.n_blocks, 2)
    block_ids = ((points * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(
        np.int64
    ) % n_blocks
    for shift in range(1, n_blocks):
        paired_block_ids = (block_ids + shift) % n_blocks
        tile_ids = np.minimum(block_ids, paired_block_ids) * n_blocks + np.maximum(
            block_ids, paired_block_ids
        )
        yield np.full(len(points), node.number), tile_ids, points


def _compute_spanning_edges(
    points: np.ndarray, pair_batches: Iterator[np.ndarray]
) -> np.ndarray:
    """Reduce the pairs to a spanning forest using union-find, returned as a (3, n) array.

    The rows hold each edge's endpoints and the smallest point (as signed int64) in its component.
    """
    points = np.sort(points.view(np.int64))
    parent = np.arange(len(points))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parent[indices]
        while ((ancestors := parent[roots]) != roots).any():
            parent[roots] = parent[ancestors]
            roots = parent[roots]
        parent[indices] = roots
        return roots

    edges = [np.empty((2, 0), np.int64)]
    for pairs in pair_batches:
        endpoints = np.searchsorted(points, pairs.view(np.int64))
        while endpoints.size:
            roots = find_roots(endpoints)
            roots_differ = roots[0] != roots[1]
            endpoints, roots = endpoints[:, roots_differ], roots[:, roots_differ]
            merged_roots, edge_indices = np.unique(roots.max(axis=0), return_index=True)
            parent[merged_roots] = roots.min(axis=0)[edge_indices]
            edges.append(endpoints[:, edge_indices])
    src, dst = np.concatenate(edges, axis=1)
    return points[np.array([src, dst, find_roots(src)])]
