"""Exact Hamming-distance search over 64-bit fingerprints using vantage-point trees.

Each node splits its fingerprints at their median distance from a vantage point. By the triangle inequality, if two
fingerprints are within ``max_distance`` of each other, their distances to that point differ by at most as much. Each
fingerprint is therefore a *primary* in one leaf, and a *replica* only in branches whose boundary is within that range.

A tree built on a sample partitions the fingerprints into shards. Each shard then searches a tree of its own primaries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyproof.llm.workers import map_batches
from tallyproof.session import get_shuffle_partitions

MAX_SAMPLE = 2**20

_MIN_SHARDS = 8
_MAX_SHARDS_PER_TREE = 16
_SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 96
_COMPARISONS_PER_BATCH = 2**16
_QUERY_BATCHES = 32
_EMPTY_FINGERPRINTS = np.empty(0, np.uint64)


class _SplitNode(NamedTuple):
    vantage: np.uint64
    radius: int
    inner: int


class VantageTree:
    """A vantage-point tree of distinct fingerprints. Each node is a leaf array or a split with adjacent children."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.nodes: list[np.ndarray | _SplitNode] = [points]
        for node_id, node_points in enumerate(self.nodes):
            if len(node_points) > leaf_size:
                vantage = node_points[len(node_points) // 2]
                distances = np.bitwise_count(node_points ^ vantage)
                cumulative_counts = np.bincount(distances).cumsum()[:-1]
                radius = int(np.abs(2 * cumulative_counts - len(node_points)).argmin())
                self.nodes[node_id] = _SplitNode(vantage, radius, len(self.nodes))
                self.nodes += [
                    node_points[distances <= radius],
                    node_points[distances > radius],
                ]

    def descend(
        self, primaries: np.ndarray, replicas: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Route points to leaves, yielding ``(leaf_id, primaries, replicas)``.

        Primaries are replicated only into the inner branch, so a pair is not compared in both branches.
        """
        stack = [(0, primaries, replicas)]
        while stack:
            node_id, primaries, replicas = stack.pop()
            if not isinstance(split := self.nodes[node_id], _SplitNode):
                yield node_id, primaries, replicas
            elif len(primaries) or len(replicas):
                primary_dist = np.bitwise_count(primaries ^ split.vantage)
                replica_dist = np.bitwise_count(replicas ^ split.vantage)
                is_outer = primary_dist > split.radius
                inner_limit = split.radius + max_distance
                inner_replicas = np.append(
                    replicas.compress(replica_dist <= inner_limit),
                    primaries[is_outer & (primary_dist <= inner_limit)],
                )
                stack.append((split.inner, primaries[~is_outer], inner_replicas))
                stack.append(
                    (
                        split.inner + 1,
                        primaries[is_outer],
                        replicas.compress(replica_dist + max_distance > split.radius),
                    )
                )

    def neighbours(
        self, primaries: np.ndarray, replicas: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, tree point) pairs within ``max_distance``, in batches of bounded size."""
        for leaf_id, *points_by_role in self.descend(primaries, replicas, max_distance):
            points = self.nodes[leaf_id]
            leaf_queries = np.concatenate(points_by_role)
            batch_size = _COMPARISONS_PER_BATCH // (len(points) + 1) + 1
            for start in range(0, len(leaf_queries), batch_size):
                queries = leaf_queries[start : start + batch_size]
                hits = np.flatnonzero(
                    np.bitwise_count(points[:, None] ^ queries) <= max_distance
                )
                if len(hits):
                    yield queries[hits % len(queries)], points[hits // len(queries)]


def find_spanning_edges(
    fingerprints_df: DataFrame, count: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) with the same connected components as all pairs within ``max_distance``.

    The input holds ``count`` distinct fingerprints. Each shard reduces its pairs to a spanning forest, so a dense
    component yields about one edge per member. A shard holds about ``shard_size`` primaries in memory and streams its
    replicas. Shard boundaries come from a sample of at most ``MAX_SAMPLE`` fingerprints, which does not affect the
    resulting components.
    """
    shards = _Shards.plan(fingerprints_df, count, max_distance, shard_size)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_chunks in groupby(
            _split_by_shard_and_role(batches), key=itemgetter(0)
        ):
            for edges in _find_shard_edges(shard_chunks, max_distance):
                yield pa.record_batch(
                    [endpoints.view(np.int64) for endpoints in edges],
                    ["node", "neighbour"],
                )

    sharded_df = map_batches(
        fingerprints_df, shards.deal, "shard BIGINT, visits BOOLEAN, fingerprint BIGINT"
    )
    # Shards are small in bytes but expensive to search, so AQE must not coalesce their partitions.
    partitioned_df = sharded_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), "shard"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("shard", "visits"),
        find_partition_edges,
        "node BIGINT, neighbour BIGINT",
    )


@dataclass(frozen=True)
class _Shards:
    """A partitioning plan that assigns fingerprints to shards.

    Shard overlap grows with tree depth, so large tables use a forest of shallow trees. By the pigeonhole principle,
    two fingerprints within Hamming distance ``reach`` match on at least one of ``reach + 1`` disjoint bit fields, so
    each (field, value) pair can have its own tree. Trees missing from ``trees`` consist of a single shard.
    """

    reach: int
    field_bits: int
    trees: dict[int, VantageTree]

    @classmethod
    def plan(
        cls, fingerprints_df: DataFrame, count: int, max_distance: int, shard_size: int
    ) -> "_Shards":
        num_shards = max(math.ceil(count / shard_size), _MIN_SHARDS)
        sample_modulus = max(
            count // min(num_shards * _SAMPLE_PER_SHARD, MAX_SAMPLE // 2), 1
        )
        sample_table = (
            fingerprints_df.filter(xxhash64("fingerprint") % sample_modulus == 0)
            .limit(MAX_SAMPLE)
            .toArrow()
        )
        sample = np.sort(sample_table["fingerprint"].to_numpy().view(np.uint64))
        field_bits = (
            0
            if num_shards <= _MAX_SHARDS_PER_TREE
            else min(num_shards.bit_length() + 1, 64 // (max_distance + 1))
        )
        shards = cls(max_distance, field_bits, {})
        for tree_ids in shards._homes(sample):
            for tree_id, indices in _group_indices_by_value(tree_ids):
                if len(indices) > _SAMPLE_PER_SHARD:
                    shards.trees[tree_id] = VantageTree(
                        sample[indices], _SAMPLE_PER_SHARD
                    )
        return shards

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per fingerprint and assigned shard, with ``visits`` set to true for replicas."""
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree_ids in self._homes(points):
                shard_ids, is_replica, chunks = zip(*self._route(points, tree_ids))
                sizes = [len(chunk) for chunk in chunks]
                columns = [
                    np.repeat(shard_ids, sizes),
                    np.repeat(is_replica, sizes),
                    np.concatenate(chunks).view(np.int64),
                ]
                yield pa.record_batch(columns, ["shard", "visits", "fingerprint"])

    def _route(
        self, points: np.ndarray, tree_ids: np.ndarray
    ) -> Iterator[tuple[int, bool, np.ndarray]]:
        single_shard = VantageTree(_EMPTY_FINGERPRINTS, 1)
        for tree_id, indices in _group_indices_by_value(tree_ids):
            for leaf_id, *points_by_role in self.trees.get(
                tree_id, single_shard
            ).descend(points[indices], _EMPTY_FINGERPRINTS, self.reach):
                yield from (
                    (tree_id << 32 | leaf_id, is_replica, chunk)
                    for is_replica, chunk in zip((False, True), points_by_role)
                )

    def _homes(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the tree id of every point, as one array per bit field."""
        num_values = 1 << self.field_bits
        for field in range(self.reach + 1 if self.field_bits else 1):
            yield (points >> field * self.field_bits) % num_values + field * num_values


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches wherever the shard or role (primary or replica) changes."""
    for batch in batches:
        shard_ids, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        boundaries = (
            np.flatnonzero(
                (shard_ids[1:] != shard_ids[:-1]) | (is_replica[1:] != is_replica[:-1])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, len(points)]):
            yield shard_ids[start], is_replica[start], points[start:end].view(np.uint64)


def _find_shard_edges(
    shard_chunks: Iterable[tuple], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link each primary to its component root, then each replica to the roots of its neighbours' components."""
    tree = None
    for is_replica, role_chunks in groupby(shard_chunks, key=itemgetter(1)):
        point_arrays = (points for _, _, points in role_chunks)
        if not is_replica:
            primaries = np.sort(np.concatenate(list(point_arrays)))
            tree = VantageTree(primaries, _LEAF_SIZE)
            roots = _find_component_roots(
                primaries, tree.neighbours(primaries, _EMPTY_FINGERPRINTS, max_distance)
            )
            yield primaries[primaries != roots], roots[primaries != roots]
        while tree and (replicas := list(islice(point_arrays, _QUERY_BATCHES))):
            edges = set()
            for queries, matches in tree.neighbours(
                _EMPTY_FINGERPRINTS, np.concatenate(replicas), max_distance
            ):
                matched_roots = roots[np.searchsorted(primaries, matches)]
                for root in np.unique(matched_roots):
                    edges.update(
                        zip(
                            np.unique(queries[matched_roots == root]).tolist(),
                            repeat(int(root)),
                        )
                    )
            if edges:
                yield tuple(np.array(endpoints, np.uint64) for endpoints in zip(*edges))


def _find_component_roots(
    points: np.ndarray, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each of the sorted points to the smallest point in its connected component, using vectorized union-find."""
    parents = np.arange(len(points))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while (parents[indices] != (grandparents := parents[parents[indices]])).any():
            parents[indices] = grandparents
        return grandparents

    for edges in edge_batches:
        endpoints = np.searchsorted(points, edges)
        while endpoints.size:
            endpoints = find_roots(endpoints)
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
    return points[find_roots(np.arange(len(points)))]
