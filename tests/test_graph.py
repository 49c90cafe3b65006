"""Tests for connected components, hierarchy resolution and roll-ups on graphs that stress iterative algorithms."""

import random
from collections import Counter

import pytest

from tallyproof.operators.graph import connected_components, resolve_hierarchy, roll_up
from tallyproof.plans.duplicates import duplicate_clusters
from tallyproof.timesheets.tables import WORK_KEY
from tests.support.brute_force import components
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, make_timesheet


def shuffled_path(length):
    nodes = random.Random(1).sample(range(length), length)
    return list(zip(nodes, nodes[1:]))


def random_edges(count):
    rng = random.Random(2)
    return [(rng.randrange(2 * count), rng.randrange(2 * count)) for _ in range(count)]


def loop(start_node, length):
    return {
        start_node + offset: start_node + (offset + 1) % length
        for offset in range(length)
    }


EDGES = {
    "shuffled path": shuffled_path(300),
    "random": random_edges(300),
    "star": [(n, 500) for n in range(200)],
}
HIERARCHIES = {
    "deep chain": {node: node - 1 if node else None for node in range(1100)},
    "loops": loop(0, 1)
    | loop(10, 2)
    | loop(20, 16)
    | loop(100, 37)
    | {node: node - 1 for node in range(137, 150)},
    "random": dict(random_edges(200)),
}


def trace_ancestors(node, parents):
    visited = {}
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited), (
        "rooted" if node is None else "cyclic" if node in parents else "dangling"
    )


@pytest.mark.parametrize("shape", EDGES)
def test_connected_components(spark, shape):
    edges = [(a, b) for a, b in EDGES[shape] if a != b]
    labels_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    assert_same_rows(labels_df.collect(), components(edges).items())


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_resolve_hierarchy(spark, shape):
    parents, expected = HIERARCHIES[shape], []
    for node in parents:
        path, status = trace_ancestors(node, parents)
        expected.append(
            (node, status, None, None)
            if status == "cyclic"
            else (node, status, path[-1], len(path) - 1)
        )
    assert_same_rows(
        resolve_hierarchy(
            spark.createDataFrame(parents.items(), "node int, parent int")
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_roll_up(spark, shape):
    parents, expected = HIERARCHIES[shape], Counter()
    for node in parents:
        expected.update(dict.fromkeys(trace_ancestors(node, parents)[0], node + 1))
    nodes_df = spark.createDataFrame(
        parents.items(), "node int, parent int"
    ).selectExpr("*", "node + 1L AS amount")
    assert_same_rows(roll_up(nodes_df, ["amount"]).collect(), expected.items())


def assert_clusters(spark, data_dir):
    rows = read_rows(data_dir, "timesheets")
    first_id_by_key = {}
    edges = []
    for row in rows:
        for key in ((row["record_id"],), tuple(row[name] for name in WORK_KEY)):
            if (
                not {None, ""} & set(key)
                and first_id_by_key.setdefault(key, row["row_id"]) != row["row_id"]
            ):
                edges.append((first_id_by_key[key], row["row_id"]))
    labels = components(edges)
    cluster_sizes = Counter(labels.values())
    record_ids = {row["row_id"]: row["record_id"] for row in rows}
    expected = [
        (row_id, record_ids[row_id], label, cluster_sizes[label])
        for row_id, label in labels.items()
    ]
    assert_same_rows(duplicate_clusters(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("tables", ["medium_dir", "hostile_dir", "empty_dir"])
def test_duplicate_clusters(spark, request, tables):
    assert_clusters(spark, request.getfixturevalue(tables))


def test_duplicate_clusters_with_large_scale_plans(
    spark, hostile_dir, large_scale_plans
):
    assert_clusters(spark, hostile_dir)


def test_long_chain_of_transitive_duplicates_forms_one_cluster(spark, make_data):
    rows = [
        make_timesheet(n, record_id=f"TS-{n // 2}", hours_worked=float((n + 1) // 2))
        for n in range(400)
    ]
    assert_clusters(spark, make_data(timesheets=rows))
