"""Graph operators for chains, hierarchies and connected components of any depth.

All of them use pointer doubling: in each iteration a node jumps to where its current target points, so a chain of
length n takes log n iterations, and the working table never has more than one row per node.

A *parent table* has a unique ``node`` and its ``parent``, which may be null or unknown.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallyproof.operators.frames import union_all
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import Snapshot, snapshot, staged

_STEPS_PER_TABLE = 8


class _IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm.

    A checkpoint inherits its plan's size estimate, which each self-join squares until planning stalls on the
    huge number. Every few iterations the state is therefore written as a table, which resets the estimate.
    """

    def __init__(self):
        self._numbers = itertools.count(1)

    def save(self, df: DataFrame, **metrics: Column) -> Snapshot:
        return snapshot(
            df if next(self._numbers) % _STEPS_PER_TABLE else staged(df), **metrics
        )


def resolve_hierarchy(parents_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its chain's ``status``, its highest node (``top``) and its ``depth`` below that.

    A chain is ``rooted`` if its top has no parent and ``dangling`` if the top's parent does not exist. A chain that
    is part of or leads into a cycle is ``cyclic`` and has a null top and depth.
    """
    return _walk_to_roots(parents_df, _IterationCheckpointer()).rows.selectExpr(
        "node",
        "coalesce(ending, 'cyclic') AS status",
        "if(ending IS NULL, NULL, top) AS top",
        "if(ending IS NULL, NULL, depth) AS depth",
    )


def _walk_to_roots(
    parents_df: DataFrame, checkpointer: _IterationCheckpointer
) -> Snapshot:
    """Traverse each node's ancestors, tracking the highest node so far (``top``) and its parent (``target``)."""
    unresolved_count = expr("count_if(ending IS NULL)")
    initial_df = parents_df.selectExpr(
        "node",
        "node AS top",
        "parent AS target",
        "0L AS depth",
        "if(parent IS NULL, 'rooted', NULL) AS ending",
    )
    state = checkpointer.save(initial_df, walking=unresolved_count)
    prev_unresolved_count = None
    # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes are in or lead into a cycle.
    while state.figures["walking"] not in (0, prev_unresolved_count):
        prev_unresolved_count = state.figures["walking"]
        next_hops = state.select(
            "node AS target", "struct(top, target, depth, ending) AS next"
        )
        next_state_df = size_aware_join(state.rows, next_hops, ["target"]).selectExpr(
            "node",
            "coalesce(next.top, top) AS top",
            "next.target",
            "depth + coalesce(next.depth + 1, 0) AS depth",
            "coalesce(ending, if(next IS NULL, 'dangling', next.ending)) AS ending",
        )
        state = checkpointer.save(next_state_df, walking=unresolved_count)
    return state


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label both endpoints of each edge (``node``, ``neighbour``) with ``component``, the lowest connected node.

    Each pass attaches every node to its lowest neighbour and contracts the resulting trees to their roots, which
    at least halves a component in two passes. Fully contracted components drop out. Self-loops are ignored.
    """
    checkpointer = _IterationCheckpointer()
    remaining_edges = checkpointer.save(
        edges_df.select("node", "neighbour").filter("node <> neighbour").distinct()
    )
    roots_by_pass = []
    while remaining_edges.row_count:
        bidirectional_df = remaining_edges.rows.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        parents_df = bidirectional_df.groupBy("node").agg(
            expr("min(neighbour) FILTER (WHERE neighbour < node) AS parent")
        )
        roots = _walk_to_roots(parents_df, checkpointer).select(
            "node", "top AS component"
        )
        roots_by_pass.append(roots)
        contracted_df = size_aware_join(remaining_edges.rows, roots, ["node"], "inner")
        contracted_df = size_aware_join(
            contracted_df,
            roots.select("node AS neighbour", "component AS other"),
            ["neighbour"],
            "inner",
        )
        cross_edges_df = contracted_df.filter("component <> other").selectExpr(
            "component AS node", "other AS neighbour"
        )
        remaining_edges = checkpointer.save(cross_edges_df.distinct())

    if not roots_by_pass:
        return remaining_edges.rows.selectExpr("node", "node AS component")
    labels = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        merged_df = size_aware_join(
            roots.rows,
            labels.select("node AS component", "component AS final"),
            ["component"],
        )
        labels = checkpointer.save(
            merged_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels.rows


def roll_up(parents_df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """For each ``node``, sum the amount columns over the node and all its descendants.

    Every node counts once, so all members of a cycle get the total of the cycle and its descendants.
    After k iterations, a node's totals cover nodes fewer than 2**k edges below it, its ``target`` is 2**k edges
    above it, and ``lowest`` is the minimum node id on the path to that target.
    """
    checkpointer = _IterationCheckpointer()
    total_cols = {amount: f"_total_{amount}" for amount in amount_cols}
    initial_df = parents_df.selectExpr(
        "node", "parent AS target", "node AS lowest", *amount_cols
    )
    state = checkpointer.save(
        initial_df.withColumns(
            {total: col(amount) for amount, total in total_cols.items()}
        )
    )
    prev_reached_count = state.row_count
    while True:
        state = checkpointer.save(
            _pointer_jump_step(state, total_cols),
            reached=count_if("reached"),
            unsettled=count_if("unsettled"),
        )
        # Once the set of reached nodes stops shrinking, it contains exactly the members of cycles.
        if (
            state.figures["reached"] in (0, prev_reached_count)
            and not state.figures["unsettled"]
        ):
            break
        prev_reached_count = state.figures["reached"]

    cycle_members = snapshot(
        state.rows.filter("reached").selectExpr("node AS target", "lowest AS loop")
    )
    cyclic_nodes_df = size_aware_join(state.rows, cycle_members, ["target"], "inner")
    cycle_totals_df = cyclic_nodes_df.groupBy(col("loop").alias("lowest")).agg(
        *(F.sum(amount).alias(f"_loop_{amount}") for amount in amount_cols)
    )
    return size_aware_join(state.rows, cycle_totals_df, ["lowest"]).selectExpr(
        "node",
        *(
            f"if(reached, _loop_{amount}, {total}) AS {amount}"
            for amount, total in total_cols.items()
        ),
    )


def _pointer_jump_step(state: Snapshot, total_cols: Mapping[str, str]) -> DataFrame:
    """Run one iteration of :func:`roll_up`: propagate each node's totals to its target, then advance the pointer."""
    next_hops = state.select(
        "node AS target", "target AS next_target", "lowest AS next_lowest"
    )
    node_state_df = size_aware_join(state.rows, next_hops, ["target"]).selectExpr(
        "node",
        f"struct(next_target, lowest, next_lowest, {', '.join(total_cols)}) AS own",
        *total_cols.values(),
    )
    propagated_df = state.rows.filter("target IS NOT NULL").selectExpr(
        "target AS node", *total_cols.values()
    )
    # Inside a cycle the totals accumulate repeatedly and may overflow. They are not used for cycle members.
    sum_exprs = (expr(f"try_sum({total}) AS {total}") for total in total_cols.values())
    return (
        union_all([node_state_df, propagated_df])
        .groupBy("node")
        .agg(expr("max(own) AS own"), expr("count(*) > 1 AS reached"), *sum_exprs)
        .filter("own IS NOT NULL")
        .selectExpr(
            "node",
            "own.next_target AS target",
            "least(own.lowest, own.next_lowest) AS lowest",
            "reached",
            "reached AND own.lowest <> own.next_lowest AS unsettled",
            *(f"own.{amount}" for amount in total_cols),
            *total_cols.values(),
        )
    )
