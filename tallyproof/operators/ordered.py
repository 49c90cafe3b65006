"""Order-dependent operations on groups that are too large for a single task.

A window sorts each group in a single task. Here the rows are first range-partitioned into slices of similar
size. The window runs within each slice, and one summary row per slice carries the result over to later slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    date_sub,
    expr,
    last,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from tallyproof.operators.skew import equi_join, build_hot_key_predicate
from tallyproof.sources.scratch import checkpoint_dataframe, snapshot

# Range partitioning is not worth the overhead at or below this row count.
ONE_SLICE_ROWS = 50_000

_SLICE_COLUMN = "_slice"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per amount with its cumulative sum within the group, including the current row.

    Rows that tie on ``order_by`` are included in each other's totals. Without keys, the whole table is one group.
    """
    window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    running_sums = {
        name: coalesce(F.sum(amount).over(window), lit(0))
        for name, amount in amounts.items()
    }
    input_snapshot = snapshot(df.withColumn(_SLICE_COLUMN, lit(0)))
    if input_snapshot.row_count <= ONE_SLICE_ROWS or (
        keys and build_hot_key_predicate(input_snapshot.rows, keys) is None
    ):
        return input_snapshot.rows.withColumns(running_sums).drop(_SLICE_COLUMN)

    sliced_df = _slice(input_snapshot.rows, keys, order_by)
    totals_df = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = {
        f"_before_{name}": F.sum(name).over(_before(keys, [_SLICE_COLUMN]))
        for name in amounts
    }
    return (
        _join_slice_carryover(
            sliced_df.withColumns(running_sums), totals_df, keys, offsets
        )
        .withColumns(
            {name: expr(f"{name} + coalesce(_before_{name}, 0)") for name in amounts}
        )
        .drop(*offsets)
    )


def first_free_id(df: DataFrame, column: str, count: int) -> int:
    """Return the first of ``count`` consecutive bigints unused in ``column``, following its maximum if they fit."""
    start = df.selectExpr(f"coalesce(max(`{column}`), 0)").first()[0] + 1
    if start + count < 2**63:
        return start
    block_bits = count.bit_length() + 1
    used_blocks_df = df.select(shiftright(column, block_bits).alias("block")).distinct()
    free_blocks_df = used_blocks_df.selectExpr("block - 1 AS block").join(
        used_blocks_df, "block", "anti"
    )
    return free_blocks_df.agg(F.max("block")).first()[0] << block_bits


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the last non-null value from the preceding rows of the group.

    This equals ``lag`` if the value is never null, and acts as an as-of join on a union of two tables. ``order_by``
    is ascending. Only hot keys are range-partitioned; all other groups use a plain window.
    """
    last_value = last(value, ignorenulls=True)
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.withColumn(output_col, last_value.over(_before(keys, order_by)))

    non_hot_df = df.filter(~is_hot_key).withColumn(
        output_col, last_value.over(_before(keys, order_by))
    )
    sliced_df = _slice(df.filter(is_hot_key), keys, order_by)
    slice_last_value = max_by(value, when(value.isNotNull(), struct(*order_by)))
    summary_df = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        slice_last_value.alias(output_col)
    )
    carryover = {
        "_carried": last(output_col, ignorenulls=True).over(
            _before(keys, [_SLICE_COLUMN])
        )
    }
    windowed_df = sliced_df.withColumn(
        output_col, last_value.over(_before([*keys, _SLICE_COLUMN], order_by))
    )
    hot_df = _join_slice_carryover(windowed_df, summary_df, keys, carryover).withColumn(
        output_col, coalesce(output_col, "_carried")
    )
    return non_hot_df.unionByName(hot_df.drop("_carried"))


def merge_consecutive_weeks(
    weekly_df: DataFrame, keys: Sequence[str], week_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive weeks into runs with ``first_week``, ``last_week``, ``week_count`` and summed ``sum_cols``.

    The input has one row per key and week, so group size is bounded by the number of calendar weeks.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(week_col))
    return (
        weekly_df.withColumn("_run", date_sub(week_col, row_number * 7))
        .groupBy(*keys, "_run")
        .agg(
            F.min(week_col).alias("first_week"),
            F.max(week_col).alias("last_week"),
            F.count("*").alias("week_count"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_run")
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    # Range boundaries vary between evaluations, so the partition ids must be checkpointed.
    return checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )


def _before(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_carryover(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    carryover: Mapping[str, Column],
) -> DataFrame:
    """Join each row to the values carried over from earlier slices of its group.

    Only one group can cross each slice boundary, so the broadcast table has fewer rows than there are slices.
    """
    carryover_df = (
        summary_df.withColumns(
            {**carryover, "_earlier": F.count("*").over(_before(keys, [_SLICE_COLUMN]))}
        )
        .filter("_earlier > 0")
        .select(*keys, _SLICE_COLUMN, *carryover)
    )
    return equi_join(
        df, broadcast(carryover_df), [*keys, _SLICE_COLUMN], "left", nulls_match=True
    ).drop(_SLICE_COLUMN)
