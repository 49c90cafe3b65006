"""Apply the same check types to a different schema: orders, line items, customers and web events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyproof.operators.checks import (
    AtLeast,
    InRange,
    InSequence,
    OneOf,
    Reconciles,
    Required,
)
from tallyproof.operators.findings import summarize
from tallyproof.operators.frames import merge_counts, union_all
from tallyproof.sources.store import open_table

PRICED_LINE_CHECKS = (
    InRange("quantity_out_of_range", "l_quantity", low=0, high=40),
    Reconciles(
        "price_mismatch",
        "l_extendedprice",
        ["l_quantity", "p_retailprice"],
        tolerance=0.02,
    ),
)
ORDERED_LINE_CHECKS = (
    InSequence("shipped_before_ordered", "o_orderdate", "l_shipdate"),
)
ORDER_CHECKS = (Required("missing_order_field", not_null=["o_custkey", "o_orderdate"]),)
CUSTOMER_CHECKS = (AtLeast("negative_balance", "c_acctbal", 0),)
EVENT_CHECKS = (
    OneOf("unknown_event_type", "event_type", ["click", "purchase", "signup", "view"]),
)


def summarize_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure counts of nine checks within and across the order tables."""
    line_items, orders, parts, customers, events = (
        open_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "part", "customer", "events")
    )
    # Both sides of these joins come directly from a shuffle, so adaptive query execution splits skewed partitions.
    summaries = [
        _check_key_integrity(line_items, orders),
        summarize(
            line_items.join(parts, F.expr("l_partkey = p_partkey"), "left"),
            PRICED_LINE_CHECKS,
        ),
        summarize(
            line_items.join(orders, F.expr("l_orderkey = o_orderkey")),
            ORDERED_LINE_CHECKS,
        ),
        summarize(orders, ORDER_CHECKS),
        summarize(customers, CUSTOMER_CHECKS),
        summarize(events, EVENT_CHECKS),
    ]
    return union_all(summaries).select("check_name", "failing_rows")


def _check_key_integrity(line_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count duplicate line item keys and orphaned rows in both tables, aggregating by order key to avoid a join."""
    line_key_counts = line_items.groupBy("l_orderkey", "l_linenumber").count()
    partial_counts = [
        line_key_counts.selectExpr(
            "l_orderkey AS key", "count AS lines", "bigint(count > 1) AS repeated_keys"
        ),
        orders.filter("o_orderkey IS NOT NULL").selectExpr(
            "o_orderkey AS key", "1L AS orders"
        ),
    ]
    failure_exprs = {
        "duplicate_line_key": "repeated_keys",
        "line_without_order": "if(orders = 0, lines, 0)",
        "order_without_lines": "if(lines = 0, orders, 0)",
    }
    totals = (
        f"coalesce(sum({expr}), 0) AS {name}" for name, expr in failure_exprs.items()
    )
    return (
        merge_counts(partial_counts, ["key"])
        .selectExpr(*totals)
        .unpivot([], list(failure_exprs), "check_name", "failing_rows")
    )
