"""Data-driven evaluation of expectations stored as rows of a configuration table.

The columns are ``rule_id`` (unique), ``suite_name``, ``kind`` (``not_null``, ``unique``, ``between`` or
``in_set``), ``column_name``, ``min_value``, ``max_value``, ``strict_min``, ``value_set`` and ``mostly``.

The table under test is scanned once, regardless of the number of rules, and aggregated to value counts. ``not_null``
and ``unique`` are evaluated from their totals, ``in_set`` with a join, and ``between`` with running totals.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyproof.functions.logic import first_matching_label, holds
from tallyproof.operators.frames import (
    is_floating,
    is_numeric,
    is_text,
    union_all,
    replace_nan_with_null,
)
from tallyproof.operators.ordered import running_totals
from tallyproof.operators.validation import meets_tolerance
from tallyproof.sources.scratch import staged

RULE_TYPES = ("not_null", "unique", "between", "in_set")


def validate_rule_table(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per rule, with counts and ``success`` if it is ``usable``, or its config error in ``problem``."""
    checked_rules_df = (
        replace_nan_with_null(rules_df)
        .fillna(1.0, ["mostly"])
        .withColumn("problem", _rule_config_error(df))
    )
    valid_rules_df = checked_rules_df.filter("problem IS NULL")
    counts_df = _value_counts(
        df,
        [
            rule.column_name
            for rule in valid_rules_df.select("column_name").distinct().collect()
        ],
    )
    totals_df = counts_df.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(is_present, count, 0)) AS present"),
        expr("count_if(is_present AND count = 1) AS single"),
    )
    accepted_counts_df = union_all(
        [
            _count_in_set(valid_rules_df, counts_df),
            _count_within_bounds(valid_rules_df, counts_df),
        ]
    )
    checked_count = expr("coalesce(if(kind = 'not_null', row_count, present), 0)")
    passed_count = expr(
        "coalesce(CASE kind WHEN 'not_null' THEN present WHEN 'unique' THEN single ELSE accepted END, 0)"
    )
    metrics = {
        "checked_count": checked_count,
        "unexpected_count": checked_count - passed_count,
        "success": meets_tolerance(
            checked_count, checked_count - passed_count, col("mostly")
        ),
    }
    # The totals have only one row per column, so they are safe to broadcast.
    joined_df = checked_rules_df.join(broadcast(totals_df), "column_name", "left").join(
        accepted_counts_df, "rule_id", "left"
    )
    is_usable = isnull("problem")
    result_cols = (
        when(is_usable, metric).alias(name) for name, metric in metrics.items()
    )
    return joined_df.select(
        "rule_id", "suite_name", is_usable.alias("usable"), *result_cols, "problem"
    )


def _rule_config_error(df: DataFrame) -> Column:
    """Return an expression with the reason a rule cannot be applied to ``df``, or null if the rule is valid."""
    rule_type = col("kind")
    column = col("column_name")
    numeric_cols, text_cols = (
        [name for name in df.columns if type_check(df, name)]
        for type_check in (is_numeric, is_text)
    )
    error_conditions = {
        "unknown_column": ~holds(column.isin(df.columns)),
        "unknown_kind": ~holds(rule_type.isin(*RULE_TYPES)),
        "bad_tolerance": ~col("mostly").between(0, 1),
        "wrong_column_type": (rule_type == "between") & ~column.isin(numeric_cols)
        | (rule_type == "in_set") & ~column.isin(text_cols),
        "no_bound": expr("kind = 'between' AND coalesce(min_value, max_value) IS NULL"),
        "null_value": expr(
            "kind = 'in_set' AND exists(value_set, value -> value IS NULL) IS NOT FALSE"
        ),
    }
    return first_matching_label(error_conditions)


def _value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return value counts per column. Integers are also kept as ``text``, as large ones lose precision as doubles."""

    def build_value_struct(name: str) -> Column:
        text = lit(None) if is_floating(df, name) else col(name)
        number = col(name) if is_numeric(df, name) else lit(None)
        typed_fields = text.cast("string").alias("text"), number.cast("double").alias(
            "number"
        )
        return struct(lit(name).alias("column_name"), *typed_fields)

    unpivoted_df = replace_nan_with_null(df).select(
        inline(array(*map(build_value_struct, sorted(columns) or df.columns[:1])))
    )
    counts_df = unpivoted_df.groupBy("column_name", "text", "number").count()
    return staged(
        counts_df.withColumn(
            "is_present", expr("text IS NOT NULL OR number IS NOT NULL")
        )
    )


def _count_in_set(rules_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    allowed_df = rules_df.filter("kind = 'in_set'").withColumn(
        "text", explode(array_distinct("value_set"))
    )
    return (
        allowed_df.join(counts_df, ["column_name", "text"])
        .groupBy("rule_id")
        .agg(expr("sum(count) AS accepted"))
    )


def _count_within_bounds(rules_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Count the values in each ``between`` rule's range as the difference of the running totals at its bounds.

    Bounds are sorted together with the values; ``side`` orders a bound before or after an equal value.
    """
    ranges_df = rules_df.filter("kind = 'between'").withColumn(
        "strict_min", expr("strict_min AND min_value IS NOT NULL")
    )
    ranges_df = ranges_df.fillna({"min_value": -math.inf, "max_value": math.inf})
    bounds_sql = "stack(2, min_value, if(strict_min, 1, -1), -1, max_value, 1, 1) AS (number, side, sign)"
    values_df = counts_df.filter("number IS NOT NULL").selectExpr(
        "column_name", "number", "0 AS side", "count"
    )
    combined_df = union_all(
        [values_df, ranges_df.selectExpr("rule_id", "column_name", bounds_sql)]
    )
    cumulative_df = running_totals(
        combined_df, ["column_name"], ["number", "side"], {"below": col("count")}
    )
    return (
        cumulative_df.filter("side <> 0")
        .groupBy("rule_id")
        .agg(expr("greatest(sum(sign * below), 0) AS accepted"))
    )
