"""Validate a DataFrame against an expectation suite.

All rules except uniqueness are aggregated in a single pass without shuffling rows. Each uniqueness rule adds one
group-by on its column. Rule failures are reported in the results and never raise an exception.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    transform,
    try_divide,
    when,
)

from tallyproof.functions.logic import (
    any_of,
    first_matching_label,
    concat_matching_labels,
)
from tallyproof.operators.expectations import Suite, Unique
from tallyproof.operators.frames import (
    merge_counts,
    top_n_per_group,
    typed_value_columns_sql,
    replace_nan_with_null,
)
from tallyproof.operators.skew import equi_join
from tallyproof.sources.scratch import checkpoint_dataframe

SAMPLE_SIZE = 20


def meets_tolerance(
    checked_count: Column, unexpected_count: Column, mostly: Column | float
) -> Column:
    """Return whether the pass rate is at least ``mostly``, or true if no values were checked.

    Comparing the failure rate with ``1 - mostly`` instead would wrongly reject one failure in ten rows at 0.9,
    because of floating-point rounding.
    """
    return coalesce(
        try_divide(checked_count - unexpected_count, checked_count) >= mostly, lit(True)
    )


def evaluate_suite(df: DataFrame, suite: Suite) -> tuple[DataFrame, dict[int, Column]]:
    """Return ``df`` with NaN replaced by null and any helper columns added, plus each rule's failure condition."""
    df, conditions = replace_nan_with_null(df), {}
    for rule_no, expectation in suite.items():
        df, conditions[rule_no] = expectation.evaluate(df)
    return df, conditions


def validate(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per rule with its counts, percentages, ``success`` and the overall ``suite_success``.

    If ``by`` is given, each group is validated independently. Suites without uniqueness rules also support
    streaming DataFrames.
    """
    return _evaluate_suite(df, suite, by, _find_duplicate_values(df, suite, by))


def sample_unexpected(
    df: DataFrame, suite: Suite, row_id: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each rule's first ``size`` unexpected values, ordered by ``row_id`` and numbered in ``sample_no``.

    Numeric values are returned in ``value_number`` and all other values in ``value_text``.
    """
    return _sample_unexpected_values(
        df,
        suite,
        row_id,
        size,
        _find_duplicate_values(df, suite, (), first_row=F.min(row_id)),
    )


def validate_with_sample(
    df: DataFrame, suite: Suite, row_id: str, size: int = SAMPLE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`validate` and :func:`sample_unexpected`, running their shared shuffles once."""
    duplicates = _find_duplicate_values(df, suite, (), first_row=F.min(row_id))
    duplicates = {
        column: checkpoint_dataframe(values) for column, values in duplicates.items()
    }
    return _evaluate_suite(df, suite, (), duplicates), _sample_unexpected_values(
        df, suite, row_id, size, duplicates
    )


def unexpected_values(
    df: DataFrame, suite: Suite, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per unexpected value: the ``keep`` columns, ``rule_no``, ``value_text`` and ``value_number``."""
    prepared, conditions = evaluate_suite(df, suite)
    return _explode_unexpected(prepared, suite, conditions, keep)


def count_sampled_values(sample: DataFrame) -> DataFrame:
    """Count the occurrences of each value in a rule's sample, ranked by ``value_count`` and then by value."""
    window = Window.partitionBy("rule_no").orderBy(
        desc("value_count"), "value_number", "value_text"
    )
    counts = sample.groupBy("rule_no", "value_text", "value_number").agg(
        expr("count(*) AS value_count")
    )
    return counts.withColumn("rank_no", row_number().over(window))


def route_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Add ``failed_rules`` and ``route`` columns.

    The route is ``blocked`` if the row fails a zero-tolerance rule, ``warned`` if it fails only other rules,
    and ``clean`` otherwise.
    """
    prepared, conditions = evaluate_suite(df, suite)
    routes = {
        "blocked": any_of(
            conditions[rule_no] for rule_no, rule in suite.items() if rule.is_blocker
        ),
        "warned": col("failed_rules") != "",
    }
    failed_rules = concat_matching_labels(
        {str(rule_no): conditions[rule_no] for rule_no in sorted(suite)}
    )
    return (
        prepared.withColumn("failed_rules", failed_rules)
        .withColumn("route", first_matching_label(routes, otherwise="clean"))
        .drop(*(set(prepared.columns) - set(df.columns)))
    )


def overall_verdict(results: DataFrame) -> DataFrame:
    """Summarize a suite's results in one row: ``success``, ``row_count`` and the failed rule count per severity."""
    return results.selectExpr(
        "bool_and(success) AS success",
        "max(element_count) AS row_count",
        "count_if(NOT success AND mostly = 1) AS failed_blockers",
        "count_if(NOT success AND mostly < 1) AS failed_thresholds",
    )


def _row_level_rules(suite: Suite) -> Suite:
    return {
        rule_no: rule for rule_no, rule in suite.items() if not isinstance(rule, Unique)
    }


def _find_duplicate_values(
    df: DataFrame, suite: Suite, by: Sequence[str], **aggregations: Column
) -> dict[str, DataFrame]:
    """Return the duplicate values of each column that has a uniqueness rule."""
    return {
        rule.column: rule.repeats(replace_nan_with_null(df), by, **aggregations)
        for rule in suite.values()
        if isinstance(rule, Unique)
    }


def _evaluate_suite(
    df: DataFrame, suite: Suite, by: Sequence[str], duplicates: Mapping[str, DataFrame]
) -> DataFrame:
    if not suite:
        raise ValueError("A suite needs at least one expectation")
    rules = list(suite.values())
    entries = arrays_zip(
        lit(list(suite)).alias("rule_no"),
        lit([rule.kind for rule in rules]).alias("expectation_type"),
        lit([rule.column for rule in rules]).alias("column_name"),
        lit([float(rule.mostly) for rule in rules]).alias("mostly"),
        lit([rule.skips_missing for rule in rules]).alias("skips_missing"),
        "checked_count",
        "unexpected_count",
    )

    def add_success_field(entry: Column) -> Column:
        return entry.withField(
            "success",
            meets_tolerance(entry.checked_count, entry.unexpected_count, entry.mostly),
        )

    return (
        _aggregate_rule_counts(df, suite, by, duplicates)
        .select(
            *by, "element_count", transform(entries, add_success_field).alias("entries")
        )
        .selectExpr("*", "inline(entries)")
        .selectExpr(
            *(f"`{name}`" for name in by),
            "rule_no",
            "expectation_type",
            "column_name",
            "mostly",
            "element_count",
            "checked_count",
            "if(skips_missing, element_count - checked_count, NULL) AS missing_count",
            "unexpected_count",
            "try_divide(missing_count, element_count) * 100 AS missing_percent",
            "try_divide(unexpected_count, checked_count) * 100 AS unexpected_percent",
            "try_divide(unexpected_count, element_count) * 100 AS unexpected_percent_total",
            "success",
            "array_min(entries.success) AS suite_success",
        )
    )


def _aggregate_rule_counts(
    df: DataFrame, suite: Suite, by: Sequence[str], duplicates: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each group's ``element_count``, plus ``checked_count`` and ``unexpected_count`` arrays in rule order."""
    prepared, conditions = evaluate_suite(df, _row_level_rules(suite))
    aggregations = [expr("count(*) AS element_count")]
    checked_columns = []
    unexpected_columns = []
    for index, (rule_no, rule) in enumerate(suite.items()):
        if rule.skips_missing:
            aggregations.append(expr(f"count(`{rule.column}`) AS _present_{index}"))
        if rule_no in conditions:
            aggregations.append(
                count_if(conditions[rule_no]).alias(f"_unexpected_{index}")
            )
        checked_columns.append(
            f"_present_{index}" if rule.skips_missing else "element_count"
        )
        unexpected_columns.append(
            f"_unexpected_{index}"
            if rule_no in conditions
            else f"`_copies_{rule.column}`"
        )
    duplicate_counts = (
        values.groupBy(*by).agg(expr(f"sum(occurrence_count) AS `_copies_{column}`"))
        for column, values in duplicates.items()
    )
    return merge_counts(
        [prepared.groupBy(*by).agg(*aggregations), *duplicate_counts], by
    ).selectExpr(
        "*",
        f"array({', '.join(checked_columns)}) AS checked_count",
        f"array({', '.join(unexpected_columns)}) AS unexpected_count",
    )


def _sample_unexpected_values(
    df: DataFrame,
    suite: Suite,
    row_id: str,
    size: int,
    duplicates: Mapping[str, DataFrame],
) -> DataFrame:
    prepared, conditions = evaluate_suite(df, _row_level_rules(suite))
    # The first N duplicate rows can only contain the N duplicate values that appear earliest, so join only those.
    for column, values in duplicates.items():
        earliest = (
            values.orderBy("first_row")
            .limit(size)
            .selectExpr(f"`{column}`", f"true AS `_early_{column}`")
        )
        prepared = equi_join(prepared, broadcast(earliest), [column], "left")
    for rule_no in suite.keys() - conditions.keys():
        conditions[rule_no] = col(f"_early_{suite[rule_no].column}")
    values = _explode_unexpected(prepared, suite, conditions, [row_id])
    return top_n_per_group(
        values, ["rule_no"], [row_id], size, "sample_no"
    ).withColumnRenamed(row_id, "row_id")


def _explode_unexpected(
    df: DataFrame, suite: Suite, conditions: Mapping[int, Column], keep: Sequence[str]
) -> DataFrame:
    entries = (
        when(
            conditions[rule_no],
            expr(
                f"struct({rule_no} AS rule_no, {typed_value_columns_sql(df, rule.column)})"
            ),
        )
        for rule_no, rule in suite.items()
    )
    exploded = df.filter(any_of(conditions.values())).select(
        *keep, explode(array(*entries)).alias("_entry")
    )
    return exploded.filter("_entry IS NOT NULL").select(*keep, "_entry.*")
