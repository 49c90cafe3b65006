"""Column profiling and distribution statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallyproof.functions.numbers import is_finite
from tallyproof.functions.text import is_blank, character_pattern
from tallyproof.operators.frames import (
    is_numeric,
    typed_value_columns_sql,
    replace_nan_with_null,
)
from tallyproof.operators.ordered import running_totals
from tallyproof.operators.skew import size_aware_join

# Approximate quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2_000


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact null, blank and distinct counts and summary statistics.

    Text columns get a maximum length; numeric columns get the min, max and mean of their finite values.
    The table is scanned once and aggregated to value counts, from which all statistics are derived.
    """
    value_structs = (
        f"struct({index} AS place, {typed_value_columns_sql(df, name)})"
        for index, name in enumerate(df.columns)
    )
    counts_df = (
        replace_nan_with_null(df)
        .selectExpr(f"inline(array({', '.join(value_structs)}))")
        .groupBy("place", "value_text", "value_number")
        .count()
    )
    text = col("value_text")
    frequency = col("count")
    finite_value = when(is_finite(col("value_number")), col("value_number"))
    is_null = expr("value_text IS NULL AND value_number IS NULL")
    stats_df = counts_df.groupBy("place").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(is_blank(text), frequency)).alias("blank_count"),
        F.max(length(text)).alias("max_length"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * frequency)
            / F.sum(when(finite_value.isNotNull(), frequency))
        ).alias("mean_value"),
    )
    columns_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place"
    )
    is_numeric_column = lit([is_numeric(df, name) for name in df.columns])[col("place")]
    return (
        columns_df.select(lit(df.columns)[col("place")].alias("column_name"), "place")
        .join(stats_df, "place", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumn("blank_count", when(~is_numeric_column, col("blank_count")))
        .drop("place")
    )


def profile_value_patterns(
    df: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Return ``row_count`` and ``first_row_id`` per text column and character pattern (``shape``), ignoring nulls."""
    values_df = df.unpivot(row_id, list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy(
        "column_name", character_pattern(col("value")).alias("shape")
    ).agg(expr("count(*) AS row_count"), F.min(row_id).alias("first_row_id"))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return approximate quantiles (``estimates``) and an exact ``value_count`` per group and ``measure``.

    Only finite values are used, and measures without any are omitted from the group. Each task aggregates its rows
    into mergeable sketches, so group size does not matter.
    """
    measure_structs = []
    for measure in measures:
        finite_value = when(is_finite(col(measure)), col(measure))
        estimates = percentile_approx(
            finite_value, list(probabilities), QUANTILE_ACCURACY
        )
        measure_structs.append(
            struct(
                lit(measure).alias("measure"),
                count(finite_value).alias("value_count"),
                estimates.alias("estimates"),
            )
        )
    aggregated_df = df.groupBy(*keys).agg(array(*measure_structs).alias("entries"))
    return aggregated_df.select(*keys, inline("entries")).filter("value_count > 0")


def ks_distance(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance for each group as ``drift``.

    ``counts_df`` has a few rows per group and ``value``, with the sample frequencies in ``current`` and
    ``previous``. The sample sizes are returned as ``value_count`` and ``previous_count``. Groups missing either
    sample are dropped.
    """
    cumulative_df = running_totals(
        counts_df,
        keys,
        ["value"],
        {"current_so_far": col("current"), "previous_so_far": col("previous")},
    )
    sample_sizes_df = (
        cumulative_df.groupBy(*keys)
        .agg(
            expr("sum(current) AS value_count"), expr("sum(previous) AS previous_count")
        )
        .filter("value_count > 0 AND previous_count > 0")
    )
    return (
        size_aware_join(cumulative_df, sample_sizes_df, keys, "inner", nulls_match=True)
        .groupBy(*keys, "value_count", "previous_count")
        .agg(
            expr(
                "max(abs(current_so_far / value_count - previous_so_far / previous_count)) AS drift"
            )
        )
    )
