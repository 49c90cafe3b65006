"""Operations on tables whose rows are valid for a date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    expr,
    lead,
    lit,
    max_by,
    unix_date,
)

# Sentinels for open-ended ranges, in days since the Unix epoch.
_EARLIEST_DAY = -(2**31)
_LATEST_DAY = 2**31 - 1


def merge_periods(
    periods_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return one row per key with its periods merged into a ``spans`` array. Bounds are inclusive; null is unbounded.

    Merged spans are neither overlapping nor adjacent, so their number is bounded by the date range regardless of
    how many rows a key has. Joining to the result never causes fan-out.
    """
    by_start_df = periods_df.groupBy(
        *keys, coalesce(unix_date(start_col), lit(_EARLIEST_DAY)).alias("first_day")
    ).agg(F.max(coalesce(unix_date(end_col), lit(_LATEST_DAY))).alias("last_day"))
    window = Window.partitionBy(*keys).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start_df.withColumn(
            "opens_span", col("first_day") > previous_max_end.cast("bigint") + 1
        )
        .withColumn("span_no", count_if("opens_span").over(window))
        .groupBy(*keys, "span_no")
        .agg(
            expr(
                "struct(min(first_day) AS first_day, max(last_day) AS last_day) AS span"
            )
        )
        .groupBy(*keys)
        .agg(collect_list("span").alias("spans"))
    )


def spans_cover(spans: Column, start: Column, end: Column) -> Column:
    """Check whether the merged spans cover every day from ``start`` to ``end``; null if any argument is null."""
    return exists(
        spans,
        lambda span: (span.first_day <= unix_date(start))
        & (unix_date(end) <= span.last_day),
    )


def build_validity_periods(
    history_df: DataFrame,
    keys: Sequence[str],
    effective_date_col: str,
    version_col: str,
    value_col: str,
) -> DataFrame:
    """Convert effective-dated values to ``[valid_from, valid_until)`` periods; a null end is unbounded.

    Records with the same key and effective date are deduplicated by keeping the highest ``version_col``.
    """
    daily_df = history_df.groupBy(
        *keys, col(effective_date_col).alias("valid_from")
    ).agg(max_by(value_col, version_col).alias(value_col))
    return daily_df.withColumn(
        "valid_until",
        lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")),
    )
