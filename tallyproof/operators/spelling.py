"""Fuzzy matching of strings against allowed values, without a cross join.

Each allowed value is split into k + 1 segments. After at most k edits, at least one is intact and shifted by at most
k positions, so an equi-join on segments finds every close pair (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    trim,
    when,
)

from tallyproof.functions.text import normalize_text
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.skew import size_aware_join


def suggest_fuzzy_matches(
    values_df: DataFrame, column: str, lookup: Lookup, max_distance: int = 2
) -> DataFrame:
    """Add ``suggestion`` and ``edit_distance`` to distinct values; both are null if no match is close enough.

    Case and leading or trailing spaces are ignored. Ties resolve to the first allowed value in code point order
    and are flagged in ``tied``.
    """
    segment_no = explode(sequence(lit(0), lit(max_distance)))
    offset = explode(sequence(lit(-max_distance), lit(max_distance)))
    index_df = (
        lookup.table()
        .select(
            col(lookup.column).alias("suggestion"),
            _normalize_column(lookup.column).alias("_target"),
        )
        .withColumn("_length", length("_target"))
        .withColumn("_segment_no", segment_no)
        .withColumn("_segment", _segment("_target", max_distance + 1, shift="0"))
    )
    probe_df = (
        values_df.withColumn("_text", _normalize_column(column))
        .withColumn("_growth", offset)
        .withColumn("_shift", offset)
        .filter(f"abs(_shift) + abs(_growth - _shift) <= {max_distance}")
        .withColumn("_length", expr("length(_text) - _growth"))
        .withColumn("_segment_no", segment_no)
        .withColumn("_segment", _segment("_text", max_distance + 1, shift="_shift"))
    )
    distance = levenshtein("_text", "_target", max_distance)
    candidate = when(
        distance >= 0, struct(distance.alias("edit_distance"), "suggestion")
    )
    reversed_candidate = when(
        distance >= 0, struct((-distance).alias("closeness"), "suggestion")
    )
    is_tied = expr("(_first.suggestion <> _last.suggestion) IS TRUE AS tied")
    return (
        probe_df.join(index_df, ["_length", "_segment_no", "_segment"], "left")
        .groupBy(*values_df.columns)
        .agg(F.min(candidate).alias("_first"), F.max(reversed_candidate).alias("_last"))
        .select(
            *values_df.columns, "_first.suggestion", "_first.edit_distance", is_tied
        )
    )


def suggest_normalized_matches(
    values_df: DataFrame, column: str, lookup: Lookup
) -> DataFrame:
    """Return the distinct values that match exactly one allowed value, with that match as ``suggestion``.

    ASCII case and leading or trailing spaces are ignored.
    """
    by_normalized_value = lookup.table().groupBy(
        normalize_text(col(lookup.column)).alias("_form")
    )
    unambiguous_df = by_normalized_value.agg(
        F.min(lookup.column).alias("suggestion"), count("*").alias("_texts")
    ).filter("_texts = 1")
    matched_df = values_df.withColumn("_form", normalize_text(col(column))).join(
        unambiguous_df, "_form"
    )
    return matched_df.select(*values_df.columns, "suggestion")


def apply_spelling_corrections(
    df: DataFrame, column: str, suggestions_df: DataFrame
) -> DataFrame:
    """Replace each value in ``column`` with its ``suggestion``, if any. Nulls and empty strings are left unchanged."""
    corrections_df = suggestions_df.filter(
        (col(column) != "") & (col(column) != col("suggestion"))
    )
    joined_df = size_aware_join(
        df,
        corrections_df.select(column, col("suggestion").alias("_respelled")),
        [column],
    )
    return joined_df.withColumn(column, coalesce("_respelled", column)).drop(
        "_respelled"
    )


def _normalize_column(column: str) -> Column:
    return lower(trim(column))


def _segment(text_col: str, num_segments: int, shift: str) -> Column:
    """Return the substring at segment ``_segment_no`` of a string of length ``_length``, offset by ``shift``."""
    start, end = (
        f"int(({bound} * _length) div {num_segments})"
        for bound in ("_segment_no", "(_segment_no + 1)")
    )
    return expr(f"substring({text_col}, {start} + {shift} + 1, {end} - {start})")
