"""Timesheet corrections submitted by sites. ``replace`` provides a full new record, and ``void`` deletes one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallyproof.functions.logic import holds
from tallyproof.functions.text import is_non_empty
from tallyproof.operators.frames import replace_nan_with_null
from tallyproof.timesheets.tables import FIELDS


def is_actionable() -> Column:
    """Return whether a correction has a known change type and a non-empty record id. Never null."""
    return holds(col("change_type").isin("replace", "void")) & is_non_empty(
        col("record_id")
    )


def is_replace() -> Column:
    """Return whether a correction provides a replacement record."""
    return col("change_type") == "replace"


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest actionable correction for each record, from a batch or streaming DataFrame.

    Corrections are ordered by ``corrected_at``, with nulls as oldest, and ties go to the highest ``correction_id``.
    The result is unaffected by arrival order or duplicates.
    """
    payload_cols = [
        name
        for name in corrections.columns
        if name not in ("record_id", "corrected_at", "correction_id")
    ]
    latest_expr = expr(
        f"max(struct({', '.join(['corrected_at', 'correction_id', *payload_cols])})) AS winner"
    )
    latest_df = (
        replace_nan_with_null(corrections)
        .filter(is_actionable())
        .groupBy("record_id")
        .agg(latest_expr)
    )
    return latest_df.select("record_id", "winner.*")


def as_stored_rows(timesheets: DataFrame) -> DataFrame:
    """Convert timesheets to the corrected table's schema, which tracks each row's origin."""
    return replace_nan_with_null(timesheets).selectExpr(
        "'stored' AS origin", "row_id AS origin_id", *FIELDS
    )


def as_corrected_rows(corrections: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert the latest corrections to the corrected table's schema, adding any ``extra_exprs`` as columns."""
    return corrections.selectExpr(
        "'correction' AS origin", "correction_id AS origin_id", *FIELDS, *extra_exprs
    )
