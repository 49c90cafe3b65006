"""Streaming jobs that upsert corrections into the timesheets and match them to flagged timesheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, when
from pyspark.sql.streaming import StreamingQuery

from tallyproof.functions.text import is_non_empty
from tallyproof.operators.findings import flag_any
from tallyproof.operators.frames import union_all
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.ordered import carry_forward
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot
from tallyproof.sources.store import Draft, TableStore
from tallyproof.streaming.keyed_table import KeyedTable
from tallyproof.streaming.runtime import (
    record_state_settings,
    replay_as_stream,
    start_publishing,
)
from tallyproof.timesheets.corrections import (
    as_corrected_rows,
    as_stored_rows,
    is_actionable,
    is_replace,
    latest_corrections,
)
from tallyproof.timesheets.rules import CHECKED_FIELDS, row_checks
from tallyproof.timesheets.tables import (
    MEASURES,
    read_campuses,
    read_table,
    read_timesheets,
)

# The time within which a flagged timesheet should be corrected.
TURNAROUND_WINDOW = "INTERVAL 14 DAYS"


def stream_upsert_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into a copy of the timesheets, handling late and duplicate events.

    Returns the outcome for each corrected record id, along with its current values in the stored table.
    """
    store = TableStore(spark, output_dir)
    timesheets = read_timesheets(spark, data_dir)
    corrections = read_table(spark, data_dir, "timesheet_corrections")
    table = current_timesheets_table(store)
    if table.has_base:
        table.extend_base(_find_new_timesheets(timesheets, store))
    start_upserts(
        replay_as_stream(store, table.name, corrections, "correction_id"),
        timesheets,
        store,
    ).awaitTermination()

    latest = snapshot(
        latest_corrections_table(store)
        .read()
        .select("record_id", "correction_id", "change_type")
    )
    original_counts = (
        size_aware_join(timesheets, latest.select("record_id"), ["record_id"], "semi")
        .groupBy("record_id")
        .count()
    )
    replacements = table.read().filter("origin = 'correction'")
    outcome = when(
        is_replace(), expr("if(original_rows > 0, 'updated', 'inserted')")
    ).otherwise(expr("if(original_rows > 0, 'deleted', 'absent')"))
    return (
        latest.rows.join(
            original_counts.withColumnRenamed("count", "original_rows"),
            "record_id",
            "left",
        )
        .join(replacements, "record_id", "left")
        .fillna(0, ["original_rows"])
        .select(
            "record_id",
            "correction_id",
            outcome.alias("outcome"),
            "original_rows",
            *MEASURES,
            "pay_status",
        )
    )


def current_timesheets_table(store: TableStore) -> KeyedTable:
    """Return the table of corrected timesheets, with one row per replaced record id and none for voided ids."""
    return KeyedTable(store, "current_timesheets", ["record_id"])


def latest_corrections_table(store: TableStore) -> KeyedTable:
    """Return the table holding the latest correction for each record id."""
    return KeyedTable(store, "winning_corrections", ["record_id"])


def start_upserts(
    corrections: DataFrame,
    timesheets: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of corrections into :func:`current_timesheets_table`, initialized from ``timesheets``.

    The state holds each record's latest correction, so a duplicate or older one cannot overwrite a newer one.
    """
    target_table = current_timesheets_table(store)
    corrections_table = latest_corrections_table(store)
    if not target_table.has_base:
        target_table.extend_base(as_stored_rows(timesheets))

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = corrections_table.merge(draft, batch_df)
        target_table.merge(
            draft, as_corrected_rows(latest_df, "change_type"), deletes=~is_replace()
        )

    with record_state_settings(store.spark):
        return start_publishing(
            latest_corrections(corrections),
            store,
            target_table.name,
            upsert_batch,
            "update",
            interval,
        )


def _find_new_timesheets(timesheets: DataFrame, store: TableStore) -> DataFrame:
    """Return timesheets missing from the stored copy, excluding those already superseded by a correction."""
    table = current_timesheets_table(store)
    missing_df = as_stored_rows(timesheets).join(
        table.read(), ["origin", "origin_id"], "anti"
    )
    if store.last_batch(table.name) < 0:
        return missing_df
    return missing_df.join(latest_corrections_table(store).read(), "record_id", "anti")


def stream_correction_turnaround(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match flagged timesheets to their first correction as both arrive, keeping unmatched timesheets."""
    store = TableStore(spark, output_dir)
    timesheets = read_timesheets(spark, data_dir).select(
        "row_id", "record_id", "sent_at", *CHECKED_FIELDS
    )
    corrections = read_table(spark, data_dir, "timesheet_corrections").select(
        "correction_id", "corrected_at", "change_type", "record_id"
    )
    start_turnaround(
        replay_as_stream(store, "turnaround_timesheets", timesheets),
        replay_as_stream(store, "turnaround_corrections", corrections, "correction_id"),
        read_campuses(spark, data_dir),
        store,
    ).awaitTermination()
    return turnaround_table(store).read()


def turnaround_table(store: TableStore) -> KeyedTable:
    """Return the table of flagged timesheets and their turnaround times.

    Each row holds the earliest correction within 14 days of ``sent_at``, if any.
    """
    return KeyedTable(store, "turnaround", ["row_id"])


def start_turnaround(
    timesheets: DataFrame,
    corrections: DataFrame,
    campuses: Lookup,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains :func:`turnaround_table`.

    A stream-stream join would pair every row of a record with every correction of it, and could not retract
    a match when an earlier correction arrives late. Instead, both streams are appended to ``turnaround_events``, and
    each micro-batch recomputes matches for the affected records, reading only the month partitions around its events.
    """
    flagged_df = flag_any(timesheets, row_checks(campuses)).filter("flagged")
    events = union_all(
        [
            flagged_df.selectExpr("record_id", "sent_at AS happened_at", "row_id"),
            corrections.filter(is_actionable()).selectExpr(
                "record_id", "corrected_at AS happened_at", "correction_id"
            ),
        ]
    )
    table = turnaround_table(store)

    def update_matches(draft: Draft, batch_df: DataFrame) -> None:
        with_month_df = batch_df.withColumn(
            "month", expr("12 * year(happened_at) + month(happened_at)")
        )
        new_events = draft.append(
            "turnaround_events",
            with_month_df.hint("rebalance", "month"),
            partition_by=["month"],
        )
        table.merge(
            draft,
            _recompute_affected_matches(new_events, draft.read("turnaround_events")),
        )

    return start_publishing(
        events.filter("happened_at IS NOT NULL"),
        store,
        table.name,
        update_matches,
        "append",
        interval,
    )


def _recompute_affected_matches(
    new_events: DataFrame, all_events: DataFrame
) -> DataFrame:
    """Recompute matches for the flagged rows that ``new_events`` can affect. ``all_events`` includes those events."""
    has_id = is_non_empty(col("record_id"))
    record_months = new_events.filter(has_id).select("record_id", "month").distinct()
    affected_records = snapshot(record_months, months=collect_set("month"))
    # The turnaround window is shorter than a month, so an event only affects rows in the same or the previous month,
    # and their matches are at most one month later.
    affected_months = {
        month - offset
        for month in affected_records.figures["months"]
        for offset in (0, 1)
    }
    candidates = all_events.filter(
        col("month").isin(affected_months | {month + 1 for month in affected_months})
    )
    matches = _match_first_corrections(
        size_aware_join(
            candidates, affected_records.select("record_id"), ["record_id"], "semi"
        )
    )
    updated_matches = matches.filter(col("month").isin(affected_months)).drop("month")
    return union_all(
        [updated_matches, new_events.filter(~has_id).select("row_id", "record_id")]
    )


def _match_first_corrections(events: DataFrame) -> DataFrame:
    """Match each flagged row to its next correction by forward-filling in reverse chronological order."""
    reverse_sort_keys = {
        "age": expr("TIMESTAMP_NTZ '1970-01-01' - happened_at"),
        "is_row": expr("row_id IS NOT NULL"),
        "falling_id": expr("~correction_id"),
    }
    correction = expr(
        "if(row_id IS NULL, struct(correction_id AS id, happened_at), NULL)"
    )
    return (
        carry_forward(
            events.withColumns(reverse_sort_keys),
            ["record_id"],
            list(reverse_sort_keys),
            correction,
            "next",
        )
        .filter("is_row")
        .withColumn(
            "answer",
            expr(
                f"if(next.happened_at <= happened_at + {TURNAROUND_WINDOW}, next, NULL)"
            ),
        )
        .selectExpr(
            "row_id",
            "record_id",
            "answer.id AS correction_id",
            "bigint(answer.happened_at - happened_at) AS wait_seconds",
            "month",
        )
    )
