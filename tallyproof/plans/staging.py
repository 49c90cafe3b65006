"""Load parsed records with string-typed fields, using one of three policies for malformed numbers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyproof.operators.coercion import (
    coerce_to_schema,
    summarize_rejected_groups,
    split_malformed_records,
)
from tallyproof.operators.frames import union_all
from tallyproof.operators.ordered import first_free_id, running_totals
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import (
    EMPTY_AS_NULL,
    FIELDS,
    MEASURES,
    STORED_COLUMNS,
    TIMESHEET_SCHEMA,
    read_table,
    read_timesheets,
)

log = logging.getLogger(__name__)


def coerce_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast raw records to the timesheet schema, rejecting any batch that contains a malformed measure.

    The ``refused_batches`` table lists each rejected batch with its first malformed value.
    """
    records = read_table(spark, data_dir, "timesheet_raw")
    rejected = snapshot(
        summarize_rejected_groups(records, TIMESHEET_SCHEMA, "batch_id", "row_id")
    )
    with TableStore(spark, output_dir).publish() as draft:
        draft.replace("refused_batches", rejected.rows)
    log.info(
        "Refused %d batches; they are named in %s",
        rejected.row_count,
        draft.location("refused_batches"),
    )
    accepted = size_aware_join(
        records, rejected.select("batch_id"), ["batch_id"], "anti"
    )
    return coerce_to_schema(accepted, TIMESHEET_SCHEMA, EMPTY_AS_NULL).select(
        "row_id", "batch_id", *FIELDS
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw records, quarantine malformed ones, and return the outcome for each record.

    Records with a malformed measure are written unchanged to ``quarantined_records``, with their ``bad_fields``.
    The rest are cast to the schema and written to ``loaded_records``. Both tables are replaced atomically.
    """
    valid_records, malformed_records = split_malformed_records(
        read_table(spark, data_dir, "timesheet_raw"), TIMESHEET_SCHEMA
    )
    with TableStore(spark, output_dir).publish() as draft:
        loaded = draft.replace(
            "loaded_records",
            coerce_to_schema(valid_records, TIMESHEET_SCHEMA, EMPTY_AS_NULL),
        )
        quarantined = draft.replace("quarantined_records", malformed_records)
    return union_all(
        [
            loaded.selectExpr(
                "row_id", "'loaded' AS outcome", "'' AS bad_fields", *MEASURES
            ),
            quarantined.selectExpr("row_id", "'quarantined' AS outcome", "bad_fields"),
        ]
    )


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Append the raw batches that are not loaded yet to a stored copy of the timesheets.

    Returns the log of all loaded batches; see :func:`append_batches`.
    """
    store = TableStore(spark, output_dir)
    if not store.has("timesheets"):
        with store.publish() as draft:
            draft.append("timesheets", read_timesheets(spark, data_dir))
    append_batches(store, read_table(spark, data_dir, "timesheet_raw"), loaded_at)
    return store.read("loaded_batches")


def append_batches(
    store: TableStore, records: DataFrame, loaded_at: str | None = None
) -> None:
    """Append raw records to the store's ``timesheets`` in batch and row order, continuing its row id sequence.

    Records with a malformed measure go to ``refused_records``. ``loaded_batches`` logs each batch's counts of
    rejected rows, appended rows and rows with a duplicate record id, plus the table's cumulative row count. All
    three appends are committed atomically, and batches already in the log are skipped.

    Raw records have no timestamp, so ``sent_at`` is set to ``loaded_at``, such as ``2026-07-31 18:00``. It defaults
    to the table's latest timestamp, in which case their higher row ids rank them as newer than every stored row.
    """
    if store.has("loaded_batches"):
        records = size_aware_join(
            records,
            store.read("loaded_batches").select("batch_id"),
            ["batch_id"],
            "anti",
        )
        if records.isEmpty():
            return
    stored = store.read("timesheets")
    valid_records, malformed_records = split_malformed_records(
        records, TIMESHEET_SCHEMA
    )
    new_rows = prepare_rows_for_append(stored, valid_records, loaded_at).select(
        *STORED_COLUMNS
    )
    with store.publish() as draft:
        appended = draft.append("timesheets", new_rows)
        rejected = draft.append("refused_records", malformed_records)
        draft.append("loaded_batches", _build_batch_log(stored, appended, rejected))


def prepare_rows_for_append(
    stored: DataFrame, records: DataFrame, loaded_at: str | None = None
) -> DataFrame:
    """Cast validated raw records to the schema, set ``sent_at``, and assign new row ids in batch and row order."""
    sent_at = loaded_at or stored.selectExpr("string(max(sent_at))").first()[0]
    typed = coerce_to_schema(records, TIMESHEET_SCHEMA, EMPTY_AS_NULL)
    numbered = running_totals(typed, [], ["batch_id", "row_id"], {"place": lit(1)})
    row_id = lit(first_free_id(stored, "row_id", numbered.count())) + (col("place") - 1)
    return numbered.withColumns(
        {"row_id": row_id, "sent_at": lit(sent_at).cast("timestamp_ntz")}
    ).drop("place")


def _build_batch_log(
    stored: DataFrame, appended: DataFrame, rejected: DataFrame
) -> DataFrame:
    # An appended row with a record id is a duplicate unless it is the first occurrence of an id new to the table.
    with_id = appended.filter("record_id <> ''")
    first_seen = snapshot(
        with_id.groupBy("record_id").agg(expr("min(batch_id) AS batch_id"))
    )
    existing_ids = (
        size_aware_join(stored, first_seen.select("record_id"), ["record_id"], "semi")
        .select("record_id")
        .distinct()
    )
    new_ids = first_seen.rows.join(existing_ids, "record_id", "anti")
    row_flags = [
        rejected.selectExpr("batch_id", "true AS refused"),
        appended.selectExpr(
            "batch_id", "true AS appended", "record_id <> '' AS has_id"
        ),
        new_ids.selectExpr("batch_id", "true AS new_id"),
    ]
    batch_counts = (
        union_all(row_flags)
        .groupBy("batch_id")
        .agg(
            expr("count(refused) AS refused_rows"),
            expr("count(appended) AS appended_rows"),
            expr("count_if(has_id) - count(new_id) AS repeated_rows"),
        )
    )
    cumulative_counts = running_totals(
        batch_counts, [], ["batch_id"], {"table_rows": col("appended_rows")}
    )
    return cumulative_counts.withColumn(
        "table_rows", col("table_rows") + stored.count()
    )
