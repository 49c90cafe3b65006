"""Pay cycle close: load, deduplicate, correct and validate timesheets, then reconcile them with an audit ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from tallyproof.operators.coercion import split_malformed_records
from tallyproof.operators.duplicates import mark_latest
from tallyproof.operators.frames import union_all, replace_nan_with_null
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.skew import size_aware_join
from tallyproof.operators.validation import route_rows
from tallyproof.plans.corrections import merge_corrections
from tallyproof.plans.staging import prepare_rows_for_append
from tallyproof.sources.store import Draft, TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.corrections import is_replace
from tallyproof.timesheets.tables import (
    STORED_COLUMNS,
    TIMESHEET_SCHEMA,
    read_campuses,
    read_table,
    read_timesheets,
)


class LedgerMismatchError(RuntimeError):
    """Raised when a stored table's row count does not match the ledger."""


def close_pay_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Load pending records, deduplicate, merge corrections, validate the pay run and return the ledger.

    The ledger has a row for each ``stored`` timesheet, ``raw`` record and applied ``correction`` that upserts a record.
    Its outcome is ``refused`` for a malformed measure, ``superseded`` by a later row with the same record id,
    ``voided`` or ``replaced`` by a correction, or otherwise its validation route. Raw records are treated as newer
    than all stored rows.

    The first three stages each write a data directory that other jobs can read: ``loaded``, ``deduplicated`` and
    ``corrected``. The output directory itself holds ``payable``, ``ledger`` and the rows to return to the sender:
    ``refused_records`` and ``quarantine``. These four tables are published atomically, and only if all row counts
    match the ledger. Each run recomputes from ``data_dir``, so rerunning after an interruption produces the same
    tables, and new input is picked up.
    """
    store = TableStore(spark, output_dir)
    campuses = read_campuses(spark, data_dir)
    loaded_store, deduplicated_store, corrected_store = (
        TableStore(spark, f"{store.root}/{stage}")
        for stage in ("loaded", "deduplicated", "corrected")
    )
    for stage_store in (loaded_store, deduplicated_store, corrected_store):
        stage_store.replace("valid_campuses", campuses.table())

    stored = read_timesheets(spark, data_dir)
    raw_records = read_table(spark, data_dir, "timesheet_raw")
    valid_records, malformed_records = split_malformed_records(
        raw_records, TIMESHEET_SCHEMA
    )
    loaded = loaded_store.replace("timesheets", _load(stored, valid_records, loaded_at))
    with deduplicated_store.publish() as draft:
        deduplicated, superseded = _deduplicate(draft, loaded)
    with corrected_store.publish() as draft:
        corrected = merge_corrections(
            draft, deduplicated, read_table(spark, data_dir, "timesheet_corrections")
        )

    with store.publish() as draft:
        rejected = draft.replace("refused_records", malformed_records)
        payable, quarantined = _split_payable_and_quarantine(draft, corrected, campuses)
        entries = [
            _entries(_with_source_ids(rejected, "raw"), lit("refused")),
            _entries(superseded, lit("superseded")),
            _withdrawn(deduplicated, corrected_store.read("applied_corrections")),
            _build_routed_entries(payable.unionByName(quarantined)),
        ]
        ledger = draft.replace("ledger", union_all(entries))
        reconcile_row_counts(
            ledger,
            stored=(stored, "origin = 'stored'"),
            raw=(raw_records, "origin = 'raw'"),
            refused=(rejected, "outcome = 'refused'"),
            loaded=(loaded, "origin <> 'correction' AND outcome <> 'refused'"),
            deduplicated=(
                deduplicated,
                "origin <> 'correction' AND outcome NOT IN ('refused', 'superseded')",
            ),
            corrected=(corrected, "failed_rules IS NOT NULL"),
            quarantine=(quarantined, "outcome = 'blocked'"),
            payable=(payable, "outcome IN ('warned', 'clean')"),
        )
    return ledger


def reconcile_row_counts(ledger: DataFrame, **tables: tuple[DataFrame, str]) -> None:
    """Raise :class:`LedgerMismatchError` unless each table's row count equals the ledger's count for its condition."""
    expected = ledger.selectExpr(
        *(f"count_if({condition}) AS {name}" for name, (_, condition) in tables.items())
    ).first()
    actual = union_all(
        df.selectExpr(f"'{name}' AS name", "count(*) AS size")
        for name, (df, _) in tables.items()
    )
    mismatches = [
        f"{name} has {count} rows, not {expected[name]}"
        for name, count in actual.collect()
        if count != expected[name]
    ]
    if mismatches:
        raise LedgerMismatchError("; ".join(mismatches))


def _with_source_ids(df: DataFrame, origin: str) -> DataFrame:
    """Add lineage columns before the load reassigns row ids and converts null record ids to empty strings."""
    lineage_columns = {
        "origin": lit(origin),
        "origin_id": col("row_id"),
        "sent_without_id": isnull("record_id"),
    }
    return df.withColumns(lineage_columns)


def _load(
    stored: DataFrame, valid_records: DataFrame, loaded_at: str | None
) -> DataFrame:
    existing = _with_source_ids(
        replace_nan_with_null(stored.select(*STORED_COLUMNS)), "stored"
    )
    return existing.union(
        prepare_rows_for_append(
            stored, _with_source_ids(valid_records, "raw"), loaded_at
        ).select(existing.columns)
    )


def _deduplicate(draft: Draft, timesheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_arrival = timesheets.withColumn(
        "arrival", expr("struct(origin = 'raw' AS appended, sent_at)")
    )
    marked = mark_latest(with_arrival, ["record_id"], "arrival", "row_id").drop(
        "arrival"
    )
    draft.replace_both(
        ("timesheets", "dropped_timesheets"), marked, first=expr("row_id = kept_row_id")
    )
    return draft.read("timesheets").select(timesheets.columns), draft.read(
        "dropped_timesheets"
    )


def _split_payable_and_quarantine(
    draft: Draft, timesheets: DataFrame, campuses: Lookup
) -> tuple[DataFrame, DataFrame]:
    routed = route_rows(rules.with_rule_flags(timesheets), rules.full_suite(campuses))
    draft.replace_both(
        ("payable", "quarantine"), routed, first=col("route") != "blocked"
    )
    return draft.read("payable"), draft.read("quarantine")


def _withdrawn(timesheets: DataFrame, winners: DataFrame) -> DataFrame:
    outcomes = winners.select(
        "record_id", when(is_replace(), "replaced").otherwise("voided").alias("fate")
    )
    return _entries(
        size_aware_join(
            timesheets.filter("record_id <> ''"), outcomes, ["record_id"], "inner"
        ),
        col("fate"),
    )


def _build_routed_entries(timesheets: DataFrame) -> DataFrame:
    with_released_pay = timesheets.withColumn(
        "released_pay", expr("if(route = 'blocked', NULL, calculated_pay)")
    )
    return _entries(with_released_pay, col("route"), "failed_rules", "released_pay")


def _entries(df: DataFrame, outcome: Column, *extra_columns: str) -> DataFrame:
    record_id = expr("if(sent_without_id, NULL, record_id) AS record_id")
    return df.select(
        "origin", "origin_id", record_id, outcome.alias("outcome"), *extra_columns
    )
