"""Tests for how streaming jobs handle crashes, restarts and late data."""

import itertools
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import isnull

from tallyproof.jobs import find_jobs
from tallyproof.plain_sql import load_job_sql
from tallyproof.session import temporary_settings
from tallyproof.sources.store import TableStore
from tallyproof.streaming import corrections, monitors
from tallyproof.streaming.keyed_table import KeyedTable
from tallyproof.streaming.runtime import read_parquet_stream
from tallyproof.timesheets.tables import SCHEMAS, read_campuses
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.spark_tools import crash_at, scans_of
from tests.support.tables import correction, read_rows, make_timesheet, write_table

STATEMENTS = load_job_sql()
STREAMING_JOBS = [name for name in STATEMENTS if name.startswith("stream_")]
SECOND_BATCH_PATTERN = r'"batches": \{"\w+": 1\}'


class FileStreamSource:
    """A streaming source directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, parent_dir, table):
        self.folder = parent_dir / table
        self.table = table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )

    def deliver(self, rows):
        staging_path = self.folder / "_arriving"
        write_table(staging_path, self.table, rows)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")


@pytest.fixture
def store(spark, output_dir):
    return TableStore(spark, output_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, hostile_dir, output_dir, name
):
    job = find_jobs()[name]
    for after_writing in (False, True):
        with crash_at(SECOND_BATCH_PATTERN, after_writing=after_writing), pytest.raises(
            Exception, match="Crash"
        ):
            job(spark, hostile_dir, output_dir)
    assert_matches_sql(
        job(spark, hostile_dir, output_dir), hostile_dir, STATEMENTS[name]
    )


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, hostile_dir, store):
    with store.publish("live_findings", batch_id=0):
        pass
    with pytest.raises(FileNotFoundError, match="is gone"):
        monitors.stream_findings(spark, hostile_dir, store.root)


def test_streaming_upserts_match_batch_merge(spark, hostile_dir, store):
    corrections.stream_upsert_corrections(spark, hostile_dir, store.root)
    assert_matches_sql(
        corrections.current_timesheets_table(store).read(),
        hostile_dir,
        STATEMENTS["apply_corrections"],
    )


def test_per_record_state_uses_rocksdb_and_session_conf_is_unchanged(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "timesheets")
    original_conf = spark.conf.getAll
    query = monitors.start_duplicate_keys(
        source.stream, store, interval="100 milliseconds"
    )
    try:
        for row_id in (9, 4):
            source.deliver([make_timesheet(row_id, record_id=None)])
            query.processAllAvailable()
        metrics = query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert (
        any(name.startswith("rocksdb") for name in metrics)
        and spark.conf.getAll == original_conf
    )
    assert monitors.repeated_ids_table(store).read().collect() == [(None, 2, 4, 9)]


def test_late_rows_merge_and_retract_alerts(spark, store, tmp_path, make_data):
    source = FileStreamSource(spark, tmp_path, "timesheets")
    campuses = read_campuses(spark, make_data())
    row_ids = itertools.count()

    def ingest_and_get_alerts(days, **overrides):
        source.deliver(
            [
                make_timesheet(
                    next(row_ids), sent_at=datetime(2026, 1, day), **overrides
                )
                for day in days
            ]
        )
        monitors.start_failure_alerts(source.stream, campuses, store).awaitTermination()
        return sorted(
            (row.first_week.day, row.last_week.day)
            for row in store.read("alerts").collect()
        )

    assert ingest_and_get_alerts([6, 25], pay_status="Lost") == [(5, 5), (19, 19)]
    assert ingest_and_get_alerts([12], pay_status="Lost") == [(5, 19)]
    assert ingest_and_get_alerts([5] * 19) == [(12, 19)]


def test_late_rows_update_daily_verdicts(spark, store, tmp_path, make_data):
    source = FileStreamSource(spark, tmp_path, "timesheets")
    campuses = read_campuses(spark, make_data())
    for rate, expected in ((10.0, (1, 0, True)), (None, (2, 1, False))):
        source.deliver(
            [
                make_timesheet(1, hourly_rate=rate),
                make_timesheet(2, sent_at=datetime(2027, 1, 1)),
            ]
        )
        monitors.start_daily_verdicts(source.stream, campuses, store).awaitTermination()
        assert (date(2026, 1, 5), 3, *expected) in monitors.daily_verdicts_table(
            store
        ).read().collect()


def test_late_correction_with_earlier_event_time_replaces_match(
    spark, store, tmp_path, make_data
):
    timesheet_source = FileStreamSource(spark, tmp_path, "timesheets")
    correction_source = FileStreamSource(spark, tmp_path, "timesheet_corrections")
    campuses = read_campuses(spark, make_data())
    sent_at = datetime(2026, 1, 5, 9)

    def ingest_and_get_matches(source, rows):
        source.deliver(rows)
        corrections.start_turnaround(
            timesheet_source.stream, correction_source.stream, campuses, store
        ).awaitTermination()
        return {
            row.row_id: row[2:]
            for row in corrections.turnaround_table(store).read().collect()
        }

    def make_invalid_row(row_id, offset_days):
        return make_timesheet(
            row_id,
            record_id="TS-1",
            campus=None,
            sent_at=sent_at + timedelta(days=offset_days),
        )

    unmatched = (None, None)
    boundary_match = (8, 14 * 86400)
    assert ingest_and_get_matches(timesheet_source, [make_invalid_row(1, 0)]) == {
        1: unmatched
    }
    assert ingest_and_get_matches(
        correction_source, [correction(8, "TS-1", sent_at + timedelta(days=14))]
    ) == {1: boundary_match}
    assert ingest_and_get_matches(
        timesheet_source, [make_invalid_row(2, -1), make_invalid_row(3, -10)]
    ) == {1: boundary_match, 2: unmatched, 3: unmatched}
    assert ingest_and_get_matches(
        correction_source, [correction(9, "TS-1", sent_at)]
    ) == {1: (9, 0), 2: (9, 86400), 3: (9, 10 * 86400)}


def test_keyed_table_reads_are_consistent_across_compaction(spark, store):
    table = KeyedTable(store, "stock", ["item"], min_merges=2)
    schema = "item string, amount int"
    table.extend_base(
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema)
    )
    steps = [
        ([("a", 5), ("c", 6)], [("a", 5), ("b", 3), ("c", 6), (None, 4)]),
        ([("b", None), (None, 7)], [("a", 5), ("c", 6), (None, 7)]),
        ([("b", 8), ("c", None)], [("a", 5), ("b", 8), (None, 7)]),
    ]
    for changes, expected in steps:
        with store.publish() as txn:
            table.merge(
                txn, spark.createDataFrame(changes, schema), deletes=isnull("amount")
            )
        assert_same_rows(table.read().collect(), expected)
    assert_same_rows(store.read("stock_base").collect(), steps[1][1])


def test_small_merges_do_not_rewrite_large_base_table(spark, store):
    def make_stock_df(count, price_seed):
        return spark.range(0, count, 1, 1).selectExpr(
            "id AS item", f"xxhash64(id, {price_seed}) AS price"
        )

    table = KeyedTable(store, "stock", ["item"], min_merges=1)
    table.extend_base(make_stock_df(50_000, 0))
    base_folders = store.folders("stock_base")
    rewritten = []
    for price_seed, count in enumerate([1, 1, 1, 20_000], start=1):
        with store.publish() as txn:
            table.merge(txn, make_stock_df(count, price_seed))
        rewritten.append(store.folders("stock_base") != base_folders)
    assert rewritten == [False, False, False, True] and table.read().count() == 50_000


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_rerun_with_new_source_rows_matches_fresh_run(
    spark, hostile_dir, make_data, store, name
):
    source_tables = ("timesheets", "timesheet_corrections")
    initial_data = {
        table: read_rows(hostile_dir, table, keep_nan=True)[::2]
        for table in source_tables
    }
    find_jobs()[name](
        spark,
        make_data(
            **initial_data, valid_campuses=read_rows(hostile_dir, "valid_campuses")
        ),
        store.root,
    )
    assert_matches_sql(
        find_jobs()[name](spark, hostile_dir, store.root), hostile_dir, STATEMENTS[name]
    )
    if name == "stream_upsert_corrections":
        stored_df = corrections.current_timesheets_table(store).read()
        assert_matches_sql(stored_df, hostile_dir, STATEMENTS["apply_corrections"])


def test_rerun_fails_when_processed_rows_have_changed(spark, make_data, store):
    monitors.stream_findings(
        spark, make_data(timesheets=[make_timesheet(1, campus=None)]), store.root
    )
    with pytest.raises(ValueError, match="1 streamed rows have changed"):
        monitors.stream_findings(
            spark, make_data(timesheets=[make_timesheet(1)]), store.root
        )


def test_small_backfill_uses_session_shuffle_partitions_for_state(
    spark, make_data, store
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        monitors.stream_duplicate_keys(
            spark, make_data(timesheets=[make_timesheet(1)]), store.root
        )
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{store.root}/_checkpoints/repeated_ids"
    )
    assert state_metadata_df.first().numPartitions == 7


def test_very_late_event_scans_only_nearby_month_partitions(
    spark, store, tmp_path, make_data
):
    timesheet_source = FileStreamSource(spark, tmp_path, "timesheets")
    correction_source = FileStreamSource(spark, tmp_path, "timesheet_corrections")
    campuses = read_campuses(spark, make_data())
    days = [datetime(2025, month, 25) for month in range(1, 13)]
    timesheet_source.deliver(
        [
            make_timesheet(day.month, record_id="TS-1", campus=None, sent_at=day)
            for day in days
        ]
    )
    corrections.start_turnaround(
        timesheet_source.stream, correction_source.stream, campuses, store
    ).awaitTermination()
    (history_dir,) = store.folders("turnaround_events")

    correction_source.deliver(
        [
            correction(1, "TS-1", datetime(2025, 2, 1)),
            correction(2, "TS-1", datetime(2025, 12, 26)),
        ]
    )
    with scans_of(spark, history_dir) as scans:
        corrections.start_turnaround(
            timesheet_source.stream, correction_source.stream, campuses, store
        ).awaitTermination()
    assert max(scans) == len(["January", "February", "March", "November", "December"])
    matched = corrections.turnaround_table(store).read().dropna().collect()
    assert sorted(matched) == [(1, "TS-1", 1, 7 * 86400), (12, "TS-1", 2, 86400)]
