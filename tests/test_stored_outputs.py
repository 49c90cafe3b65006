"""Tests for the outputs written by batch jobs, including after reruns and crashes."""

import itertools
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tallyproof.operators.frames import replace_nan_with_null
from tallyproof.plain_sql import load_job_sql
from tallyproof.plans.checks import check_range
from tallyproof.plans.corrections import apply_corrections
from tallyproof.plans.duplicates import deduplicate_timesheets
from tallyproof.plans.findings import collect_findings
from tallyproof.plans.staging import (
    coerce_types,
    incremental_load,
    load_with_quarantine,
)
from tallyproof.plans.tables import write_csv
from tallyproof.plans.verdicts import route_by_tier
from tallyproof.sources import filesystem
from tallyproof.sources import store as stores
from tallyproof.sources.scratch import checkpoint_root
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import FIELDS
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_by_key
from tests.support.spark_tools import Crash, crash_at
from tests.support.tables import correction, make_raw_record, read_rows, make_timesheet


def test_multi_table_commit_is_atomic(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.replace("totals", spark.range(1))
    with pytest.raises(Crash), store.publish() as txn:
        txn.replace("totals", spark.range(2))
        txn.append("log", spark.range(2))
        raise Crash
    assert store.read("totals").count() == 1 and not store.has("log")
    for _ in range(2):
        with store.publish() as txn:
            txn.replace("totals", store.read("totals").union(spark.range(1)))
            txn.append("log", spark.range(5))
    assert (store.read("totals").count(), store.read("log").count()) == (3, 10)


def test_append_extends_only_the_latest_overwrite(spark, output_dir):
    store = TableStore(spark, output_dir)
    store.replace("low", spark.range(100, 110))
    with store.publish() as txn:
        txn.replace_both(("low", "high"), spark.range(3), first=col("id") < 9)
    with store.publish() as txn:
        txn.append("low", spark.range(7, 8))
    assert (
        sorted(collect_by_key(store.read("low"), "id")),
        store.read("high").count(),
    ) == ([0, 1, 2, 7], 0)


def test_only_superseded_and_aborted_folders_are_obsolete(spark, output_dir):
    store = TableStore(spark, output_dir)
    with store.publish() as superseded_txn:
        superseded_txn.replace("totals", spark.range(1))
    store.replace("totals", spark.range(2))
    with pytest.raises(Crash), store.publish() as aborted_txn:
        aborted_txn.append("totals", spark.range(3))
        raise Crash
    for _ in range(2):
        with store.publish() as txn:
            txn.append("totals", spark.range(4))
    with store.publish() as open_txn:
        open_txn.append("totals", spark.range(5))
        assert store.obsolete_folders("totals") == [
            superseded_txn.location("totals"),
            aborted_txn.location("totals"),
        ]


def test_checkpoint_root_requires_and_uses_configured_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_spark)
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    checkpoint_root(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_invalid_numbers_reject_the_batch_or_quarantine_the_record(
    spark, make_data, output_dir
):
    records = [
        make_raw_record(1),
        make_raw_record(2, hourly_rate="$14", calculated_pay="1,5"),
        make_raw_record(3, batch_id=2, campus=""),
    ]
    data_dir = make_data(timesheet_raw=records)
    store = TableStore(spark, output_dir)
    assert list(collect_by_key(coerce_types(spark, data_dir, output_dir))) == [3]
    assert store.read("refused_batches").collect() == [(1, 1, 2, "hourly_rate", "$14")]
    for _ in range(2):
        load_with_quarantine(spark, data_dir, output_dir)
    loaded = collect_by_key(store.read("loaded_records"))
    quarantined = collect_by_key(store.read("quarantined_records"))
    assert (sorted(loaded), loaded[3]["campus"], loaded[3]["hourly_rate"]) == (
        [1, 3],
        None,
        10.0,
    )
    (rejected_row,) = quarantined.values()
    assert (rejected_row["hourly_rate"], rejected_row["bad_fields"]) == (
        "$14",
        "hourly_rate,calculated_pay",
    )


def test_incremental_loads_with_crash_match_single_load(
    spark, hostile_dir, make_data, tmp_path
):
    initial_records = [
        record
        for record in read_rows(hostile_dir, "timesheet_raw")
        if record["batch_id"] < 5
    ]
    incremental_store, full_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    initial_dir = make_data(
        timesheets=read_rows(hostile_dir, "timesheets"), timesheet_raw=initial_records
    )
    incremental_load(spark, initial_dir, incremental_store.root)
    with crash_at("loaded_batches"), pytest.raises(Crash):
        incremental_load(spark, hostile_dir, incremental_store.root)
    for _ in range(2):
        log_df = incremental_load(spark, hostile_dir, incremental_store.root)
        assert_matches_sql(log_df, hostile_dir, load_job_sql()["incremental_load"])

    batches = incremental_load(spark, hostile_dir, full_store.root).collect()
    tables = [
        collect_by_key(replace_nan_with_null(store.read("timesheets")))
        for store in (incremental_store, full_store)
    ]
    assert tables[0] == tables[1] and len(tables[0]) == max(
        batch.table_rows for batch in batches
    )
    assert incremental_store.read("refused_records").count() == sum(
        batch.refused_rows for batch in batches
    )


def test_corrections_merge_atomically_and_ignore_stale_updates(
    spark, make_data, output_dir
):
    store = TableStore(spark, output_dir)
    rows = [
        make_timesheet(1),
        make_timesheet(2),
        make_timesheet(3),
        make_timesheet(4, record_id="TS-1"),
    ]
    newer = [
        correction(5, "TS-1", datetime(2026, 2, 1), hours_worked=8.0),
        correction(6, "TS-2", datetime(2026, 2, 1), "void"),
        correction(7, "TS-3", datetime(2026, 2, 1), "amend"),
    ]
    older = [correction(n, f"TS-{n - 10}", datetime(2026, 1, 9)) for n in (11, 12, 19)]
    first_result = apply_corrections(
        spark, make_data(timesheets=rows, timesheet_corrections=newer * 2), output_dir
    ).collect()

    second_run_dir = make_data(timesheets=rows, timesheet_corrections=older)
    with crash_at("_published"), pytest.raises(Crash):
        apply_corrections(spark, second_run_dir, output_dir)
    assert_same_rows(
        store.read("timesheets").select("origin", "origin_id", *FIELDS).collect(),
        first_result,
    )
    for _ in range(2):
        merged = (
            apply_corrections(spark, second_run_dir, output_dir)
            .select("record_id", "origin", "origin_id")
            .collect()
        )
        assert sorted(merged) == [
            ("TS-1", "correction", 5),
            ("TS-3", "stored", 3),
            ("TS-9", "correction", 19),
        ]
    assert list(collect_by_key(store.read("ignored_corrections"), "correction_id")) == [
        7
    ]


def test_deduplication_accounts_for_every_row_and_is_idempotent(
    spark, hostile_dir, output_dir
):
    retained = collect_by_key(deduplicate_timesheets(spark, hostile_dir, output_dir))
    dropped = collect_by_key(TableStore(spark, output_dir).read("dropped_timesheets"))
    assert sorted([*retained, *dropped]) == sorted(
        row["row_id"] for row in read_rows(hostile_dir, "timesheets")
    )
    assert all(
        retained[row["kept_row_id"]]["record_id"] == row["record_id"]
        for row in dropped.values()
    )
    rerun_result = collect_by_key(deduplicate_timesheets(spark, output_dir, output_dir))
    assert rerun_result == {
        row_id: row | {"dropped_rows": 0} for row_id, row in retained.items()
    }


def test_routing_puts_every_row_in_exactly_one_table(spark, hostile_dir, output_dir):
    for _ in range(2):
        route_by_tier(spark, hostile_dir, output_dir)
    payable, quarantine = (
        collect_by_key(TableStore(spark, output_dir).read(name))
        for name in ("payable", "quarantine")
    )
    assert {row["route"] for row in payable.values()} == {"clean", "warned"}
    assert {row["route"] for row in quarantine.values()} == {"blocked"}
    stored = [*payable.values(), *quarantine.values()]
    source = read_rows(hostile_dir, "timesheets")
    assert_same_rows(
        *(
            [[row[name] for name in ("row_id", *FIELDS)] for row in rows]
            for rows in (stored, source)
        )
    )


def test_findings_are_partitioned_by_check_and_overwritten(
    spark, hostile_dir, empty_dir, output_dir
):
    store = TableStore(spark, output_dir)
    collect_findings(spark, hostile_dir, output_dir)
    assert len(list(Path(*store.folders("findings")).glob("check_name=*"))) == 8
    collect_findings(spark, empty_dir, output_dir)
    assert store.read("findings").count() == 0


def test_csv_export_uses_minimal_quoting_and_overwrites_previous_export(
    spark, hostile_dir, make_data, output_dir
):
    write_csv(spark, hostile_dir, output_dir)
    row = make_timesheet(
        1,
        employee_name='Ada "A", Example\\',
        campus=" North ",
        department="",
        hourly_rate=None,
    )
    assert write_csv(spark, make_data(timesheets=[row]), output_dir).count() == 1
    (file,) = Path(output_dir, "timesheets_csv").rglob("*.csv")
    assert file.read_text().splitlines() == [
        ",".join(FIELDS),
        'TS-1,EMP-1,"Ada ""A"", Example\\", North ,,2026-01-03,10.0,,100.0,Approved,2026-01-05,2026-01-06,SUP-1',
    ]


def test_csv_export_round_trips_special_characters(spark, make_data):
    values = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product('a ,"\\\r\n\0#', repeat=length)
    ]
    rows = [
        make_timesheet(row_id, record_id=value, supervisor_id=value)
        for row_id, value in enumerate(values)
    ]
    exported_df = write_csv(spark, make_data(timesheets=rows)).select(
        "record_id", "supervisor_id"
    )
    assert_same_rows(exported_df.collect(), zip(values, values))


def test_crash_during_write_or_swap_preserves_previous_export_and_report(
    spark, output_dir
):
    store = TableStore(spark, output_dir)
    move_folder = filesystem.move_folder

    def export(text):
        with store.swap_folder("export") as folder:
            filesystem.write_text(spark, f"{folder}/{text}.csv", text)

    def crash_after_partial_write(stream, content):
        stream.write(content[:1])
        stream.close()
        raise Crash

    def crash_on_draft_move(spark, source, target):
        if source.endswith("draft"):
            raise Crash
        move_folder(spark, source, target)

    export("old")
    store.write_document("report.json", "old")
    for write in (export, lambda text: store.write_document("report.json", text)):
        with mock.patch.object(
            filesystem, "_fill", crash_after_partial_write
        ), pytest.raises(Crash):
            write("new")
    with mock.patch.object(
        filesystem, "move_folder", crash_on_draft_move
    ), pytest.raises(Crash):
        export("new")
    assert [file.name for file in Path(output_dir, "export").iterdir()] == ["old.csv"]
    assert Path(output_dir, "report.json").read_text() == "old"


@pytest.mark.parametrize("partition_by", [[], ["parity"]])
def test_appends_compact_small_parts_without_directory_listing(
    spark, output_dir, monkeypatch, partition_by
):
    monkeypatch.setattr(stores, "MAX_SMALL_PARTS", 3)
    monkeypatch.delattr(filesystem, "list_names")
    store = TableStore(spark, output_dir)
    for i in range(8):
        with store.publish() as txn:
            txn.append(
                "log",
                spark.range(i, i + 1).selectExpr("id", "id % 2 AS parity"),
                partition_by,
            )
        assert len(store.folders("log")) < 3
    assert sorted(store.read("log").collect()) == [(i, i % 2) for i in range(8)]


@pytest.mark.parametrize(
    ("loaded_at", "hours"),
    [(None, 7.0), ("2026-07-31 18:00", 7.0), ("2020-01-01", 10.0)],
)
def test_deduplication_keeps_appended_resubmission_when_newer(
    spark, make_data, output_dir, loaded_at, hours
):
    stored = [make_timesheet(1), make_timesheet(2, sent_at=datetime(2026, 3, 1))]
    data_dir = make_data(
        timesheets=stored,
        timesheet_raw=[make_raw_record(n, hours_worked="7") for n in (1, 2)],
    )
    incremental_load(spark, data_dir, output_dir, loaded_at)
    assert [
        row.hours_worked for row in deduplicate_timesheets(spark, output_dir).collect()
    ] == [hours, hours]


@pytest.mark.parametrize("row_ids", [(1, 2, 3), (-(2**63), 2**63 - 2, 2**63 - 1)])
def test_checks_run_on_corrected_table(spark, make_data, output_dir, row_ids):
    rows = [
        make_timesheet(row_id, record_id=key, hours_worked=50.0)
        for row_id, key in zip(row_ids, "ABC")
    ]
    updates = [
        correction(1, "A", datetime(2026, 2, 1)),
        correction(2, "D", datetime(2026, 2, 2), hours_worked=-1.0),
    ]
    data_dir = make_data(timesheets=rows, timesheet_corrections=updates)
    tables = []
    for _ in range(2):
        apply_corrections(spark, data_dir, output_dir)
        tables.append(collect_by_key(TableStore(spark, output_dir).read("timesheets")))
    assert tables[0] == tables[1]
    actual = sorted(
        (row["record_id"], row["batch_id"], row["sent_at"].day)
        for row in tables[0].values()
    )
    assert actual == [("A", 2, 1), ("B", 1, 5), ("C", 1, 5), ("D", 2, 2)]
    assert sorted(
        row.record_id for row in check_range(spark, output_dir).collect()
    ) == ["B", "C", "D"]
