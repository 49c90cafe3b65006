"""Tests for closing a pay cycle, using synthetic data that covers every outcome."""

from datetime import datetime
from unittest import mock

import pytest

from tallyproof.plans import pay_cycle
from tallyproof.plans.findings import summarize_checks
from tallyproof.plans.pay_cycle import LedgerMismatchError, close_pay_cycle
from tallyproof.sources.store import TableStore
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.spark_tools import Crash, crash_at
from tests.support.tables import (
    correction,
    make_raw_record,
    make_timesheet,
    write_tables,
)

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 2, 1)
MAX_BIGINT = 2**63 - 1

EXPECTED_LEDGER = [
    ("stored", 1, "TS-1", "clean", "", 100.0),
    ("stored", 2, "TS-1", "superseded", None, None),
    ("stored", 3, "TS-3", "voided", None, None),
    ("stored", 4, "TS-4", "replaced", None, None),
    ("stored", 5, None, "blocked", "1", None),
    ("stored", 6, "TS-6", "warned", "6", 100.0),
    ("stored", MAX_BIGINT, "TS-7", "superseded", None, None),
    ("raw", 1, "TS-1", "refused", None, None),
    ("raw", 2, "TS-7", "clean", "", 100.0),
    ("raw", 3, "TS-7", "superseded", None, None),
    ("raw", 4, None, "warned", "8", 100.0),
    ("raw", 5, "TS-8", "voided", None, None),
    ("correction", 2, "TS-4", "blocked", "9", None),
    ("correction", 4, "TS-9", "clean", "", 100.0),
]
TABLES_BY_STAGE = {
    "loaded": ["timesheets"],
    "deduplicated": ["timesheets", "dropped_timesheets"],
    "corrected": ["timesheets"],
    ".": ["payable", "quarantine", "refused_records", "ledger"],
}


@pytest.fixture(scope="module")
def cycle_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cycle"),
        timesheets=[
            make_timesheet(1),
            make_timesheet(2, record_id="TS-1", sent_at=None),
            make_timesheet(3),
            make_timesheet(4),
            make_timesheet(5, record_id=None),
            make_timesheet(6, campus="Nowhere"),
            make_timesheet(MAX_BIGINT, record_id="TS-7", sent_at=LATE),
        ],
        timesheet_raw=[
            make_raw_record(1, hours_worked="7:30"),
            make_raw_record(2, record_id="TS-7", batch_id=9),
            make_raw_record(3, record_id="TS-7", batch_id=8),
            make_raw_record(4, record_id=None, pay_status=None),
            make_raw_record(5, record_id="TS-8"),
        ],
        timesheet_corrections=[
            correction(1, "TS-3", LATE, "void"),
            *[correction(2, "TS-4", LATE, calculated_pay=1.0)] * 2,
            correction(3, "TS-4", EARLY),
            correction(4, "TS-9", None),
            correction(5, "TS-8", EARLY, "void"),
            correction(6, "TS-6", LATE, "amend"),
        ],
    )


@pytest.fixture(scope="module")
def closed_dir(spark, cycle_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("closed"))
    close_pay_cycle(spark, cycle_dir, output_dir)
    return output_dir


def test_every_row_is_recorded_in_ledger_and_routed_by_outcome(spark, closed_dir):
    store = TableStore(spark, closed_dir)
    assert_same_rows(store.read("ledger").collect(), EXPECTED_LEDGER)
    assert sorted(collect_by_key(store.read("payable"), "record_id")) == [
        "",
        "TS-1",
        "TS-6",
        "TS-7",
        "TS-9",
    ]
    assert sorted(collect_by_key(store.read("quarantine"), "failed_rules")) == [
        "1",
        "9",
    ]
    (rejected,) = store.read("refused_records").collect()
    assert (rejected.row_id, rejected.hours_worked, rejected.bad_fields) == (
        1,
        "7:30",
        "hours_worked",
    )


@pytest.mark.parametrize(
    "stage, rows, repeated_ids",
    [("loaded", 11, 2), ("deduplicated", 8, 0), ("corrected", 7, 0)],
)
def test_checks_run_on_each_stage_output(spark, closed_dir, stage, rows, repeated_ids):
    duplicates = collect_by_key(
        summarize_checks(spark, f"{closed_dir}/{stage}"), "check_name"
    )["duplicate_record_id"]
    assert duplicates["failing_rows"] == repeated_ids
    assert (
        len(
            collect_by_key(
                TableStore(spark, f"{closed_dir}/{stage}").read("timesheets")
            )
        )
        == rows
    )


def test_rerun_after_crash_at_each_stage_matches_uninterrupted_run(
    spark, cycle_dir, closed_dir, output_dir
):
    for table in ("timesheets", "dropped_timesheets", "applied_corrections", "ledger"):
        with pytest.raises(Crash), crash_at(f'"{table}"'):
            close_pay_cycle(spark, cycle_dir, output_dir)
        assert not TableStore(spark, output_dir).has("payable")
    assert_same_rows(
        close_pay_cycle(spark, cycle_dir, output_dir).collect(), EXPECTED_LEDGER
    )
    for stage, tables in TABLES_BY_STAGE.items():
        rerun_store, baseline_store = (
            TableStore(spark, f"{root}/{stage}") for root in (output_dir, closed_dir)
        )
        for table in tables:
            assert_same_rows(
                rerun_store.read(table).collect(), baseline_store.read(table).collect()
            )


def test_payable_is_not_written_if_ledger_is_missing_rows(spark, cycle_dir, output_dir):
    original_fn = pay_cycle._withdrawn
    with mock.patch.object(
        pay_cycle,
        "_withdrawn",
        lambda *tables: original_fn(*tables).filter("origin <> 'raw'"),
    ):
        with pytest.raises(LedgerMismatchError, match="raw has 5 rows, not 4"):
            close_pay_cycle(spark, cycle_dir, output_dir)
    assert not TableStore(spark, output_dir).has("payable")
