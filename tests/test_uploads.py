"""Tests for CSV uploads against the standard library's reader, using synthetic, deliberately malformed files."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyproof.plain_sql import load_job_sql
from tallyproof.plans.checks import check_duplicates
from tallyproof.plans.quality_run import full_quality_run, run_folder
from tallyproof.plans.uploads import (
    audit_upload_files,
    load_folder,
    load_timesheets,
    read_csv,
    read_folder,
)
from tallyproof.sources import landing
from tallyproof.sources.landing import CHUNK_BYTES, LandingFolder
from tallyproof.sources.store import TableStore
from tallyproof.streaming.monitors import stream_daily_verdicts
from tallyproof.streaming.uploads import load_new_files, stream_load_uploads
from tallyproof.timesheets.tables import FIELDS
from tallyproof.timesheets.uploads import (
    inspect_files,
    assign_batch_and_row_ids,
    parse_chunks,
    typed_records,
)
from tests.support.brute_force import parse_upload
from tests.support.compare import assert_same_rows, collect_by_key, run_sql
from tests.support.spark_tools import Crash, crash_at, scans_of
from tests.support.tables import CAMPUSES, csv_text, read_rows, make_timesheet

HEADER = ",".join(FIELDS)


@pytest.fixture(params=["small_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def uploads(data_dir):
    return [
        (row, parse_upload(row["csv_text"]))
        for row in read_rows(data_dir, "upload_files")
    ]


@pytest.fixture
def land(tmp_path):
    def write_files(contents_by_name):
        folder = tmp_path / "landing zone 100%"
        for name, text in contents_by_name.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(text.encode())
        return str(folder)

    return write_files


def test_read_csv(spark, data_dir, uploads):
    expected = [
        {"file_id": row["file_id"]} | record
        for row, parsed in uploads
        for record in parsed.records
    ]
    assert_same_rows(read_csv(spark, data_dir).collect(), expected)


def test_audit_upload_files(spark, data_dir, uploads):
    expected = []
    for row, parsed in uploads:
        same_content_ids = [
            other["file_id"]
            for other, _ in uploads
            if row["csv_text"] and other["csv_text"] == row["csv_text"]
        ]
        duplicate_of = min(
            (file_id for file_id in same_content_ids if file_id < row["file_id"]),
            default=None,
        )
        count_matches = (
            None
            if row["declared_rows"] is None
            else row["declared_rows"] == parsed.record_count
        )
        file_stats = (parsed.status, parsed.record_count, parsed.bad_records)
        expected.append((row["file_id"], *file_stats, count_matches, duplicate_of))
    assert_same_rows(audit_upload_files(spark, data_dir).collect(), expected)


def test_load_timesheets_stores_valid_files_and_lists_all_in_manifest(
    spark, data_dir, uploads, output_dir
):
    expected = [
        {"file_id": row["file_id"]} | record
        for row, parsed in uploads
        for record in parsed.typed_records()
    ]
    assert_same_rows(load_timesheets(spark, data_dir, output_dir).collect(), expected)

    store = TableStore(spark, output_dir)
    assert sorted(collect_by_key(store.read("timesheets"))) == list(
        range(1, len(expected) + 1)
    )
    assert_same_rows(
        store.read("valid_campuses").collect(), read_rows(data_dir, "valid_campuses")
    )
    statuses = [(f"{row['file_id']}.csv", parsed.status) for row, parsed in uploads]
    assert_same_rows(
        store.read("load_manifest").select("source_file", "status").collect(), statuses
    )


def test_upload_stream_deduplicates_by_file_name_and_content(
    spark, data_dir, uploads, output_dir
):
    files = {(row["file_name"], row["csv_text"]): parsed for row, parsed in uploads}
    expected = [
        {"file_name": name} | record
        for (name, _), file in files.items()
        for record in file.typed_records()
    ]
    assert_same_rows(
        stream_load_uploads(spark, data_dir, output_dir).collect(), expected
    )

    statuses = [
        entry.status
        for entry in TableStore(spark, output_dir).read("upload_log").collect()
    ]
    assert len(statuses) == len(uploads)
    assert statuses.count("ok") == sum(
        parsed.status == "ok" for parsed in files.values()
    )
    for reason in ("no_text", "missing_column", "bad_number"):
        assert statuses.count(reason) == sum(
            parsed.status == reason for _, parsed in uploads
        )


def test_full_quality_run_validates_loaded_table(spark, data_dir, uploads, make_data):
    records = [record for _, parsed in uploads for record in parsed.typed_records()]
    campuses = read_rows(data_dir, "valid_campuses")
    timesheets = [
        make_timesheet(row_id, **record) for row_id, record in enumerate(records)
    ]
    loaded_dir = make_data(timesheets=timesheets, valid_campuses=campuses)
    checks = run_sql(loaded_dir, load_job_sql()["summarize_checks"]).to_pylist()
    rules = run_sql(loaded_dir, load_job_sql()["validate_suite"]).to_pylist()
    failed_count = sum(not rule["success"] for rule in rules)
    expected = [
        ("load", "timesheets", len(records), None),
        ("load", "valid_campuses", len(campuses), None),
        *(
            ("check", check["check_name"], check["failing_rows"], None)
            for check in checks
        ),
        *(
            ("rule", str(rule["rule_no"]), rule["unexpected_count"], rule["success"])
            for rule in rules
        ),
        ("verdict", "suite", failed_count, failed_count == 0),
    ]
    assert_same_rows(full_quality_run(spark, data_dir).collect(), expected)


def test_columns_are_mapped_by_header_name(spark, land, output_dir):
    folder = land(
        {
            "repeated.csv": f"campus,{HEADER},campus\nfirst,A{',' * 13}last\nfirst,B,,,middle\n",
            "misnamed.csv": HEADER.replace("campus", "Campus").replace(
                "hourly_rate", " hourly_rate"
            )
            + "\nC\n",
            "stray quote.csv": f'{HEADER}\r\nD,,5" disk,North\r\nE,,"open\r\n',
        }
    )
    records_df = read_folder(spark, folder, output_dir).select("record_id", "campus")
    assert_same_rows(
        records_df.collect(), [("A", "last"), ("B", ""), ("D", "North"), ("E", "")]
    )
    incomplete_df = TableStore(spark, output_dir).read("incomplete_files")
    assert_same_rows(incomplete_df.collect(), [("misnamed.csv", "campus,hourly_rate")])


def test_long_fields_do_not_cause_stack_overflow(spark, land):
    name = 'a "quoted", broken\r\nline ' * 40_000
    folder = land(
        {
            "long.csv": csv_text(
                [make_timesheet(1, employee_name=name), make_timesheet(2)]
            )
        }
    )
    assert (
        collect_by_key(read_folder(spark, folder), "record_id")["TS-1"]["employee_name"]
        == name
    )


def test_chunking_large_files_preserves_records(spark, hostile_dir, land):
    texts = [
        row["csv_text"]
        for row in read_rows(hostile_dir, "upload_files")
        if row["csv_text"]
    ]
    folder = land({f"site {i % 3}/{i}.csv": text for i, text in enumerate(texts)})
    unchunked_df = LandingFolder(spark, folder).read()
    chunked_df = LandingFolder(spark, folder, piece_bytes=150).read()
    assert chunked_df.count() > 2 * unchunked_df.count()
    unchunked_df = parse_chunks(unchunked_df)
    chunked_df = parse_chunks(chunked_df)
    assert_same_rows(
        inspect_files(chunked_df).collect(), inspect_files(unchunked_df).collect()
    )
    files_df = assign_batch_and_row_ids(inspect_files(unchunked_df))
    assert_same_rows(
        typed_records(chunked_df, files_df).collect(),
        typed_records(unchunked_df, files_df).collect(),
    )


def test_upload_stream_loads_multi_chunk_file(spark, land, output_dir):
    name = "a long,\nname " * 1000
    text = csv_text(
        [make_timesheet(row_id, employee_name=name) for row_id in range(1, 1501)]
    )
    assert len(text) > CHUNK_BYTES
    log_df = load_new_files(
        spark, land({"a/hours.csv": text, "b/hours.csv": text}), output_dir
    )
    assert sorted((entry.status, entry.record_count) for entry in log_df.collect()) == [
        ("ok", 1500),
        ("resent", 1500),
    ]
    stored_df = TableStore(spark, output_dir).read("timesheets")
    intact_df = stored_df.filter("record_id = concat('TS-', row_id)").filter(
        stored_df.employee_name == name
    )
    assert stored_df.count() == intact_df.distinct().count() == 1500


def test_failed_load_preserves_tables_and_rerun_overwrites_them(
    spark, land, make_data, output_dir
):
    data_dir = make_data()
    store = TableStore(spark, output_dir)
    folder = land(
        {"b.csv": csv_text([make_timesheet(3), make_timesheet(1)]), "sub/é #1.csv": ""}
    )
    load_folder(spark, folder, data_dir, output_dir)
    land({"a.csv": csv_text([make_timesheet(2)])})
    with crash_at("valid_campuses"), pytest.raises(Crash):
        load_folder(spark, folder, data_dir, output_dir)
    assert store.read("timesheets").count() == 2

    counts_df = load_folder(spark, folder, data_dir, output_dir)
    assert dict(counts_df.collect()) == {
        "timesheets": 3,
        "valid_campuses": len(CAMPUSES),
    }
    stored_df = store.read("timesheets").select("row_id", "batch_id", "record_id")
    assert_same_rows(
        stored_df.collect(), [(1, 1, "TS-2"), (2, 2, "TS-3"), (3, 2, "TS-1")]
    )
    assert (
        collect_by_key(store.read("load_manifest"), "source_file")["sub/é #1.csv"][
            "status"
        ]
        == "no_text"
    )


def test_rerun_after_crash_produces_same_reports(spark, land, make_data, tmp_path):
    data_dir = make_data()
    folder = land(
        {
            "a.csv": csv_text(
                [make_timesheet(1), make_timesheet(1), make_timesheet(2, campus="Gone")]
            )
        }
    )
    run_folder(spark, folder, data_dir, str(tmp_path / "smooth"))
    with crash_at("validation_results.json"), pytest.raises(Crash):
        run_folder(spark, folder, data_dir, str(tmp_path / "stopped"))
    run_folder(spark, folder, data_dir, str(tmp_path / "stopped"))
    for report in (
        "findings_report.md",
        "validation_report.md",
        "validation_results.json",
        "check_ranking.md",
    ):
        assert (tmp_path / "stopped" / report).read_text() == (
            tmp_path / "smooth" / report
        ).read_text()


def test_missing_landing_folder_fails_the_run(spark, make_data, output_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_folder(spark, f"{output_dir}/nowhere", make_data(), output_dir)
    assert not Path(output_dir, "findings_report.md").exists()


@pytest.mark.parametrize("after_writing", [False, True])
def test_upload_stream_recovers_from_crash_and_detects_late_duplicates(
    spark, land, output_dir, after_writing
):
    first_csv = csv_text([make_timesheet(1), make_timesheet(1)])
    second_csv = csv_text([make_timesheet(2)])
    folder = land(
        {
            "monday/hours.csv": first_csv,
            "monday/empty.csv": "",
            "_north.csv": second_csv,
        }
    )
    load_new_files(spark, folder, output_dir)
    land(
        {
            "friday/hours.csv": first_csv,
            "friday/other.csv": first_csv,
            "sunday/hours.csv": second_csv,
        }
    )
    os.utime(f"{folder}/friday/other.csv", (0, 0))
    with crash_at("_published", after_writing=after_writing), pytest.raises(
        Exception, match="Crash"
    ):
        load_new_files(spark, folder, output_dir)

    log_df = load_new_files(spark, folder, output_dir)
    assert {
        name: entry["status"]
        for name, entry in collect_by_key(log_df, "source_file").items()
    } == {
        "monday/hours.csv": "ok",
        "monday/empty.csv": "no_text",
        "_north.csv": "hidden_name",
        "friday/hours.csv": "resent",
        "friday/other.csv": "ok",
        "sunday/hours.csv": "ok",
    }
    assert sorted(collect_by_key(TableStore(spark, output_dir).read("timesheets"))) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert check_duplicates(spark, output_dir).collect() == [("TS-1", 4)]


def test_upload_stream_rejects_table_written_by_another_job(
    spark, land, make_data, output_dir
):
    folder = land({"hours.csv": csv_text([make_timesheet(1)])})
    load_folder(spark, folder, make_data(), output_dir)
    with pytest.raises(ValueError, match="own folder"):
        load_new_files(spark, folder, output_dir)


def test_bounded_chunking_handles_unclosed_quote_and_rejects_oversized_record(
    spark, land, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_RECORD_BYTES", 400)
    filler = "".join(f'R{i},,"",North\n' for i in range(300))
    folder = land(
        {
            "open.csv": f'{HEADER}\nA,"two\nlines","open\n{filler}',
            "giant.csv": f'{HEADER}\nA\nB,"{filler}",x\n',
        }
    )
    unchunked_df, chunked_df = (
        LandingFolder(spark, folder, chunk_bytes).read()
        for chunk_bytes in (CHUNK_BYTES, 101)
    )
    assert (
        max(len(chunk.csv_text or "") for chunk in chunked_df.collect())
        < len(HEADER) + 400 + 2 * 101
    )
    unchunked_df, chunked_df = parse_chunks(
        unchunked_df.filter("source_file = 'open.csv'")
    ), parse_chunks(chunked_df)
    files_df = assign_batch_and_row_ids(inspect_files(chunked_df))
    assert dict(files_df.select("source_file", "status").collect()) == {
        "open.csv": "ok",
        "giant.csv": "record_too_long",
    }
    loaded = typed_records(chunked_df, files_df).collect()
    assert len(loaded) == 301
    assert_same_rows(loaded, typed_records(unchunked_df, files_df).collect())


def test_each_file_is_read_once_and_hidden_files_are_listed_in_manifest(
    spark, land, make_data, output_dir
):
    text = csv_text([make_timesheet(1)])
    folder = land(
        {
            "a.csv": text,
            "b.csv": text,
            "_north.csv": text,
            "x/.late/c.csv": text,
            "_SUCCESS": "",
        }
    )
    os.utime(f"{folder}/a.csv", (86_400, 86_400))
    with scans_of(spark, "binaryFile.*content") as scans:
        load_folder(spark, folder, make_data(), output_dir)
    assert scans == [2]
    store = TableStore(spark, output_dir)
    statuses = dict(
        store.read("load_manifest").select("source_file", "status").collect()
    )
    assert statuses == {
        "a.csv": "ok",
        "b.csv": "ok",
        "_north.csv": "hidden_name",
        "x/.late/c.csv": "hidden_name",
    }
    assert collect_by_key(store.read("timesheets"))[1]["sent_at"] == datetime(
        1970, 1, 2
    )


def test_daily_verdicts_group_loaded_rows_by_upload_date(spark, make_data, output_dir):
    text = csv_text([make_timesheet(1), make_timesheet(2, hourly_rate=None)])
    upload = {"file_id": 1, "sent_at": datetime(2026, 8, 3, 9), "csv_text": text}
    load_timesheets(spark, make_data(upload_files=[upload]), output_dir)
    verdicts = stream_daily_verdicts(spark, output_dir).collect()
    assert len(verdicts) == 9 and (date(2026, 8, 3), 3, 2, 1, False) in verdicts
