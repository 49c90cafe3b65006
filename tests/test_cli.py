"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tallyproof.cli import main
from tallyproof.jobs import find_jobs
from tallyproof.sources.store import TableStore
from tests.support.tables import csv_text, make_timesheet


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in find_jobs())


def test_failed_suite_is_reported_without_raising(spark, small_dir, output_dir, capsys):
    main(["validate_suite", "--data-dir", small_dir, "--output-dir", output_dir])
    assert "suite_success" in capsys.readouterr().out
    assert "FAILED" in Path(output_dir, "validation_report.md").read_text()


def test_passes_options_to_job_and_writes_result(spark, small_dir, output_dir):
    main(
        [
            "assign_cohorts",
            "--data-dir",
            small_dir,
            "--seed",
            "7",
            "--result-dir",
            output_dir,
        ]
    )
    stored_df = TableStore(spark, output_dir).read("assign_cohorts")
    assert sorted(stored_df.collect()) == sorted(
        find_jobs()["assign_cohorts"](spark, small_dir, seed=7).collect()
    )


def test_csv_ingestion_and_validation_end_to_end(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "data")
    landing_dir.mkdir()
    (landing_dir / "hours.csv").write_text(
        csv_text([make_timesheet(1), make_timesheet(2, campus="East")])
    )
    main(
        ["define_campuses", "--data-dir", data_dir, "--campuses", "North, South,North,"]
    )
    main(
        [
            "load_folder",
            "--landing-dir",
            str(landing_dir),
            "--data-dir",
            data_dir,
            "--output-dir",
            data_dir,
        ]
    )
    assert sorted(TableStore(spark, data_dir).read("valid_campuses").collect()) == [
        ("North",),
        ("South",),
    ]
    capsys.readouterr()
    main(["check_foreign_key", "--data-dir", data_dir])
    stdout = capsys.readouterr().out
    assert "TS-2" in stdout and "TS-1" not in stdout


def test_reporting_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["validate_suite", "--data-dir", "anywhere"])
    assert "required: --output-dir" in capsys.readouterr().err
