"""Tests for the content of generated reports."""

import json
import math
from pathlib import Path

import pytest

from tallyproof.plans.findings import findings_report, preview_findings, rank_checks
from tallyproof.plans.verdicts import validate_suite, write_results_json
from tallyproof.sources.store import TableStore
from tests.support.tables import make_timesheet


@pytest.fixture
def data_dir(make_data):
    low_rates = [
        make_timesheet(n, hourly_rate=5.0 + n % 2, calculated_pay=50.0 + 10 * (n % 2))
        for n in range(1, 26)
    ]
    # The synthetic campus value would break a Markdown table if left unescaped.
    edge_cases = [
        make_timesheet(30, campus="a|b\n<i>"),
        make_timesheet(31, hours_worked=math.inf),
        make_timesheet(32, hourly_rate=None),
    ]
    return make_data(
        timesheets=[*low_rates, *edge_cases, make_timesheet(33, record_id="TS-1")]
    )


def test_findings_report(spark, data_dir, output_dir):
    findings_report(spark, data_dir, output_dir)
    _, *sections, summary = (
        Path(output_dir, "findings_report.md").read_text().split("\n## ")
    )
    assert len(sections) == 8
    assert "| TS-1 | 2 |" in sections[0]
    assert "| 32 | TS-32 | EMP-1 | North | *null* |" in sections[1]
    assert "| 31 | TS-31 | EMP-1 | Infinity | exceeds_realistic_cap |" in sections[2]
    assert "**Offenders:** 25" in sections[3] and sections[3].count("| TS-") == 5
    assert "| expected_pay | variance |" in sections[4]
    assert "**Offenders:** 0" in sections[5] and "|" not in sections[5]
    assert r"| a\|b<br>\<i> |" in sections[6]
    assert [int(line.split("|")[-2]) for line in summary.splitlines()[-8:]] == [
        1,
        1,
        1,
        25,
        1,
        0,
        1,
        0,
    ]


def test_preview_findings(spark, data_dir):
    preview = {
        (row.check_name, row.preview_no): row.record
        for row in preview_findings(spark, data_dir).collect()
    }
    assert json.loads(preview["duplicate_record_id", 1]) == {
        "record_id": "TS-1",
        "occurrence_count": "2",
    }
    assert (
        json.loads(preview["hourly_rate_below_minimum_wage", 5])["record_id"] == "TS-5"
    )
    assert preview["invalid_pay_status", 0] is None and len(preview) == 12


def test_validation_report_and_results_json(spark, data_dir, output_dir):
    validate_suite(spark, data_dir, output_dir)
    report = Path(output_dir, "validation_report.md").read_text()
    assert "**Overall verdict:** FAILED (29 rows)" in report
    assert (
        "| 4 | expect_column_values_to_be_between | hourly_rate | 95% | FAILED | 25 | 89.29% |"
        in report
    )

    document = json.loads(
        Path(output_dir, "validation_results.json").read_text(),
        parse_constant=pytest.fail,
    )
    assert (document["success"], document["row_count"], len(document["results"])) == (
        False,
        29,
        10,
    )
    for entry in document["results"]:
        assert entry["expectation_config"]["severity"] == "critical"
        assert entry["exception_info"]["raised_exception"] is False
    rule_kwargs = [
        entry["expectation_config"]["kwargs"] for entry in document["results"]
    ]
    assert sorted(rule_kwargs[7]["value_set"]) == [
        "Approved",
        "Pending",
        "Processing",
        "Rejected",
    ]
    assert (
        rule_kwargs[6].items()
        >= {"mostly": 0.95, "min_value": 0, "max_value": 40, "strict_min": True}.items()
    )
    results = [entry["result"] for entry in document["results"]]
    assert results[1]["partial_unexpected_index_list"] == [1, 33]
    assert (
        results[2]["partial_unexpected_list"] == [None]
        and "missing_count" not in results[2]
    )
    assert results[3]["partial_unexpected_counts"] == [
        {"value": 5.0, "count": 10},
        {"value": 6.0, "count": 10},
    ]
    assert results[6]["partial_unexpected_list"] == ["inf"]
    assert results[8]["partial_unexpected_list"] == [False, False]


@pytest.mark.parametrize(
    "job, report, clean_text",
    [
        (
            findings_report,
            "findings_report.md",
            "| hourly_rate_below_minimum_wage | 0 |",
        ),
        (validate_suite, "validation_report.md", "passed (1 rows)"),
        (rank_checks, "check_ranking.csv", "invalid_pay_status,8,0,1\n"),
        (rank_checks, "check_ranking.md", "| 8 | invalid_pay_status | 0 |"),
    ],
)
def test_rerun_overwrites_report(
    spark, data_dir, make_data, output_dir, job, report, clean_text
):
    job(spark, data_dir, output_dir)
    assert clean_text not in Path(output_dir, report).read_text()
    job(spark, make_data(timesheets=[make_timesheet(1)]), output_dir)
    text = Path(output_dir, report).read_text()
    assert clean_text in text and "| 25 |" not in text


@pytest.mark.parametrize("size", [1000, 1001])
def test_results_json_references_full_lookup_table_regardless_of_size(
    spark, make_data, output_dir, size
):
    names = [f"Site {number:04}" for number in range(size)]
    write_results_json(
        spark,
        make_data(valid_campuses=[{"campus": name} for name in names]),
        output_dir,
    )
    entry = json.loads(Path(output_dir, "validation_results.json").read_text())[
        "results"
    ][5]
    expected_kwargs = {
        "column": "campus",
        "mostly": 0.95,
        "value_set_table": "value_set_6",
        "value_set_count": size,
    }
    assert entry["expectation_config"]["kwargs"] == {
        "batch_id": "timesheets",
        **expected_kwargs,
    }
    assert (
        sorted(
            row.campus
            for row in TableStore(spark, output_dir).read("value_set_6").collect()
        )
        == names
    )
