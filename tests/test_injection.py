"""Tests for defect injection: exact counts, expected mutations, uniform sampling, and independence from partitioning."""

import csv
import json
import statistics
from collections import Counter
from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyproof.operators import lottery
from tallyproof.operators.checks import AtLeast
from tallyproof.operators.findings import summarize
from tallyproof.operators.injection import (
    Backdate,
    Defect,
    expand_duplicates,
    mark_for_duplication,
    inject_defects,
)
from tallyproof.operators.validation import validate
from tallyproof.plans import injection as jobs
from tallyproof.plans.quality_run import run_folder
from tallyproof.sources.store import TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.defects import DEFECTS
from tallyproof.timesheets.tables import FIELDS, read_campuses, read_timesheets
from tests.support.brute_force import has_finite_measures, parse_iso_date
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import read_rows, make_timesheet

CONSTANTS = {
    "missing_rate": 38,
    "missing_campus": 15,
    "invalid_campus": 10,
    "invalid_status": 8,
}
PERTURBATIONS = {
    "hours_negative": 17,
    "hours_excessive": 17,
    "below_min_wage": 25,
    "pay_mismatch": 106,
    "approval_broken": 18,
}


def source_rows(data_dir):
    return {row["row_id"]: row for row in read_rows(data_dir, "timesheets")}


def can_be_perturbed(row):
    return (
        has_finite_measures(row) and parse_iso_date(row["submitted_date"]) is not None
    )


def assert_cohort_sizes(rows, frequencies, base_row_count):
    expected_sizes = Counter(
        {
            name: base_row_count * frequency // 2500
            for name, frequency in frequencies.items()
        }
    )
    assert (
        Counter(row["cohort"] for row in rows.values() if row["cohort"])
        == expected_sizes
    )


def assert_planted(old, new):
    """Assert that the new row differs from the old row only by its cohort's mutations."""
    cohort, changes = new.get("cohort"), {}
    value_ranges = {
        "hours_negative": ("hours_worked", -10, -0.5),
        "hours_excessive": ("hours_worked", 41, 115),
        "below_min_wage": ("hourly_rate", 4.25, 7.24),
    }
    constants = {
        "missing_rate": {"hourly_rate": None, "calculated_pay": None},
        "missing_campus": {"campus": None},
        "invalid_campus": {"campus": "Campus Z"},
        "invalid_status": {"pay_status": "Unknown"},
    }
    if cohort in value_ranges:
        column, low, high = value_ranges[cohort]
        assert low <= new[column] <= high
        assert new["calculated_pay"] == pytest.approx(
            new["hours_worked"] * new["hourly_rate"], abs=0.00501
        )
        changes = {name: round(new[name], 2) for name in (column, "calculated_pay")}
    elif cohort == "pay_mismatch":
        low, high = sorted(
            old["hours_worked"] * old["hourly_rate"] * factor for factor in (0.05, 0.5)
        )
        assert low - 0.00501 <= new["calculated_pay"] <= high + 0.00501
        changes = {"calculated_pay": round(new["calculated_pay"], 2)}
    elif cohort == "approval_broken":
        assert (
            1
            <= (
                parse_iso_date(old["submitted_date"])
                - parse_iso_date(new["approved_date"])
            ).days
            <= 9
        )
        changes = {"approved_date": new["approved_date"]}
    expected = old | changes | constants.get(cohort, {})
    assert [new[name] for name in FIELDS] == [expected[name] for name in FIELDS]


@pytest.fixture(params=["medium_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_assign_cohorts(spark, data_dir):
    source = source_rows(data_dir)
    rows = collect_by_key(jobs.assign_cohorts(spark, data_dir))
    assert rows.keys() == source.keys()
    assert_cohort_sizes(rows, CONSTANTS | PERTURBATIONS, len(source))


def test_inject_constants(spark, data_dir):
    source = source_rows(data_dir)
    rows = collect_by_key(jobs.inject_constants(spark, data_dir))
    assert rows.keys() == source.keys()
    assert_cohort_sizes(rows, CONSTANTS, len(source))
    for row_id, row in rows.items():
        assert_planted(source[row_id], row)


def test_inject_perturbations(spark, data_dir):
    source = source_rows(data_dir)
    rows = collect_by_key(jobs.inject_perturbations(spark, data_dir))
    assert rows.keys() == source.keys()
    assert_cohort_sizes(
        rows, PERTURBATIONS, sum(map(can_be_perturbed, source.values()))
    )
    for row_id, row in rows.items():
        assert row["cohort"] is None or can_be_perturbed(source[row_id])
        assert_planted(source[row_id], row)


def test_inject_duplicates(spark, data_dir, output_dir):
    source = source_rows(data_dir)
    rows = collect_by_key(jobs.inject_duplicates(spark, data_dir, output_dir))
    written = collect_by_key(
        TableStore(spark, output_dir).read("timesheets_with_copies"), "copy_id"
    )
    assert rows.keys() == source.keys()
    assert (
        sum(row["occurrences"] == 2 for row in rows.values())
        == len(source) * 12 // 2500
    )
    occurrences = Counter(row["source_row_id"] for row in written.values())
    assert occurrences == {row_id: row["occurrences"] for row_id, row in rows.items()}
    for row in written.values():
        assert_planted(source[row["source_row_id"]], row)


def test_shuffle_rows(spark, data_dir):
    source = source_rows(data_dir)
    rows = collect_by_key(jobs.shuffle_rows(spark, data_dir))
    assert sorted(row["shuffle_no"] for row in rows.values()) == list(
        range(1, len(source) + 1)
    )
    for row_id, row in rows.items():
        assert_planted(source[row_id], row)


def test_build_defective_dataset(spark, data_dir, output_dir):
    base = {
        row_id: row
        for row_id, row in source_rows(data_dir).items()
        if can_be_perturbed(row)
    }
    rows = collect_by_key(jobs.build_defective_dataset(spark, data_dir, output_dir))
    assert rows.keys() == base.keys()
    assert_cohort_sizes(rows, CONSTANTS | PERTURBATIONS, len(base))
    for row_id, row in rows.items():
        assert_planted(base[row_id], row)

    summary = json.loads(Path(output_dir, "defective_dataset.json").read_text())
    copies = len(base) * 12 // 2500
    assert (summary["base_rows"], summary["copies"], summary["rows_written"]) == (
        len(base),
        copies,
        len(base) + copies,
    )
    written = []
    for path in Path(summary["folder"]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert tuple(header) == FIELDS
        written += [
            [*record[:6], *(text and float(text) for text in record[6:9]), *record[9:]]
            for record in records
        ]
    expected = [row for row in rows.values() for _ in range(row["occurrences"])]
    assert_same_rows(
        written,
        [
            ["" if row[name] is None else row[name] for name in FIELDS]
            for row in expected
        ],
    )


@pytest.mark.parametrize(
    "job", [jobs.build_defective_dataset, jobs.shuffle_rows, jobs.inject_duplicates]
)
def test_output_depends_on_seed_not_partitioning(spark, small_dir, tmp_path, job):
    repartitioned_df = (
        read_timesheets(spark, small_dir)
        .repartition(7, "campus")
        .sortWithinPartitions("employee_name")
    )
    repartitioned_df.write.parquet(str(tmp_path / "timesheets.parquet"))
    baseline = collect_by_key(job(spark, small_dir))
    assert collect_by_key(job(spark, str(tmp_path))) == baseline
    assert collect_by_key(job(spark, small_dir, seed=43)) != baseline


def test_sampled_rows_and_values_are_uniform(spark, medium_dir):
    rows = collect_by_key(jobs.inject_perturbations(spark, medium_dir))
    sampled = [row for row in rows.values() if row["cohort"]]
    quartile_counts = Counter(4 * row["row_id"] // (max(rows) + 1) for row in sampled)
    assert all(
        count == pytest.approx(len(sampled) / 4, rel=0.15)
        for count in quartile_counts.values()
    )
    hours = [
        row["hours_worked"] for row in sampled if row["cohort"] == "hours_excessive"
    ]
    assert statistics.quantiles(hours) == pytest.approx([59.5, 78, 96.5], abs=8)
    backdated = [row for row in sampled if row["cohort"] == "approval_broken"]
    days = {
        (
            parse_iso_date(row["submitted_date"]) - parse_iso_date(row["approved_date"])
        ).days
        for row in backdated
    }
    assert days == set(range(1, 10))


def test_shuffled_order_is_uncorrelated_with_input_order(spark):
    positions = [
        row.shuffle_no
        for row in lottery.shuffle(spark.range(20_000), "id", seed=1)
        .orderBy("id")
        .collect()
    ]
    assert abs(statistics.correlation(positions, range(len(positions)))) < 0.03
    assert abs(statistics.correlation(positions[1:], positions[:-1])) < 0.03
    shuffled_ids = [
        row.id
        for row in lottery.sort_by_seeded_hash(
            spark.range(20_000), "id", seed=1
        ).collect()
    ]
    assert [positions[row_id] for row_id in shuffled_ids] == list(range(1, 20_001))


def test_cohorts_can_be_empty_or_cover_all_rows_but_not_exceed_row_count(spark):
    df = spark.range(-5, 5)
    cohort = lottery.assign_cohorts(
        df, {"none": 0, "few": 3, "also_none": Fraction(1, 11), "rest": 7}, "id", seed=1
    )
    assert dict(df.groupBy(cohort).count().collect()) == {"few": 3, "rest": 7}
    with pytest.raises(ValueError, match="Cannot draw"):
        lottery.assign_cohorts(df, {"too_many": 11}, "id", seed=1)


def test_inject_defects_supports_any_schema(spark):
    parcels_df = spark.range(50).withColumns(
        {"sent": lit(date(2026, 3, 1)), "delivered": lit(date(2026, 3, 4))}
    )
    injected_df = inject_defects(
        parcels_df,
        [Defect("early", 5, [Backdate("delivered", "sent", 2, 2)])],
        "id",
        seed=1,
    )
    assert Counter(row.delivered for row in injected_df.collect()) == {
        date(2026, 3, 4): 45,
        date(2026, 2, 27): 5,
    }


def test_injection_into_2500_clean_rows_matches_reference_totals(spark, make_data):
    data_dir = make_data(timesheets=[make_timesheet(row_id) for row_id in range(2500)])
    injected_df = inject_defects(
        read_timesheets(spark, data_dir), DEFECTS, "row_id", seed=42
    )
    df = expand_duplicates(
        mark_for_duplication(
            injected_df, 12, "row_id", seed=42, among=col("cohort").isNull()
        ),
        "row_id",
    )
    campuses = read_campuses(spark, data_dir)

    totals = summarize(df, rules.all_checks(campuses)).orderBy("check_no").collect()
    assert [row.failing_rows for row in totals] == [12, 53, 34, 25, 106, 18, 10, 8]
    results = (
        validate(rules.with_rule_flags(df), rules.full_suite(campuses))
        .orderBy("rule_no")
        .collect()
    )
    assert [row.unexpected_count for row in results] == [
        0,
        24,
        38,
        25,
        15,
        10,
        34,
        8,
        144,
        18,
    ]
    percentages = [round(row.unexpected_percent, 2) for row in results]
    assert percentages == [0, 0.96, 1.51, 1.01, 0.6, 0.4, 1.35, 0.32, 5.73, 0.72]
    assert [row.rule_no for row in results if not row.success] == [2, 3, 9]
    assert (results[3].element_count, results[3].missing_percent) == (
        2512,
        38 / 2512 * 100,
    )


def test_quality_run_detects_defects_in_rebuilt_dataset(spark, make_data, tmp_path):
    data_dir = make_data(timesheets=[make_timesheet(row_id) for row_id in range(2500)])
    build_dir = str(tmp_path / "built")
    jobs.build_defective_dataset(spark, data_dir, build_dir, seed=1)
    ground_truth_df = jobs.build_defective_dataset(spark, data_dir, build_dir)
    cohort_counts = dict(ground_truth_df.groupBy("cohort").sum("occurrences").collect())
    summary_df = run_folder(
        spark, f"{build_dir}/defective_csv", data_dir, str(tmp_path / "run")
    )
    counts = {row.item: row.item_count for row in summary_df.collect()}
    assert (counts["timesheets"], counts["duplicate_record_id"]) == (2512, 12)
    assert counts["pay_reconciliation_mismatch"] == cohort_counts["pay_mismatch"]
    assert (
        counts["missing_required_field"]
        == cohort_counts["missing_rate"] + cohort_counts["missing_campus"]
    )


def test_duplication_supports_ids_at_bigint_limits(spark, make_data, output_dir):
    data_dir = make_data(
        timesheets=[
            make_timesheet(row_id)
            for n in range(250)
            for row_id in (n - 2**63, 2**63 - 1 - n)
        ]
    )
    jobs.inject_duplicates(spark, data_dir, output_dir)
    assert (
        len(
            collect_by_key(
                TableStore(spark, output_dir).read("timesheets_with_copies"), "copy_id"
            )
        )
        == 502
    )
    jobs.build_defective_dataset(spark, data_dir, output_dir)
    assert spark.read.csv(f"{output_dir}/defective_csv", header=True).count() == 502


def test_recall_reports_cohort_missed_by_broken_check(
    spark, make_data, output_dir, monkeypatch, caplog
):
    monkeypatch.setattr(
        rules, "RATE_FLOOR", AtLeast(rules.RATE_FLOOR.name, "hourly_rate", 0.725)
    )
    data_dir = make_data(timesheets=[make_timesheet(row_id) for row_id in range(2500)])
    recall = {
        row.cohort: row[1:]
        for row in jobs.injected_defect_recall(spark, data_dir, output_dir).collect()
    }
    perfect_recall = {
        cohort: (size, size) for cohort, size in (CONSTANTS | PERTURBATIONS).items()
    }
    assert recall == perfect_recall | {
        "below_min_wage": (25, 0),
        "untouched": (2246, 0),
    }
    report = Path(output_dir, "recall_report.md").read_text()
    assert (
        report.count("DISAGREES") == 1
        and "| below_min_wage | 25 | 0 | DISAGREES |" in report
    )
    assert "these cohorts: below_min_wage" in caplog.text
