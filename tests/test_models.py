"""Tests for the ML jobs: held-out accuracy, no data leakage, and predictions for all edge-case rows."""

import random
import statistics
from datetime import date

import pandas as pd
import pytest

from tallyproof.plans import learning
from tests.support.brute_force import parse_iso_date
from tests.support.compare import collect_by_key
from tests.support.tables import CLEAN_FIELDS, read_rows, make_timesheet


def is_after_cutoff(row):
    return (parse_iso_date(row["pay_period_end"]) or date.min) >= date(2026, 4, 1)


def has_plausible_rate(row):
    return row["hourly_rate"] is not None and 7.25 <= row["hourly_rate"] <= 60


@pytest.fixture(params=["hostile_dir", "empty_dir"])
def odd_dir(request):
    return request.getfixturevalue(request.param)


def test_rejected_timesheets_get_higher_risk_scores(spark, medium_dir):
    scored = (
        learning.predict_rejection(spark, medium_dir)
        .where("pay_status IN ('Approved', 'Rejected')")
        .collect()
    )
    risks = pd.Series([row.risk for row in scored])
    is_rejected = pd.Series([row.pay_status == "Rejected" for row in scored])
    roc_auc = (risks.rank()[is_rejected].mean() - (is_rejected.sum() + 1) / 2) / (
        ~is_rejected
    ).sum()
    assert roc_auc >= 0.78
    assert risks.mean() == pytest.approx(is_rejected.mean(), abs=0.02)


def test_risk_ignores_holdout_statuses_and_all_approval_dates(
    spark, small_dir, make_data
):
    rows = read_rows(small_dir, "timesheets")
    altered = [
        row
        | {"approved_date": None}
        | ({"pay_status": "Rejected"} if is_after_cutoff(row) else {})
        for row in rows
    ]
    before = collect_by_key(
        learning.predict_rejection(spark, make_data(timesheets=rows))
    )
    after = collect_by_key(
        learning.predict_rejection(spark, make_data(timesheets=altered))
    )
    assert {n: row["risk"] for n, row in after.items()} == pytest.approx(
        {n: row["risk"] for n, row in before.items()}
    )


def test_every_holdout_row_gets_a_risk_score(spark, odd_dir):
    scored = collect_by_key(learning.predict_rejection(spark, odd_dir))
    assert scored.keys() == {
        row["row_id"]
        for row in read_rows(odd_dir, "timesheets")
        if is_after_cutoff(row)
    }
    assert all(0 <= row["risk"] <= 1 for row in scored.values())


def test_training_data_without_rejections_gives_low_constant_risk(spark, make_data):
    rows = [make_timesheet(n) for n in range(18)] + [
        make_timesheet(99, pay_period_end="2026-04-04")
    ]
    assert learning.predict_rejection(spark, make_data(timesheets=rows)).collect() == [
        (99, "Approved", 0.05)
    ]


@pytest.mark.parametrize("size", ["small_dir", "medium_dir"])
def test_imputed_rates_outperform_mean_baseline(spark, request, size):
    data_dir = request.getfixturevalue(size)
    dated_rows = [
        row
        for row in read_rows(data_dir, "timesheets")
        if parse_iso_date(row["pay_period_end"])
    ]
    mean = statistics.fmean(
        row["hourly_rate"]
        for row in dated_rows
        if has_plausible_rate(row) and not is_after_cutoff(row)
    )
    holdout_rows = (
        learning.impute_missing_rates(spark, data_dir)
        .where("row_role = 'test'")
        .collect()
    )
    mae = statistics.fmean(
        abs(row.predicted_rate - row.hourly_rate) for row in holdout_rows
    )
    assert mae <= 0.25 * statistics.fmean(
        abs(mean - row.hourly_rate) for row in holdout_rows
    )


def test_every_missing_and_holdout_rate_gets_a_plausible_prediction(spark, odd_dir):
    rows = read_rows(odd_dir, "timesheets")
    predictions = collect_by_key(learning.impute_missing_rates(spark, odd_dir))
    expected_roles = {
        row["row_id"]: "missing" for row in rows if row["hourly_rate"] is None
    }
    expected_roles |= {
        row["row_id"]: "test"
        for row in rows
        if has_plausible_rate(row) and is_after_cutoff(row)
    }
    assert {
        row_id: row["row_role"] for row_id, row in predictions.items()
    } == expected_roles
    assert all(7.25 <= row["predicted_rate"] <= 60 for row in predictions.values())


def test_imputed_rates_reflect_pay_raise_but_ignore_holdout_rows(spark, make_data):
    rows = [
        make_timesheet(1, pay_period_end="2025-07-05", hourly_rate=10.0),
        make_timesheet(2, pay_period_end="2026-03-28", hourly_rate=12.0),
        make_timesheet(
            3, pay_period_end="2026-04-04", hourly_rate=50.0, calculated_pay=500.0
        ),
        make_timesheet(
            4,
            hourly_rate=None,
            calculated_pay=300.0,
            employee_id=None,
            campus="New",
            department=None,
        ),
    ]
    predictions_df = learning.impute_missing_rates(spark, make_data(timesheets=rows))
    assert sorted(predictions_df.collect()) == [
        (3, "test", 50.0, 12.0),
        (4, "missing", None, 12.0),
    ]


def test_injected_anomalies_that_pass_every_rule_rank_high(
    spark, medium_dir, make_data
):
    rows = read_rows(medium_dir, "timesheets")
    normal_rows = [
        row
        for row in rows
        if has_plausible_rate(row) and row["campus"] == rows[0]["campus"]
    ]
    anomalies = [
        make_timesheet(
            -n,
            hourly_rate=3 * row["hourly_rate"],
            calculated_pay=30 * row["hourly_rate"],
        )
        | {name: row[name] for name in ("employee_id", "campus", "department")}
        for n, row in enumerate(random.Random(1).sample(normal_rows, 15), start=1)
    ]
    data_dir = make_data(
        timesheets=rows + anomalies,
        valid_campuses=read_rows(medium_dir, "valid_campuses"),
    )
    ranked = sorted(learning.score_unusual_timesheets(spark, data_dir).collect())
    assert [row.rank_no for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert len(ranked) < 0.02 * len(rows)
    assert sum(row.row_id < 0 and row.reason == "hourly_rate" for row in ranked) >= 14


def test_hours_anomalies_use_per_employee_baseline(spark, make_data):
    def make_row(row_id, employee_id, hours):
        return make_timesheet(
            row_id,
            employee_id=employee_id,
            hours_worked=hours,
            calculated_pay=10 * hours,
        )

    rows = [make_row(n, "part-time", 5.0 + n % 3) for n in range(20)] + [
        make_row(20, "part-time", 38.0)
    ]
    rows += [make_row(n, "full-time", 37.0 + n % 3) for n in range(30, 50)] + [
        make_row(50, "full-time", 400.0)
    ]
    (anomaly,) = learning.score_unusual_timesheets(
        spark, make_data(timesheets=rows)
    ).collect()
    assert (anomaly.row_id, anomaly.reason, anomaly.observed) == (
        20,
        "hours_worked",
        38.0,
    )
    assert anomaly.expected == pytest.approx(6, abs=0.2)


def test_edge_case_rows_get_finite_scores(spark, odd_dir):
    scored = learning.score_unusual_timesheets(spark, odd_dir, min_score=0.0).collect()
    assert all(0 <= row.score < 1e6 for row in scored)


def test_matching_recovers_corrupted_employee_ids(spark, medium_dir, make_data):
    rows = read_rows(medium_dir, "timesheets")
    employees = read_rows(medium_dir, "employees")
    rng = random.Random(1)
    roster_ids = {row["employee_id"] for row in employees}
    true_ids = {
        row["row_id"]: row["employee_id"]
        for row in rng.sample(rows, 1500)
        if row["employee_id"] in roster_ids
    }
    for row in rows:
        if row["row_id"] in true_ids:
            # These corruption patterns are synthetic.
            row["employee_id"] = rng.choice(
                [None, "", "EMP-987654321", row["employee_id"][4:].lstrip("0")]
            )
    matches = collect_by_key(
        learning.match_unknown_employees(
            spark, make_data(timesheets=rows, employees=employees)
        )
    )
    correct = {
        row_id: matches[row_id]["matched_employee_id"] == true_id
        for row_id, true_id in true_ids.items()
    }
    confident = [
        is_correct
        for row_id, is_correct in correct.items()
        if matches[row_id]["match_probability"] > 0.9
    ]
    assert statistics.fmean(correct.values()) >= 0.93
    assert (
        len(confident) >= 0.85 * len(true_ids) and statistics.fmean(confident) >= 0.99
    )


def test_matching_disambiguates_names_by_campus_and_reports_ties(spark, make_data):
    roster = {
        "EMP-1": ("Ada Example", "North"),
        "EMP-2": ("Ada Example", "South"),
        "EMP-3": ("Bo Sample", "South"),
    }
    employees = [
        CLEAN_FIELDS
        | {"employee_id": employee_id, "employee_name": name, "campus": campus}
        for employee_id, (name, campus) in roster.items()
    ]
    null_fields = dict.fromkeys(
        ["employee_id", "employee_name", "campus", "department", "supervisor_id"]
    )
    rows = [make_timesheet(10 + n, **employees[n % 3]) for n in range(30)] + [
        make_timesheet(
            1, employee_id=None, employee_name="EXAMPLE, Ada", campus="South"
        ),
        make_timesheet(2, employee_id="", employee_name='Ada "A" Example', campus=None),
        make_timesheet(3, **null_fields),
    ]
    matches_df = learning.match_unknown_employees(
        spark, make_data(timesheets=rows, employees=employees)
    )
    actual_df = matches_df.select("row_id", "matched_employee_id", "equally_likely")
    assert sorted(actual_df.collect()) == [
        (1, "EMP-2", 1),
        (2, "EMP-1", 2),
        (3, None, 0),
    ]


def test_matching_returns_one_result_per_row_with_unknown_id(
    spark, odd_dir, large_scale_plans
):
    roster_ids = {row["employee_id"] for row in read_rows(odd_dir, "employees")}
    matches = collect_by_key(learning.match_unknown_employees(spark, odd_dir))
    unmatched_rows = [
        row
        for row in read_rows(odd_dir, "timesheets")
        if row["employee_id"] not in roster_ids
    ]
    assert matches.keys() == {row["row_id"] for row in unmatched_rows}
    for match in matches.values():
        assert (
            match["matched_employee_id"] in roster_ids | {None}
            and 0 <= match["match_probability"] <= 1
        )
