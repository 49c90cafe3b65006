"""Test jobs on small, synthetic edge-case datasets against manually calculated results."""

import math
from datetime import date, datetime

import pytest

from tallyproof.jobs import find_jobs
from tests.support.compare import assert_same_rows
from tests.support.tables import correction, make_timesheet

JOBS = find_jobs()
INVALID_FIELDS = {"pay_status": "Lost"}


@pytest.fixture
def run(spark, make_data):
    """Return a job runner that builds each input row from overrides to a valid timesheet, with row IDs from 1."""

    def run_job(job_name, changes=(), **tables):
        rows = [
            make_timesheet(row_id, **overrides)
            for row_id, overrides in enumerate(changes, start=1)
        ]
        return JOBS[job_name](spark, make_data(timesheets=rows, **tables)).collect()

    return run_job


def period(day, **changes):
    return {"pay_period_end": f"2026-{day}", **changes}


def test_week_with_timesheet_is_not_missing_regardless_of_submission_date(run):
    submissions = {
        "01-03": "2026-01-05",
        "01-24": None,
        "02-14": "2027-01-01",
        "03-07": "2026-01-01",
    }
    submissions |= {"03-14": "TBD", "04-11": "2026-04-11", "09-05": "2026-04-20"}
    rows = [
        period(day, submitted_date=submitted_date)
        for day, submitted_date in submissions.items()
    ]
    gaps = run("missing_timesheet_weeks", rows, employees=[{"employee_id": "EMP-1"}])
    assert sorted(gaps) == [
        ("EMP-1", date(2026, 3, 16), date(2026, 3, 30), 3, False),
        ("EMP-1", date(2026, 4, 13), date(2026, 8, 24), 20, True),
    ]


def test_timeliness_accounts_for_every_row(run):
    rows = [
        {"submitted_date": day}
        for day in ("2026-01-02", "2026-01-03", "2026-01-06", "2026-01-07", "TBD")
    ]
    rows += [{"campus": None}, {"campus": "Gone", "pay_period_end": None}]
    expected = [
        ("North", "2026-01", 5, 1, 2, 1, 1, 0.5),
        (None, "2026-01", 1, 0, 1, 0, 0, 1.0),
        ("Gone", None, 1, 0, 0, 0, 1, None),
    ]
    assert_same_rows(run("submission_timeliness", rows), expected)


def test_configured_suites_support_all_rule_kinds_and_large_rule_sets(run):
    hours_config = {"column_name": "hours_worked"}
    cases = [
        ({"kind": "not_null", **hours_config, "mostly": 0.8}, (True, 5, 1, True)),
        ({"kind": "unique", **hours_config}, (True, 4, 2, False)),
        (
            {"kind": "between", **hours_config, "min_value": 0.0, "max_value": 40.0},
            (True, 4, 1, False),
        ),
        (
            {
                "kind": "between",
                **hours_config,
                "min_value": -0.0,
                "strict_min": True,
                "mostly": 0.5,
            },
            (True, 4, 2, True),
        ),
        (
            {"kind": "between", **hours_config, "min_value": 41.0, "max_value": 1.0},
            (True, 4, 4, False),
        ),
        (
            {
                "kind": "in_set",
                "column_name": "campus",
                "value_set": ["North", "North"],
            },
            (True, 5, 0, True),
        ),
        (
            {"kind": "in_set", "column_name": "campus", "value_set": []},
            (True, 5, 5, False),
        ),
        (
            {"kind": "in_set", "column_name": "campus", "value_set": [None]},
            (False, None, None, None),
        ),
        ({"kind": "between", **hours_config}, (False, None, None, None)),
        ({"kind": "unique", "column_name": "row_id"}, (False, None, None, None)),
        ({"kind": "unique", **hours_config, "mostly": 1.01}, (False, None, None, None)),
    ]
    cases += [
        (
            {"kind": "between", **hours_config, "max_value": n},
            (True, 4, 1 + (n < 40), False),
        )
        for n in range(9990)
    ]
    rules = [{"rule_id": rule_id, **rule} for rule_id, (rule, _) in enumerate(cases)]
    rows = [{"hours_worked": value} for value in (0.0, -0.0, 40.0, math.inf, math.nan)]
    results = sorted(run("validate_configured_suites", rows, expectation_rules=rules))
    assert len(results) == 10_001 and [result[2:] for result in results] == [
        expected for _, expected in cases
    ]


def test_order_checks(run):
    order_date = datetime(2026, 1, 5)
    early_ship_date = datetime(2026, 1, 4)
    columns = (
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_shipdate",
    )
    line_items = [
        (1, 1, 7, 40.0, 80.0, order_date),
        (1, 1, 7, 41.0, 82.03, early_ship_date),
        (1, 2, 8, 0.0, 5.0, None),
    ]
    line_items += [(9, None, 7, math.nan, 1.0, early_ship_date)] * 3
    orders = [
        {"o_orderkey": 1, "o_custkey": 1, "o_orderdate": order_date},
        {"o_orderkey": 2},
    ]
    violation_counts = run(
        "summarize_order_checks",
        lineitem=[dict(zip(columns, line_item)) for line_item in line_items],
        orders=orders,
        part=[{"p_partkey": 7, "p_retailprice": 2.0}],
        customer=[{"c_acctbal": balance} for balance in (0.0, -0.01, None)],
        events=[
            {"event_type": event_type} for event_type in ("view", "View", "", None)
        ],
    )
    assert dict(violation_counts) == {
        "duplicate_line_key": 2,
        "missing_order_field": 1,
        "quantity_out_of_range": 2,
        "negative_balance": 1,
        "price_mismatch": 1,
        "shipped_before_ordered": 1,
        "line_without_order": 3,
        "order_without_lines": 1,
        "unknown_event_type": 2,
    }


def test_check_overlap(run):
    pairs = {
        row[:2]: row[2:]
        for row in run(
            "check_overlap",
            [{"campus": "Gone", **INVALID_FIELDS}, INVALID_FIELDS, {}, {}, {}],
        )
    }
    assert len(pairs) == 21 and pairs["invalid_campus_code", "invalid_pay_status"] == (
        1,
        2,
        1,
        2.5,
    )
    assert pairs["invalid_pay_status", "missing_required_field"] == (2, 0, 0, None)


def test_reports_disagreements_between_checks_and_expectations(run):
    rows = [
        {"record_id": None},
        {"record_id": None},
        {"campus": " "},
        {"hours_worked": math.nan},
    ]
    rows += [{"approved_date": None}, {"approved_date": ""}, {"campus": None}]
    assert sorted(run("findings_versus_verdicts", rows)) == [
        (1, "duplicate", None, "check"),
        (2, "duplicate", None, "check"),
        (3, "required", "TS-3", "check"),
        (4, "reconciliation", "TS-4", "expectation"),
        (5, "sequence", "TS-5", "expectation"),
    ]


def test_duplicate_conflicts(run):
    rows = [
        {"record_id": "A", "hours_worked": hours} for hours in (None, math.nan, None)
    ] + [{"record_id": ""}] * 2
    rows += [
        {"record_id": "B", "campus": None},
        {"record_id": "B", "campus": "", "calculated_pay": None},
    ]
    assert sorted(run("duplicate_conflicts", rows)) == [
        ("A", 3, 1, "", 200),
        ("B", 2, 2, "campus,calculated_pay", 0),
    ]


def test_reloaded_batches(run):
    rows = [{"record_id": record_id} for record_id in "AABC"] + [
        {"record_id": record_id, "batch_id": 2} for record_id in "ABD"
    ]
    rows.append({"record_id": "C", "batch_id": 3, "hours_worked": 9.0})
    assert run("reloaded_batches", rows) == [(2, 1, 2, 4, 0.5)]


def test_resubmitted_under_new_id(run):
    rows = (
        [{"record_id": record_id} for record_id in ("", "A", "A", "B", "B")]
        + [{"campus": "north"}]
        + [{"department": ""}] * 2
    )
    assert sorted(run("resubmitted_under_new_id", rows)) == [
        (4, "B", "EMP-1", 2, "A"),
        (5, "B", "EMP-1", 2, "A"),
    ]


def test_findings_after_corrections(run):
    day = datetime(2026, 2, 1)
    corrections = [
        correction(1, "TS-1", day, **INVALID_FIELDS),
        correction(2, "TS-1", day),
        correction(3, "TS-2", day, "void"),
    ]
    corrections += [
        correction(4, "TS-3", day, **INVALID_FIELDS),
        correction(5, "TS-3", None),
        correction(6, "new", day, **INVALID_FIELDS),
    ]
    counts = {
        row[0]: row[1:]
        for row in run(
            "findings_after_corrections",
            [INVALID_FIELDS] * 4,
            timesheet_corrections=corrections,
        )
    }
    assert (
        counts.pop("invalid_pay_status") == (2, 1, 1)
        and list(counts.values()) == [(0, 0, 0)] * 6
    )


def test_diagnose_pay_mismatches(run):
    rows = [
        {"calculated_pay": pay}
        for pay in (0.0, -100.0, 1000.1, 1.0, 99.0, 1001.0, 100.01, math.inf)
    ]
    mismatches = sorted(run("diagnose_pay_mismatches", [*rows, {"hours_worked": 0.0}]))
    expected_causes = "zero_pay wrong_sign misplaced_decimal misplaced_decimal underpaid overpaid nothing_due"
    assert [row.cause for row in mismatches] == expected_causes.split()
    assert [row.pay_ratio for row in mismatches] == pytest.approx(
        [0, -1, 10.001, 0.01, 0.99, 10.01, None]
    )


def test_check_roster_references(run):
    appointments = [
        (None, date(2026, 1, 3)),
        (None, date(2026, 1, 3)),
        (date(2026, 1, 5), None),
    ]
    roster = [
        {"employee_id": "EMP-1", "start_date": start, "end_date": end}
        for start, end in appointments
    ]
    rows = [
        *map(period, ("01-03", "01-04", "01-05", "1-4")),
        {"employee_id": "", "supervisor_id": "sup-1"},
    ]
    rows.append({"employee_id": None, "supervisor_id": None})
    issues = run(
        "check_roster_references",
        rows,
        employees=roster,
        supervisors=[{"supervisor_id": "SUP-1"}],
    )
    expected = [
        (2, "outside_appointment"),
        (5, "unknown_employee"),
        (5, "unknown_supervisor"),
    ]
    assert sorted(issue[:2] for issue in issues) == expected


def test_check_local_minimum_wage(run):
    rate_history = [
        (date(2026, 1, 3), 20.0),
        (date(2026, 1, 3), 12.0),
        (date(2026, 2, 1), None),
        (date(2026, 3, 1), 5.0),
    ]
    wage_floors = [
        {
            "floor_id": floor_id,
            "campus": "North",
            "effective_date": day,
            "min_rate": rate,
        }
        for floor_id, (day, rate) in enumerate(rate_history)
    ]
    rows = [
        period("01-02"),
        period("01-03"),
        period("01-03", hourly_rate=12.0),
        period("02-02", hours_worked=0.0),
    ]
    underpaid_rows = run(
        "check_local_minimum_wage",
        [*rows, period("03-01", hourly_rate=7.0)],
        wage_floors=wage_floors,
    )
    assert sorted((row.row_id, *row[-2:]) for row in underpaid_rows) == [
        (2, 12, 20),
        (4, 12, None),
        (5, 7.25, 2.5),
    ]


def test_check_period_hours(run):
    rows = [period("01-03", hours_worked=hours) for hours in (13.3, 13.3, 13.4, 41.0)]
    rows += [
        period("01-10", record_id="edited", hours_worked=hours)
        for hours in (39.0, 30.5)
    ]
    assert run("check_period_hours", [*rows, period("01-10", campus=None)]) == [
        ("EMP-1", "2026-01-10", 40.5, 2, 1)
    ]


def test_check_rate_jumps(run):
    rows = [
        period("01-10", hourly_rate=rate) for rate in (20.0, 15.0, 0.0, 18.76, 14.0)
    ]
    rows += [
        period("01-03", hourly_rate=16.0),
        period("01-17", hourly_rate=99.0, department="Kitchen"),
    ]
    assert sorted((row.row_id, *row[-2:]) for row in run("check_rate_jumps", rows)) == [
        (4, 2, 15),
        (5, 4, 18.76),
    ]


def test_profile_columns(run):
    values = [
        (0.0, None),
        (-0.0, ""),
        (6.0, "  "),
        (math.inf, "\t"),
        (math.nan, "é🌿é"),
    ]
    rows = [
        {"hours_worked": hours, "campus": campus, "department": None}
        for hours, campus in values
    ]
    profile = {row[0]: row[1:] for row in run("profile_columns", rows)}
    assert len(profile) == 13 and profile["hours_worked"] == (
        5,
        1,
        3,
        None,
        None,
        0,
        6,
        2,
    )
    assert profile["campus"] == (5, 1, 4, 2, 3, None, None, None)
    assert profile["department"] == (5, 5, 0, 0, None, None, None, None)


def test_profile_value_patterns(run):
    patterns = run(
        "profile_value_shapes",
        [
            {"record_id": record_id}
            for record_id in (None, "TS-12", "ts-é 1", "XY-90", "")
        ],
    )
    expected = [("", 1, 5), ("AA-99", 2, 2), ("aa-é 9", 1, 3)]
    assert (
        sorted(row[1:] for row in patterns if row.column_name == "record_id")
        == expected
    )


def test_distribution_drift(run):
    hours_by_month = {
        "01": [1.0, 2.0, 3.0, 4.0],
        "02": [3.0, 5.0, math.inf],
        "04": [9.0],
    }
    rows = [
        period(f"{month}-07", hours_worked=hours)
        for month, values in hours_by_month.items()
        for hours in values
    ]
    expected = [
        ("calculated_pay", 3, 4, 0),
        ("hourly_rate", 3, 4, 0),
        ("hours_worked", 2, 4, 0.5),
    ]
    assert sorted(run("distribution_drift", rows)) == [
        ("North", column, "2026-02", *metrics) for column, *metrics in expected
    ]


def test_quality_scorecard(run):
    expected = [
        ("department", "North", "Library", 2, 1, 50.0),
        ("department", "North", None, 2, 0, 100.0),
        ("department", None, "Library", 1, 1, 0.0),
        ("campus", "North", None, 4, 1, 75.0),
        ("campus", None, None, 1, 1, 0.0),
        ("total", None, None, 5, 2, 60.0),
    ]
    rows = [
        {},
        {"hours_worked": 0.0, **INVALID_FIELDS},
        {"department": None},
        {"department": None},
        {"campus": None},
    ]
    assert_same_rows(run("quality_scorecard", rows), expected)


def test_weekly_defect_trend(run):
    rows = [
        period("01-05", **INVALID_FIELDS),
        period("01-11"),
        period("02-02"),
        period("03-09"),
        period("03-09", campus="X"),
    ]
    assert sorted(run("weekly_defect_trend", rows)) == [
        ("North", date(2026, 1, 5), 2, 1, 0.5, None),
        ("North", date(2026, 2, 2), 1, 0, 0, 0.5),
        ("North", date(2026, 3, 9), 1, 0, 0, None),
    ]


def test_ranks_supervisors_by_defect_rate(run):
    counts_by_supervisor = {
        "few": (19, 19),
        "clean": (20, 0),
        "": (20, 20),
        "b": (20, 2),
        "Z": (20, 2),
        "large": (40, 4),
    }
    counts_by_supervisor |= {"top": (20, 3), "fifth": (20, 1), "sixth": (21, 1)}
    rows = [
        {
            "supervisor_id": supervisor_id,
            **(INVALID_FIELDS if index < flagged_count else {}),
        }
        for supervisor_id, (row_count, flagged_count) in counts_by_supervisor.items()
        for index in range(row_count)
    ]
    ranking = sorted(row[1:] for row in run("worst_supervisors", rows))
    assert [row[:2] for row in ranking] == list(
        enumerate(["top", "large", "Z", "b", "fifth"], start=1)
    )
    assert ranking[0][2:] == (20, 3, 0.15)


def test_recurring_defect_streaks(run):
    defect_dates = ["01-05", "01-11", "01-12", "01-25", "02-02", "02-09", "02-23"]
    rows = [*(period(day, **INVALID_FIELDS) for day in defect_dates), period("02-16")]
    expected_streak = (
        "EMP-1",
        "invalid_pay_status",
        date(2026, 1, 5),
        date(2026, 1, 19),
        3,
        4,
    )
    assert run("recurring_defect_streaks", rows) == [expected_streak]


def test_pay_variance_exposure(run):
    rows = [
        {"calculated_pay": pay} for pay in (100.01, 90.0, 99.5, 104.0, None, math.inf)
    ]
    exposure = run(
        "pay_variance_exposure", [*rows, {"campus": None, "pay_period_end": "TBD"}]
    )
    assert_same_rows(
        exposure,
        [
            ("North", "2026-01", 6, 2, 2, 1, 10.5, 4.0),
            (None, None, 1, 0, 0, 0, 0.0, 0.0),
        ],
    )
