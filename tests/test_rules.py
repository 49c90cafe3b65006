"""Tests for rule boundary conditions and for the rule classes on non-timesheet schemas."""

import itertools
import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count_distinct

from tallyproof.operators import findings, validation
from tallyproof.operators.checks import (
    AtLeast,
    ForeignKey,
    InSequence,
    NoDuplicates,
    OneOf,
    RowRule,
    TableRule,
)
from tallyproof.operators.expectations import Between, InSet, NotNull, Unique
from tallyproof.operators.lookup import Lookup
from tallyproof.plans import checks
from tallyproof.plans.findings import collect_findings, custom_rule_findings
from tallyproof.plans.payroll import missing_timesheet_weeks
from tallyproof.plans.verdicts import route_by_tier
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.tables import make_timesheet

DUPLICATE = "duplicate_record_id"
REQUIRED = "missing_required_field"
HOURS = "hours_worked_out_of_range"
RATE = "hourly_rate_below_minimum_wage"
PAY = "pay_reconciliation_mismatch"
SEQUENCE = "approved_before_submitted"
CAMPUS = "invalid_campus_code"
STATUS = "invalid_pay_status"

# Each case is (overrides to a clean timesheet, failing check names, failing expectation numbers).
EDGE_CASES = [
    ({}, [], ""),
    ({"hours_worked": 0.0, "calculated_pay": 0.0}, [HOURS], "7"),
    ({"hours_worked": 40.0, "calculated_pay": 400.0}, [], ""),
    ({"hours_worked": 40.01, "calculated_pay": 400.1}, [HOURS], "7"),
    ({"hours_worked": None}, [], "9"),
    ({"hours_worked": math.nan}, [], "9"),
    ({"hours_worked": math.inf}, [HOURS, PAY], "7,9"),
    ({"hours_worked": math.inf, "calculated_pay": math.inf}, [HOURS], "7,9"),
    ({"hourly_rate": 7.25, "calculated_pay": 72.5}, [], ""),
    ({"hourly_rate": 7.24, "calculated_pay": 72.4}, [RATE], "4"),
    ({"hourly_rate": math.nan}, [REQUIRED], "3,9"),
    (
        {"hourly_rate": None, "calculated_pay": None, "campus": None},
        [REQUIRED],
        "3,5,9",
    ),
    ({"calculated_pay": None}, [], "9"),
    ({"calculated_pay": 100.02}, [], ""),
    ({"hourly_rate": 20.0, "calculated_pay": 200.02}, [PAY], "9"),
    ({"campus": "  "}, [REQUIRED, CAMPUS], "6"),
    ({"campus": "\t"}, [CAMPUS], "6"),
    ({"campus": "north"}, [CAMPUS], "6"),
    ({"pay_status": None}, [], ""),
    ({"pay_status": ""}, [STATUS], "8"),
    ({"approved_date": "2026-01-05"}, [], ""),
    ({"approved_date": "2026-01-04"}, [SEQUENCE], "10"),
    ({"approved_date": ""}, [SEQUENCE], "10"),
    ({"approved_date": None}, [], "10"),
    ({"approved_date": "2026-02-30"}, [], "10"),
    ({"approved_date": "2026-01-06\n"}, [], "10"),
    *[({"record_id": "TS-again"}, [DUPLICATE], "2")] * 3,
    *[({"record_id": None}, [DUPLICATE], "1")] * 2,
]


def test_each_edge_case_fails_exactly_the_expected_rules(spark, make_data):
    data_dir = make_data(
        timesheets=[
            make_timesheet(n, **overrides)
            for n, (overrides, _, _) in enumerate(EDGE_CASES)
        ]
    )
    findings_df = collect_findings(spark, data_dir).select("row_id", "check_name")
    assert_same_rows(
        findings_df.collect(),
        [(n, name) for n, (_, names, _) in enumerate(EDGE_CASES) for name in names],
    )
    routed_df = route_by_tier(spark, data_dir).select("row_id", "failed_rules")
    assert_same_rows(
        routed_df.collect(),
        [(n, failed_rules) for n, (_, _, failed_rules) in enumerate(EDGE_CASES)],
    )


def test_mismatches_sort_largest_first_and_round_half_away_from_zero(spark, make_data):
    amounts = [
        (1.0, 1.005, 2.0),
        (38.25, 26.94, 96.84),
        (1e11, 1e11, 5.0),
        (2.0, 10.0, math.inf),
    ]
    rows = [
        make_timesheet(n, hours_worked=h, hourly_rate=r, calculated_pay=p)
        for n, (h, r, p) in enumerate(amounts)
    ]
    mismatches = checks.check_reconciliation(
        spark, make_data(timesheets=rows)
    ).collect()
    assert [(row.row_id, row.expected_pay, row.variance) for row in mismatches] == [
        (3, 20.0, None),
        (2, None, None),
        (1, 1030.46, -933.62),
        (0, 1.01, 1.0),
    ]


def test_duplicates_are_sorted_by_count_descending(spark, hostile_dir):
    counts = [
        row.occurrence_count
        for row in checks.check_duplicates(spark, hostile_dir).collect()
    ]
    assert len(set(counts)) > 2 and counts == sorted(counts, reverse=True)


def test_supports_custom_row_and_table_rules(spark, make_data):
    rows = [
        make_timesheet(1),
        make_timesheet(2, hours_worked=39.0, campus="South"),
        make_timesheet(3, employee_id="EMP-2"),
    ]

    def find_multi_campus_employees(df):
        return (
            df.groupBy("employee_id")
            .agg(count_distinct("campus").alias("n"))
            .filter("n > 1")
        )

    custom_rules = [
        RowRule("long_week", "hours_worked > 35"),
        TableRule("roaming", ["employee_id"], find_multi_campus_employees),
    ]
    findings_df = custom_rule_findings(
        spark, make_data(timesheets=rows), custom_rules
    ).select("row_id", "rule_name")
    assert_same_rows(
        findings_df.collect(), [(1, "roaming"), (2, "roaming"), (2, "long_week")]
    )


@pytest.mark.parametrize(
    "type_name, start, end, days",
    [
        ("date", date(2026, 3, 5), date(2026, 3, 1), -4),
        ("timestamp_ntz", datetime(2026, 3, 5, 8), datetime(2026, 3, 3, 9), -1),
        ("string", "2026-03-05", "2026-03-1", None),
    ],
)
def test_sequence_check_supports_dates_timestamps_and_strings(
    spark, type_name, start, end, days
):
    df = spark.createDataFrame(
        [(start, end), (end, start)], f"sent {type_name}, received {type_name}"
    )
    assert [
        row.days_variance
        for row in InSequence("early", "sent", "received").offenders(df).collect()
    ] == [days]


def test_lookup_can_be_empty_or_contain_nulls_and_duplicates(spark, large_scale_plans):
    df = spark.createDataFrame([(1,), (2,), (None,)] * 20, "code int")
    for lookup_rows, orphan_count in (
        ([], 40),
        ([(1,)], 20),
        ([(1,), (1,), (None,), (7,)], 20),
    ):
        check = ForeignKey(
            "orphan",
            "code",
            Lookup(spark.createDataFrame(lookup_rows, "id bigint"), "id"),
        )
        assert findings.summarize(df, [check]).first()[2:] == (orphan_count, 60)


def test_preview_with_only_a_composite_key_check(spark):
    df = spark.createDataFrame(
        [(n, n % 2, None) for n in range(5)], "id int, a int, b string"
    )
    preview = findings.preview_failures(
        df, [NoDuplicates("twice", ["a", "b"])], "id", ["id"], size=1
    ).collect()
    assert [(row.failing_rows, row.record) for row in preview] == [
        (2, {"a": "0", "b": None, "occurrence_count": "3"})
    ]


def test_ranking_breaks_ties_by_check_order(spark):
    rules = [
        AtLeast("late", "id", 2),
        AtLeast("early", "id", 2),
        AtLeast("clean", "id", 0),
    ]
    ranking_df = findings.rank_summary(findings.summarize(spark.range(5), rules))
    assert [row.check_name for row in sorted(ranking_df.collect())] == [
        "clean",
        "late",
        "early",
    ]


def test_mostly_threshold_is_inclusive(spark):
    suite = {
        1: Between("id", min_value=1, mostly=0.9),
        2: Between("id", min_value=1, mostly=0.9001),
    }
    results = collect_by_key(validation.validate(spark.range(10), suite), "rule_no")
    assert (
        results[1]["success"],
        results[2]["success"],
        results[1]["suite_success"],
    ) == (True, False, False)


def test_only_not_null_fails_when_all_values_are_missing(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (math.nan,)], "x double")
    suite = dict(
        enumerate(
            [NotNull("x"), Unique("x"), Between("x", max_value=1), InSet("x", [])]
        )
    )
    results = sorted(
        validation.validate(df, suite)
        .select("rule_no", "missing_count", "success")
        .collect()
    )
    assert results == [(0, None, False), (1, 3, True), (2, 3, True), (3, 3, True)]


def test_strict_bounds_and_grouping_by_validated_column(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,)], "x int")
    suite = {1: Between("x", 1, 3, strict_min=True, strict_max=True), 2: Unique("x")}
    results_df = validation.validate(df, suite, by=["x"]).select(
        "rule_no", "x", "checked_count", "unexpected_count"
    )
    between = [(1, 1, 1, 1), (1, 2, 2, 0), (1, 3, 1, 1)]
    unique = [(2, 1, 1, 0), (2, 2, 2, 2), (2, 3, 1, 0)]
    assert sorted(results_df.collect()) == between + unique


@pytest.mark.parametrize(
    "declare",
    [
        lambda: NotNull("x", mostly=95),
        lambda: Between("x"),
        lambda: InSet("x", ["a", None]),
        lambda: OneOf("known", "x", [None]),
        lambda: AtLeast("no name", "x", 0),
        lambda: findings.list_findings(
            None, [AtLeast("twice", "x", 0), AtLeast("twice", "y", 0)]
        ),
    ],
)
def test_invalid_rule_definitions_fail_fast(declare):
    with pytest.raises(ValueError):
        declare()


def test_missing_weeks_are_reported_only_within_continuous_appointments(
    spark, make_data
):
    appointments = {
        "renewed": [(None, date(2026, 1, 14)), (date(2026, 1, 15), None)],
        "paused": [(None, date(2026, 1, 14)), (date(2026, 1, 16), None)],
        "ended": [(None, date(2026, 1, 24))],
    }
    employees = [
        {"employee_id": employee_id, "start_date": start, "end_date": end}
        for employee_id, periods in appointments.items()
        for start, end in periods
    ]
    employee_weeks = itertools.product(
        [*appointments, "unknown", None], ["2026-01-03", "2026-01-31", "2026-02-21"]
    )
    rows = [
        make_timesheet(
            row_id,
            employee_id=employee_id,
            pay_period_end=period_end,
            submitted_date=period_end,
        )
        for row_id, (employee_id, period_end) in enumerate(employee_weeks)
    ]
    mistyped_row = make_timesheet(
        99, employee_id="renewed", pay_period_end="2062-01-03"
    )
    gaps_df = missing_timesheet_weeks(
        spark, make_data(timesheets=[*rows, mistyped_row], employees=employees)
    )
    assert sorted(gaps_df.collect()) == [
        ("renewed", date(2026, 1, 5), date(2026, 1, 19), 3, False),
        ("renewed", date(2026, 2, 23), date(2061, 12, 26), 1871, True),
    ]
