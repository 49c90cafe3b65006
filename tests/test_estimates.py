"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyproof.plain_sql import load_job_sql
from tallyproof.plans import profiling
from tallyproof.plans.learning import validate_against_bounds, learn_expectation_bounds
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import MEASURES, read_timesheets
from tests.support.brute_force import is_finite, parse_iso_date
from tests.support.compare import run_sql
from tests.support.tables import read_rows, make_timesheet


@pytest.fixture(params=["medium_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def findings(data_dir):
    """Return a (check name, timesheet) pair for each row-level check failure."""
    rows_by_id = {row["row_id"]: row for row in read_rows(data_dir, "timesheets")}
    sql_findings = run_sql(data_dir, load_job_sql()["stream_findings"]).to_pylist()
    return [
        (finding["check_name"], rows_by_id[finding["row_id"]])
        for finding in sql_findings
    ]


def finite_values(rows, group_column):
    values = defaultdict(list)
    for row in rows:
        for measure in MEASURES:
            if is_finite(row[measure]):
                values[row[group_column], measure].append(row[measure])
    return values


def test_approx_affected_employees_within_tolerance(spark, data_dir, findings):
    employees = defaultdict(list)
    for check, row in findings:
        for month in (
            "all",
            (
                row["pay_period_end"][:7]
                if parse_iso_date(row["pay_period_end"])
                else "unknown"
            ),
        ):
            employees[check, month].append(row["employee_id"])
    estimates = profiling.approx_affected_employees(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in employees.items()
    )
    for row in estimates:
        exact_count = len(set(employees[row.check_name, row.pay_month]) - {None})
        assert row.employee_estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_measure_quantiles_within_rank_error(spark, data_dir):
    campuses = {row["campus"] for row in read_rows(data_dir, "valid_campuses")}
    groups = finite_values(
        [row for row in read_rows(data_dir, "timesheets") if row["campus"] in campuses],
        "campus",
    )
    estimates = profiling.approx_measure_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, p) for key in groups for p in (1, 25, 50, 75, 99)
    )
    for campus, measure, percentile, count, estimate in estimates:
        values = groups[campus, measure]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) * count / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) * count / 100 - 1
        )


def test_approx_top_unexpected_values_match_exact_counts(spark, data_dir, findings):
    column_by_check = {
        "hourly_rate_below_minimum_wage": "hourly_rate",
        "hours_worked_out_of_range": "hours_worked",
        "invalid_campus_code": "campus",
        "invalid_pay_status": "pay_status",
    }
    estimates = sorted(
        profiling.approx_top_unexpected_values(spark, data_dir).collect()
    )
    for check, column in column_by_check.items():
        counts = Counter(row[column] for name, row in findings if name == check)
        top_rows = [row for row in estimates if row.column_name == column]
        assert [(row.rank_no, row.count_estimate) for row in top_rows] == [
            (rank, count)
            for rank, (_, count) in enumerate(counts.most_common(10), start=1)
        ]
        for row in top_rows:
            assert (
                row.count_estimate
                == counts[
                    row.value_text if row.value_number is None else row.value_number
                ]
            )
            assert row.unexpected_count == counts.total()


def test_sampled_check_rates_within_sampling_error(spark, data_dir, findings):
    total_rows = len(read_rows(data_dir, "timesheets"))
    failure_counts = Counter(check for check, _ in findings)
    rates = profiling.sampled_check_rates(spark, data_dir).collect()
    sample_size = min(total_rows, 10_000)
    assert len(rates) == 7
    for row in rates:
        assert (row.sample_rows, row.estimated_share) == (
            sample_size,
            row.sample_failing / sample_size if sample_size else None,
        )
        if sample_size == total_rows:
            assert row.sample_failing == failure_counts[row.check_name]
        else:
            exact_rate = failure_counts[row.check_name] / total_rows
            assert abs(row.estimated_share - exact_rate) <= 4 * math.sqrt(
                exact_rate * (1 - exact_rate) / sample_size
            )


def test_learned_bounds(spark, data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "timesheets")
        if row["department"] is not None
    ]
    dated_rows = [
        (parse_iso_date(row["pay_period_end"]), row)
        for row in rows
        if parse_iso_date(row["pay_period_end"])
    ]
    train_groups = finite_values(
        [row for period_end, row in dated_rows if period_end < date(2026, 4, 1)],
        "department",
    )
    holdout_groups = finite_values(
        [row for period_end, row in dated_rows if period_end >= date(2026, 4, 1)],
        "department",
    )
    learned_rules = learn_expectation_bounds(spark, data_dir).collect()
    assert sorted(rule[:2] for rule in learned_rules) == sorted(
        key for key, train_values in train_groups.items() if len(train_values) >= 100
    )
    for rule in learned_rules:
        train_values, holdout_values, lower, upper = (
            train_groups[rule[:2]],
            holdout_groups[rule[:2]],
            rule.min_value,
            rule.max_value,
        )
        assert (rule.train_count, rule.later_count) == (
            len(train_values),
            len(holdout_values),
        )
        assert max(
            sum(v < lower for v in train_values), sum(v > upper for v in train_values)
        ) <= 0.02 * len(train_values)
        assert min(
            sum(v <= lower for v in train_values), sum(v >= upper for v in train_values)
        ) >= 0.005 * len(train_values)
        assert rule.unexpected_count == sum(
            not lower <= value <= upper for value in holdout_values
        )
        assert rule.success == (20 * rule.unexpected_count <= len(holdout_values))


def test_validates_new_batch_against_stored_bounds(spark, make_data, output_dir):
    learn_expectation_bounds(
        spark, make_data(timesheets=[make_timesheet(n) for n in range(100)]), output_dir
    )
    batch_df = read_timesheets(
        spark,
        make_data(timesheets=[make_timesheet(1), make_timesheet(2, hourly_rate=11.0)]),
    )
    results = validate_against_bounds(
        batch_df, TableStore(spark, output_dir).read("learned_rules")
    ).collect()
    success_by_measure = {row.measure: row.success for row in results}
    assert success_by_measure == {
        "hours_worked": True,
        "hourly_rate": False,
        "calculated_pay": True,
    }
