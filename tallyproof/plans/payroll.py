"""Checks that compare timesheets against the roster, local minimum wages or an employee's other timesheets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    expr,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from tallyproof.functions.dates import week_start
from tallyproof.functions.numbers import is_finite
from tallyproof.functions.text import is_non_empty
from tallyproof.operators.checks import ForeignKey, RowRule
from tallyproof.operators.duplicates import has_key
from tallyproof.operators.findings import list_findings
from tallyproof.operators.frames import (
    top_n_per_group,
    union_all,
    replace_nan_with_null,
)
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.ordered import carry_forward
from tallyproof.operators.periods import (
    merge_periods,
    spans_cover,
    build_validity_periods,
)
from tallyproof.operators.skew import size_aware_join
from tallyproof.timesheets.rules import MAX_HOURS, MINIMUM_WAGE, pay_day, submission_lag
from tallyproof.timesheets.tables import JOB_KEY, read_table, read_timesheets

# Allowed range for the ratio between consecutive hourly rates in the same job.
LOWEST_RATE_FACTOR = 0.75
HIGHEST_RATE_FACTOR = 1.25
# Hourly staff often skip a week or two, so only longer gaps are reported.
MIN_MISSING_WEEKS = 3
# A pay period may be mistyped if it ends after its submission date, or more than this many days before it.
MAX_CREDIBLE_LAG_DAYS = 90


def check_roster_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timesheets with an unknown employee or supervisor, or dated outside all of the employee's appointments."""
    timesheets = read_timesheets(spark, data_dir).withColumn("pay_day", pay_day())
    day = col("pay_day")
    supervisors = Lookup(read_table(spark, data_dir, "supervisors"), "supervisor_id")
    appointment_checks = [
        RowRule("unknown_employee", "employee_id IS NOT NULL AND spans IS NULL"),
        RowRule("outside_appointment", ~spans_cover(col("spans"), day, day)),
    ]
    issues = [
        list_findings(
            size_aware_join(
                timesheets, _read_employment_spans(spark, data_dir), ["employee_id"]
            ),
            appointment_checks,
        ),
        list_findings(
            timesheets, [ForeignKey("unknown_supervisor", "supervisor_id", supervisors)]
        ),
    ]
    columns = [
        "row_id",
        "check_name AS issue_type",
        "record_id",
        "employee_id",
        "supervisor_id",
    ]
    return union_all(issues).selectExpr(*columns)


def missing_timesheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more weeks between timesheets during continuous employment.

    These gaps suggest lost uploads, which checks on existing rows cannot detect. Any timesheet with a valid pay
    period counts toward its week. A gap is ``doubtful`` if all timesheets in one of its adjacent weeks have an
    implausible submission lag, since a mistyped pay period could also explain it.
    """
    is_credible = coalesce(
        submission_lag().between(0, MAX_CREDIBLE_LAG_DAYS), lit(True)
    )
    # Aggregate to one row per week to bound each employee's window partition, regardless of timesheet count.
    weeks = (
        read_timesheets(spark, data_dir)
        .groupBy("employee_id", week_start(pay_day()).alias("week"))
        .agg(bool_or(is_credible).alias("credible"))
        .filter("week IS NOT NULL")
    )
    previous = lag(struct("week", "credible")).over(
        Window.partitionBy("employee_id").orderBy("week")
    )
    gaps = (
        weeks.withColumn("previous", previous)
        .withColumns(
            {
                "first_week": date_add("previous.week", 7),
                "last_week": date_sub("week", 7),
            }
        )
        .withColumn("week_count", expr("datediff(week, first_week) div 7"))
        .filter(col("week_count") >= MIN_MISSING_WEEKS)
    )
    return (
        gaps.join(_read_employment_spans(spark, data_dir), "employee_id")
        .filter(spans_cover(col("spans"), col("first_week"), date_sub("week", 1)))
        .withColumn("doubtful", expr("NOT (credible AND previous.credible)"))
        .select("employee_id", "first_week", "last_week", "week_count", "doubtful")
    )


def check_local_minimum_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timesheets paid below the minimum wage for their campus and date, and compute the back pay owed.

    The general minimum wage applies when it is higher or when no local minimum is found.
    """
    wage_floors = replace_nan_with_null(
        read_table(spark, data_dir, "wage_floors")
    ).dropna()
    wage_periods = build_validity_periods(
        wage_floors, ["campus"], "effective_date", "floor_id", "min_rate"
    )
    timesheets = replace_nan_with_null(read_timesheets(spark, data_dir)).withColumn(
        "pay_day", pay_day()
    )
    is_effective = expr(
        "pay_day >= valid_from AND (valid_until IS NULL OR pay_day < valid_until)"
    )
    return (
        size_aware_join(timesheets, wage_periods, ["campus"], provided=is_effective)
        .withColumn("applicable_rate", greatest("min_rate", lit(MINIMUM_WAGE)))
        .filter("hourly_rate < applicable_rate")
        .selectExpr(
            "row_id",
            "record_id",
            "campus",
            "hourly_rate",
            "applicable_rate",
            "if(hours_worked > 0, (applicable_rate - hourly_rate) * hours_worked, NULL) AS back_pay",
        )
    )


def check_period_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose individually valid timesheets add up to more than the weekly hours limit.

    Rows are deduplicated by record id, keeping the last one loaded, so duplicate loads do not inflate the total.
    """
    dedup_key = ["record_id", when(~is_non_empty(col("record_id")), col("row_id"))]
    latest = top_n_per_group(
        read_timesheets(spark, data_dir), dedup_key, [desc("row_id")], 1, "version_no"
    )
    hours = col("hours_worked")
    period_key = ["employee_id", "pay_period_end"]
    return (
        latest.filter((hours > 0) & (hours <= MAX_HOURS) & has_key(latest, period_key))
        .groupBy(*period_key)
        .agg(
            expr("round(sum(hours_worked), 6) AS total_hours"),
            expr("count(*) AS record_count"),
            expr("count(DISTINCT campus) AS campus_count"),
        )
        .filter(col("total_hours") > MAX_HOURS)
    )


def check_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that differ by over 25% from the previous rate in the same job, to catch typos above minimum wage."""
    timesheets = read_timesheets(spark, data_dir)
    rate = col("hourly_rate")
    # Valid dates sort correctly as strings.
    valid_rows = timesheets.filter(
        (rate > 0)
        & is_finite(rate)
        & has_key(timesheets, JOB_KEY)
        & pay_day().isNotNull()
    )
    history = valid_rows.select("row_id", *JOB_KEY, "pay_period_end", "hourly_rate")
    with_previous = carry_forward(
        history,
        JOB_KEY,
        ["pay_period_end", "row_id"],
        struct("row_id", rate),
        "previous",
    )
    previous_rate = col("previous.hourly_rate")
    is_rate_jump = (rate > HIGHEST_RATE_FACTOR * previous_rate) | (
        rate < LOWEST_RATE_FACTOR * previous_rate
    )
    return with_previous.filter(is_rate_jump).selectExpr(
        "row_id",
        "employee_id",
        "pay_period_end",
        "hourly_rate",
        "previous.row_id AS previous_row_id",
        "previous.hourly_rate AS previous_rate",
    )


def _read_employment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_periods(
        read_table(spark, data_dir, "employees"),
        ["employee_id"],
        "start_date",
        "end_date",
    )
