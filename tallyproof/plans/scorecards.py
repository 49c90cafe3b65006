"""Scorecards for defect rates, trends and cost. A timesheet is *flagged* if it fails any row check."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, unix_date, when

from tallyproof.functions.dates import month_label, week_start
from tallyproof.functions.numbers import is_finite
from tallyproof.functions.text import is_non_empty
from tallyproof.operators.findings import count_flagged, list_findings
from tallyproof.operators.frames import top_n_per_group
from tallyproof.operators.ordered import merge_consecutive_weeks
from tallyproof.timesheets.rules import (
    PAY_RECONCILIATION_CHECK,
    PAY_TOLERANCE,
    SUBMISSION_WINDOW_DAYS,
    pay_day,
    row_checks,
    submission_lag,
)
from tallyproof.timesheets.tables import read_campuses, read_timesheets

TREND_WEEKS = 4
STREAK_WEEKS = 3
SUPERVISORS_PER_CAMPUS = 5
# Minimum number of timesheets for a supervisor's defect rate to be meaningful.
SUPERVISOR_MIN_ROWS = 20


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of clean timesheets per campus and department, with campus subtotals and a grand total."""
    checks = row_checks(read_campuses(spark, data_dir))
    grain = "CASE grouping_id() WHEN 0 THEN 'department' WHEN 1 THEN 'campus' ELSE 'total' END AS grain"
    return (
        count_flagged(
            read_timesheets(spark, data_dir), checks, ["campus", "department"]
        )
        .rollup("campus", "department")
        .agg(
            expr(grain),
            expr("sum(row_count) AS row_count"),
            expr("sum(flagged_rows) AS flagged_rows"),
        )
        .filter("row_count > 0")
        .selectExpr(
            "grain",
            "campus",
            "department",
            "row_count",
            "flagged_rows",
            "(row_count - flagged_rows) / row_count * 100 AS clean_percent",
        )
    )


def weekly_defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campus's defect rate per pay week and over the preceding four calendar weeks."""
    campuses = read_campuses(spark, data_dir)
    timesheets = campuses.keep_listed(read_timesheets(spark, data_dir), "campus")
    # Pre-aggregate by the date string to reduce date parsing.
    weekly_counts = (
        count_flagged(timesheets, row_checks(campuses), ["campus", "pay_period_end"])
        .groupBy("campus", week_start(pay_day()).alias("week_start"))
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(flagged_rows) AS flagged_rows"),
        )
        .filter("week_start IS NOT NULL")
    )
    trailing_window = (
        Window.partitionBy("campus")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * TREND_WEEKS, -1)
    )
    return weekly_counts.withColumns(
        {
            "flagged_share": expr("flagged_rows / row_count"),
            "prior_share": F.sum("flagged_rows").over(trailing_window)
            / F.sum("row_count").over(trailing_window),
        }
    )


def worst_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five supervisors with the highest defect rate per campus, among those with at least 20 rows."""
    campuses = read_campuses(spark, data_dir)
    timesheets = campuses.keep_listed(read_timesheets(spark, data_dir), "campus")
    with_supervisor = timesheets.filter(is_non_empty(col("supervisor_id")))
    supervisors = (
        count_flagged(
            with_supervisor, row_checks(campuses), ["campus", "supervisor_id"]
        )
        .filter(f"row_count >= {SUPERVISOR_MIN_ROWS} AND flagged_rows > 0")
        .withColumn("flagged_share", expr("flagged_rows / row_count"))
    )
    order_by = [desc("flagged_share"), desc("row_count"), "supervisor_id"]
    return top_n_per_group(
        supervisors, ["campus"], order_by, SUPERVISORS_PER_CAMPUS, "rank_no"
    ).select(
        "campus",
        "rank_no",
        "supervisor_id",
        "row_count",
        "flagged_rows",
        "flagged_share",
    )


def recurring_defect_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive pay weeks in which an employee fails the same check."""
    timesheets = read_timesheets(spark, data_dir).filter(
        is_non_empty(col("employee_id"))
    )
    weekly_counts = (
        list_findings(timesheets, row_checks(read_campuses(spark, data_dir)))
        .groupBy("employee_id", "check_name", week_start(pay_day()).alias("week"))
        .agg(expr("count(*) AS failing_rows"))
        .filter("week IS NOT NULL")
    )
    streaks = merge_consecutive_weeks(
        weekly_counts, ["employee_id", "check_name"], "week", ["failing_rows"]
    )
    return streaks.filter(col("week_count") >= STREAK_WEEKS)


def pay_variance_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum underpayments and overpayments per campus and month, and count rows whose pay cannot be checked."""
    pay_variance = col("gap")
    is_underpaid = pay_variance < -PAY_TOLERANCE
    is_overpaid = pay_variance > PAY_TOLERANCE
    metrics = {
        "row_count": count("*"),
        "unchecked_rows": count_if(pay_variance.isNull()),
        "underpaid_rows": count_if(is_underpaid),
        "overpaid_rows": count_if(is_overpaid),
        "underpaid_amount": F.sum(when(is_underpaid, -pay_variance).otherwise(0.0)),
        "overpaid_amount": F.sum(when(is_overpaid, pay_variance).otherwise(0.0)),
    }
    # Pre-aggregate by the date string to reduce date parsing.
    return (
        read_timesheets(spark, data_dir)
        .withColumn(
            "gap",
            when(
                is_finite(PAY_RECONCILIATION_CHECK.gap()),
                PAY_RECONCILIATION_CHECK.gap(),
            ),
        )
        .groupBy("campus", "pay_period_end")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("campus", month_label(pay_day()).alias("pay_month"))
        .agg(*(expr(f"sum({name}) AS {name}") for name in metrics))
    )


def submission_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timesheets submitted early, on time (within three days) or late, per campus and pay month.

    All timesheets are included. Campuses are grouped as stored, and the month is null without a valid pay period.
    A timesheet missing either date is *undated*, and is excluded only from ``on_time_share``.
    """
    conditions = {
        "early_rows": "lag < 0",
        "punctual_rows": f"lag BETWEEN 0 AND {SUBMISSION_WINDOW_DAYS}",
        "late_rows": f"lag > {SUBMISSION_WINDOW_DAYS}",
        "undated_rows": "lag IS NULL",
    }
    counts = (
        expr(f"sum(if({condition}, sheets, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        read_timesheets(spark, data_dir)
        .groupBy("campus", "pay_period_end", "submitted_date")
        .agg(expr("count(*) AS sheets"))
        .withColumn("lag", submission_lag())
        .groupBy("campus", month_label(pay_day()).alias("pay_month"))
        .agg(expr("sum(sheets) AS row_count"), *counts)
        .withColumn(
            "on_time_share", expr("try_divide(punctual_rows, row_count - undated_rows)")
        )
    )
