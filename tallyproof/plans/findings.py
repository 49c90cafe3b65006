"""Jobs that combine all checks into totals, rankings, the findings report and the findings table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tallyproof.functions.dates import parse_iso_date
from tallyproof.functions.logic import any_of, holds
from tallyproof.functions.text import is_non_empty
from tallyproof.operators import findings
from tallyproof.operators.checks import Check, RowRule, TableRule
from tallyproof.operators.frames import materialize_summary
from tallyproof.operators.validation import evaluate_suite
from tallyproof.reports.markdown import render_findings, render_ranking
from tallyproof.sources.store import TableStore
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import (
    DATE_FIELDS,
    IDENTIFIER_COLUMNS,
    read_campuses,
    read_timesheets,
)

# Tie-break order for checks with equal failure counts.
RANKING_TIE_ORDER = (
    "pay_reconciliation_mismatch",
    "missing_required_field",
    "hours_worked_out_of_range",
    "hourly_rate_below_minimum_wage",
    "approved_before_submitted",
    "invalid_campus_code",
    "duplicate_record_id",
    "invalid_pay_status",
)


def summarize_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each of the eight checks, for a dashboard. Duplicates count once per id."""
    return _summarize_checks(spark, data_dir).select("check_name", "failing_rows")


def rank_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the eight checks by ascending failure count to help prioritize data cleaning."""
    return publish_ranking(
        _summarize_checks(spark, data_dir), TableStore(spark, output_dir)
    )


def publish_ranking(summary: DataFrame, store: TableStore) -> DataFrame:
    """Rank a summary and write it to ``check_ranking.csv``, for charts, and to ``check_ranking.md``, with bars."""
    ranked = findings.rank_summary(summary, RANKING_TIE_ORDER)
    ranking = materialize_summary(
        ranked.select("check_name", "rank_no", "failing_rows", "total_rows")
    )
    rows = ranking.collect()
    csv_lines = (",".join(map(str, row)) + "\n" for row in [ranking.columns, *rows])
    store.write_document("check_ranking.csv", "".join(csv_lines))
    store.write_document("check_ranking.md", render_ranking(rows))
    return ranking


def preview_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's failure count and first five failures, with the checked fields as a JSON ``record``."""
    checks = rules.all_checks(read_campuses(spark, data_dir))
    preview = findings.preview_failures(
        read_timesheets(spark, data_dir), checks, "row_id", IDENTIFIER_COLUMNS
    )
    return preview.selectExpr(
        "check_name", "failing_rows", "preview_no", "to_json(record) AS record"
    )


def findings_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``findings_report.md``: a section per check with its first five offenders, then all totals.

    Returns the ids of the offenders shown. A clean check has one row, with ``preview_no`` 0.
    """
    timesheets = read_timesheets(spark, data_dir)
    checks = rules.all_checks(read_campuses(spark, data_dir))
    preview = materialize_summary(
        findings.preview_failures(timesheets, checks, "row_id", IDENTIFIER_COLUMNS)
    )
    fields = {
        check.name: findings.get_preview_fields(timesheets, check, IDENTIFIER_COLUMNS)
        for check in checks
    }
    report = render_findings(checks, fields, preview.collect())
    TableStore(spark, output_dir).write_document("findings_report.md", report)
    return preview.selectExpr(
        "check_no",
        "check_name",
        "failing_rows",
        "preview_no",
        "record['record_id'] AS record_id",
        "row_id",
    )


def collect_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per timesheet and failed check for analysts to review.

    The ``findings`` table is partitioned by ``check_name``. Every row with a duplicate record id is a finding.
    """
    checks = rules.all_checks(read_campuses(spark, data_dir))
    columns = ["row_id", "check_name", "record_id", "employee_id", "batch_id"]
    failures = findings.list_findings(read_timesheets(spark, data_dir), checks).select(
        columns
    )
    return (
        TableStore(spark, output_dir)
        .replace("findings", failures, partition_by=["check_name"])
        .select(columns)
    )


def custom_rule_findings(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Return the rows that fail user-defined row and table rules, defaulting to :func:`example_custom_checks`."""
    failures = findings.list_findings(
        read_timesheets(spark, data_dir),
        example_custom_checks() if checks is None else checks,
    )
    return failures.selectExpr("row_id", "check_name AS rule_name", "record_id")


def example_custom_checks() -> list[Check]:
    """Return three example rules that show how to extend the built-in checks."""

    def find_ids_with_conflicting_statuses(timesheets: DataFrame) -> DataFrame:
        grouped = timesheets.filter(is_non_empty(col("record_id"))).groupBy("record_id")
        return grouped.agg(
            expr("min(pay_status) <> max(pay_status) AS differs")
        ).filter("differs")

    dates = [col(name) for name in DATE_FIELDS]
    return [
        RowRule(
            "malformed_date",
            any_of(date.isNotNull() & parse_iso_date(date).isNull() for date in dates),
        ),
        RowRule(
            "submitted_out_of_window",
            ~rules.submission_lag().between(0, rules.SUBMISSION_WINDOW_DAYS),
        ),
        TableRule(
            "self_contradicting_record",
            ["record_id"],
            find_ids_with_conflicting_statuses,
        ),
    ]


def check_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timesheets that fail each pair of row-level checks. A lift above 1 suggests a common root cause."""
    return findings.compute_failure_overlap(
        read_timesheets(spark, data_dir),
        rules.row_checks(read_campuses(spark, data_dir)),
    )


def findings_versus_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets flagged by a check or its expectation but not both, to explain why their totals differ."""
    timesheets = read_timesheets(spark, data_dir)
    topics = {
        "required": (rules.REQUIRED_FIELDS_CHECK, [3, 5]),
        "reconciliation": (rules.PAY_RECONCILIATION_CHECK, [9]),
        "sequence": (rules.APPROVAL_SEQUENCE_CHECK, [10]),
    }
    df, expectation_conditions = evaluate_suite(
        rules.with_rule_flags(timesheets), rules.NOT_NULL_RULES | rules.FLAG_RULES
    )
    df, check_conditions = findings.evaluate_checks(
        df, [check for check, _ in topics.values()]
    )
    comparisons = (
        struct(
            lit(topic).alias("topic"),
            holds(check_conditions[check.name]).alias("by_check"),
            holds(
                any_of(expectation_conditions[rule_no] for rule_no in rule_numbers)
            ).alias("by_expectation"),
        )
        for topic, (check, rule_numbers) in topics.items()
    )
    mismatches = (
        df.select("row_id", "record_id", inline(array(*comparisons)))
        .filter("by_check <> by_expectation")
        .selectExpr(
            "row_id",
            "topic",
            "record_id",
            "if(by_check, 'check', 'expectation') AS flagged_by",
        )
    )
    # The check and the expectation agree on all non-null duplicate ids, so only rows with a null id need grouping.
    null_id_duplicates = findings.list_findings(
        timesheets.filter("record_id IS NULL"), [rules.DUPLICATES_CHECK]
    )
    return mismatches.unionByName(
        null_id_duplicates.selectExpr(
            "row_id", "'duplicate' AS topic", "record_id", "'check' AS flagged_by"
        )
    )


def _summarize_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.summarize(
        read_timesheets(spark, data_dir),
        rules.all_checks(read_campuses(spark, data_dir)),
    )
