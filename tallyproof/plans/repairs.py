"""Diagnose findings, suggest fixes and apply unambiguous repairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, try_divide

from tallyproof.functions.dates import (
    parse_date_lenient,
    repair_date_string,
    parse_iso_date,
)
from tallyproof.functions.logic import (
    all_of,
    any_of,
    first_matching_label,
    concat_matching_labels,
)
from tallyproof.functions.numbers import is_finite
from tallyproof.operators.checks import Check
from tallyproof.operators.findings import count_failures, summarize
from tallyproof.operators.lookup import Lookup
from tallyproof.operators.spelling import (
    suggest_fuzzy_matches,
    apply_spelling_corrections,
    suggest_normalized_matches,
)
from tallyproof.sources.scratch import staged
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.rules import (
    PAY_RECONCILIATION_CHECK,
    PAY_STATUSES,
    PAY_TOLERANCE,
    all_checks,
    campus_check,
    row_checks,
)
from tallyproof.timesheets.tables import (
    DATE_FIELDS,
    MEASURES,
    read_campuses,
    read_table,
    read_timesheets,
)

# The factors by which a misplaced decimal point typically changes an amount.
DECIMAL_SHIFT_FACTORS = (10, 100)
# The fields that a repair may change, in schema order.
REPAIRED_FIELDS = (
    "employee_id",
    "campus",
    "pay_period_end",
    "pay_status",
    "submitted_date",
    "approved_date",
)


def suggest_campus_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid campus within edit distance 2 for each unknown one. Unmatched values are probably not typos."""
    matches = _fuzzy_match_campuses(
        read_timesheets(spark, data_dir), read_campuses(spark, data_dir)
    )
    return matches.drop("tied").withColumnRenamed("suggestion", "suggested_campus")


def suggest_date_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per malformed date string, and suggest a date where only the format is wrong.

    A string such as ``03/07/2026`` has two interpretations. It is parsed month first and marked ``ambiguous``.
    """
    date_text = col("date_text")
    return (
        read_timesheets(spark, data_dir)
        .unpivot([], list(DATE_FIELDS), "column_name", "date_text")
        .filter((date_text != "") & parse_iso_date(date_text).isNull())
        .groupBy("column_name", "date_text")
        .agg(expr("count(*) AS row_count"))
        .withColumn("month_first", parse_date_lenient(date_text, month_first=True))
        .withColumn("day_first", parse_date_lenient(date_text, month_first=False))
        .withColumn("suggested_date", coalesce("month_first", "day_first"))
        .withColumn("ambiguous", expr("(month_first <> day_first) IS TRUE"))
        .drop("month_first", "day_first")
    )


def diagnose_pay_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pay mismatch with its most likely cause and the ratio of actual to expected pay."""
    timesheets, is_mismatch = PAY_RECONCILIATION_CHECK.evaluate(
        read_timesheets(spark, data_dir)
    )
    actual = col("calculated_pay")
    expected = PAY_RECONCILIATION_CHECK.expected()
    decimal_shift_conditions = (
        (F.abs(actual - expected * factor) <= PAY_TOLERANCE * factor)
        | (F.abs(actual * factor - expected) <= PAY_TOLERANCE * factor)
        for factor in DECIMAL_SHIFT_FACTORS
    )
    causes = {
        "zero_pay": actual == 0,
        "nothing_due": expected == 0,
        "wrong_sign": F.abs(actual + expected) <= PAY_TOLERANCE,
        "misplaced_decimal": any_of(decimal_shift_conditions),
        "underpaid": actual < expected,
    }
    return timesheets.filter(
        is_mismatch & all_of(is_finite(col(measure)) for measure in MEASURES)
    ).select(
        "row_id",
        "record_id",
        first_matching_label(causes, otherwise="overpaid").alias("cause"),
        try_divide(actual, expected).alias("pay_ratio"),
    )


def repair_timesheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all unambiguous fixes, and return the changed rows with their failure counts before and after.

    Campuses are replaced with the unique closest valid campus within edit distance 2, and dates are normalized to
    ``yyyy-MM-dd``. Statuses and employee ids are replaced with the unique allowed value that differs only in case or
    surrounding spaces. Ties, nulls and empty strings are left unchanged. The repair is idempotent.

    Writes all rows to ``timesheets``, the campus lookup to ``valid_campuses``, each changed value to ``change_log``,
    and per-check totals before and after to ``repair_summary``. These output tables are replaced atomically.
    """
    if output_dir and output_dir.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError(
            "The repaired table would hide its source; name another output folder"
        )
    timesheets = read_timesheets(spark, data_dir)
    campuses = read_campuses(spark, data_dir)
    repaired = _apply_repairs(
        timesheets,
        campuses,
        Lookup(read_table(spark, data_dir, "employees"), "employee_id"),
    )
    change_flags = {
        name: col(name) != col(f"before.{name}") for name in REPAIRED_FIELDS
    }
    changed = repaired.withColumn(
        "repaired_fields", concat_matching_labels(change_flags)
    ).filter("repaired_fields <> ''")
    staged_changes = staged(
        changed.select(
            "row_id", *REPAIRED_FIELDS, "repaired_fields", *MEASURES, "before"
        )
    )
    with TableStore(spark, output_dir).publish() as draft:
        stored = draft.replace("timesheets", repaired.select(timesheets.columns))
        draft.replace("valid_campuses", campuses.table())
        draft.replace("change_log", _build_change_log(staged_changes))
        draft.replace(
            "repair_summary",
            _compare_failure_counts(timesheets, stored, all_checks(campuses)),
        )

    checks = row_checks(campuses)
    evaluated = count_failures(staged_changes, checks, "failed_after").withColumn(
        "after", struct(*REPAIRED_FIELDS)
    )
    reverted = evaluated.withColumns(
        {name: col(f"before.{name}") for name in REPAIRED_FIELDS}
    )
    comparison = count_failures(reverted, checks, "failed_before")
    return comparison.select(
        "row_id", "after.*", "repaired_fields", "failed_before", "failed_after"
    )


def _fuzzy_match_campuses(timesheets: DataFrame, campuses: Lookup) -> DataFrame:
    counts = (
        campus_check(campuses)
        .offenders(timesheets)
        .groupBy("campus")
        .agg(expr("count(*) AS row_count"))
    )
    return suggest_fuzzy_matches(counts, "campus", campuses)


def _apply_repairs(
    timesheets: DataFrame, campuses: Lookup, employees: Lookup
) -> DataFrame:
    """Return all rows with fixes applied and original values in ``before``. Each distinct value is matched once."""
    df = timesheets.withColumn("before", struct(*REPAIRED_FIELDS))
    for lookup in (
        employees,
        Lookup.of_texts(timesheets.sparkSession, "pay_status", PAY_STATUSES),
    ):
        field = lookup.column
        df = apply_spelling_corrections(
            df,
            field,
            suggest_normalized_matches(
                timesheets.select(field).distinct(), field, lookup
            ),
        )
    df = apply_spelling_corrections(
        df, "campus", _fuzzy_match_campuses(timesheets, campuses).filter("NOT tied")
    )
    return df.withColumns({name: repair_date_string(col(name)) for name in DATE_FIELDS})


def _build_change_log(changed: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in REPAIRED_FIELDS
    )
    unpivoted = changed.selectExpr(
        "row_id",
        f"stack({len(REPAIRED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
    )
    return unpivoted.filter("old_value <> new_value")


def _compare_failure_counts(
    before: DataFrame, after: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    counts_before = summarize(before, checks).withColumnRenamed(
        "failing_rows", "failing_before"
    )
    counts_after = summarize(after, checks).selectExpr(
        "check_no", "failing_rows AS failing_after"
    )
    joined = counts_before.join(counts_after, "check_no")
    return joined.select(
        "check_no", "check_name", "failing_before", "failing_after", "total_rows"
    )
