"""Jobs that return the failing records of each built-in check and compute the two rule flags."""

from pyspark.sql import DataFrame, SparkSession

from tallyproof.operators.frames import replace_nan_with_null
from tallyproof.timesheets import rules
from tallyproof.timesheets.tables import (
    FIELDS,
    IDENTIFIER_COLUMNS,
    read_campuses,
    read_timesheets,
)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record ids that were submitted or loaded more than once, most frequent first."""
    return rules.DUPLICATES_CHECK.offenders(read_timesheets(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets that cannot be paid because their rate or campus is missing."""
    return rules.REQUIRED_FIELDS_CHECK.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose hours are zero, negative or above the weekly cap."""
    return rules.HOURS_RANGE_CHECK.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def check_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose hourly rate is below the minimum wage."""
    return rules.RATE_FLOOR.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose pay differs from hours times rate by more than two cents, largest difference first."""
    return rules.PAY_RECONCILIATION_CHECK.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def check_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose approval date sorts before their submission date."""
    return rules.APPROVAL_SEQUENCE_CHECK.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose campus is not in the campus table."""
    check = rules.campus_check(read_campuses(spark, data_dir))
    return check.offenders(read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets whose pay status is not a valid approval workflow state."""
    return rules.PAY_STATUS_CHECK.offenders(
        read_timesheets(spark, data_dir), IDENTIFIER_COLUMNS
    )


def flag_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all timesheets with ``pay_reconciles``, which is true if pay is known to equal hours times rate."""
    return _select_with_rule_flag(read_timesheets(spark, data_dir), "pay_reconciles")


def flag_sequence_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all timesheets with ``approval_sequence_valid``, which is true if both dates are valid and in order."""
    return _select_with_rule_flag(
        read_timesheets(spark, data_dir), "approval_sequence_valid"
    )


def _select_with_rule_flag(timesheets: DataFrame, flag_column: str) -> DataFrame:
    return rules.with_rule_flags(replace_nan_with_null(timesheets)).select(
        "row_id", *FIELDS, flag_column
    )
