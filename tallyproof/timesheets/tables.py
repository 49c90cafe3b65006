"""Schemas and readers for the timesheet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyproof.operators.lookup import Lookup
from tallyproof.sources.store import open_table

# Timesheet fields, in the column order used by files and tables.
FIELDS = (
    "record_id",
    "employee_id",
    "employee_name",
    "campus",
    "department",
    "pay_period_end",
    "hours_worked",
    "hourly_rate",
    "calculated_pay",
    "pay_status",
    "submitted_date",
    "approved_date",
    "supervisor_id",
)
STORED_COLUMNS = ("row_id", *FIELDS, "batch_id", "sent_at")
MEASURES = ("hours_worked", "hourly_rate", "calculated_pay")
ID_FIELDS = ("record_id", "employee_id", "supervisor_id")
DATE_FIELDS = ("pay_period_end", "submitted_date", "approved_date")
# String fields whose empty values are converted to null on load.
EMPTY_AS_NULL = ("campus",)
# Columns that identify a failing row in a violation listing.
IDENTIFIER_COLUMNS = ("row_id", "record_id", "employee_id")
# Business key: timesheets that match on these fields describe the same work.
WORK_KEY = ("employee_id", "campus", "department", "pay_period_end", "hours_worked")
# Identifies an employee's job. The hourly rate should be stable within a job.
JOB_KEY = ("employee_id", "campus", "department")

TIMESHEET_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in MEASURES else StringType())
        for name in FIELDS
    ]
)

_TYPED_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in TIMESHEET_SCHEMA
)
_TEXT_FIELDS = ", ".join(f"{name} string" for name in FIELDS)

SCHEMAS = {
    "timesheets": f"row_id bigint, {_TYPED_FIELDS}, batch_id bigint, sent_at timestamp_ntz",
    "timesheet_raw": f"row_id bigint, {_TEXT_FIELDS}, batch_id bigint",
    "timesheet_corrections": f"correction_id bigint, corrected_at timestamp_ntz, change_type string, {_TYPED_FIELDS}",
    "upload_files": "file_id bigint, file_name string, sent_at timestamp_ntz, declared_rows bigint, csv_text string",
    "valid_campuses": "campus string",
    "employees": (
        "employee_id string, employee_name string, campus string, department string, supervisor_id string, "
        "start_date date, end_date date"
    ),
    "supervisors": "supervisor_id string, supervisor_name string, campus string, reports_to string",
    "wage_floors": "floor_id bigint, campus string, effective_date date, min_rate double",
    "expectation_rules": (
        "rule_id bigint, suite_name string, kind string, column_name string, min_value double, "
        "max_value double, strict_min boolean, value_set array<string>, mostly double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``."""
    return open_table(spark, data_dir, table_name, SCHEMAS[table_name])


def read_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored timesheets. ``row_id`` is unique and defines their order; any field may hold dirty data."""
    return read_table(spark, data_dir, "timesheets")


def read_campuses(spark: SparkSession, data_dir: str) -> Lookup:
    """Read the allowed campuses as a lookup."""
    return Lookup(read_table(spark, data_dir, "valid_campuses"), "campus")
