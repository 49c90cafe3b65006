"""Basic table operations: read, refresh, count and export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyproof.operators.frames import union_all, replace_nan_with_null
from tallyproof.operators.lookup import Lookup
from tallyproof.sources.csv_export import read_export, write_export
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import (
    FIELDS,
    SCHEMAS,
    TIMESHEET_SCHEMA,
    read_table,
    read_timesheets,
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full timesheet table, treating NaN as null as the validation rules do."""
    return replace_nan_with_null(read_timesheets(spark, data_dir))


def replace_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the output ``timesheets`` table with all source rows, including duplicates, and read it back."""
    return TableStore(spark, output_dir).replace(
        "timesheets", scan_table(spark, data_dir)
    )


def lookup_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the roster's distinct employee ids to ``valid_employees``, a lookup table for foreign-key checks."""
    employees = Lookup(read_table(spark, data_dir, "employees"), "employee_id")
    return TableStore(spark, output_dir).replace("valid_employees", employees.table())


def define_campuses(spark: SparkSession, data_dir: str, campuses: str) -> DataFrame:
    """Overwrite ``valid_campuses`` in the data directory from a comma-separated list of names."""
    campus_lookup = Lookup.of_texts(
        spark, "campus", filter(None, map(str.strip, campuses.split(",")))
    )
    return TableStore(spark, data_dir).replace("valid_campuses", campus_lookup.table())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table, to confirm that a delivery is complete."""
    return row_counts({name: read_table(spark, data_dir, name) for name in SCHEMAS})


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the timesheet fields to ``timesheets_csv`` as CSV files with headers, and read them back.

    Each export overwrites the previous one. Nulls, NaNs and empty strings are written as empty fields. All other
    values round-trip unchanged.
    """
    store = TableStore(spark, output_dir)
    with store.swap_folder("timesheets_csv") as export_dir:
        write_export(scan_table(spark, data_dir).select(*FIELDS), export_dir)
    return read_export(spark, f"{store.root}/timesheets_csv", TIMESHEET_SCHEMA)
