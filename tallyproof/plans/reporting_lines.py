"""Reports on the supervisor hierarchy, which may have arbitrary depth, multiple roots, cycles and missing parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyproof.operators.findings import count_flagged
from tallyproof.operators.graph import resolve_hierarchy, roll_up
from tallyproof.timesheets.rules import row_checks
from tallyproof.timesheets.tables import read_campuses, read_table, read_timesheets


def check_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each supervisor's reporting chain as ``rooted``, ``dangling`` or ``cyclic``, and find its top node.

    A chain is dangling if its last supervisor reports to an id that is missing from the supervisors table.
    """
    edges = read_table(spark, data_dir, "supervisors").selectExpr(
        "supervisor_id AS node", "reports_to AS parent"
    )
    return resolve_hierarchy(edges).selectExpr(
        "node AS supervisor_id", "status", "top AS top_id", "int(depth) AS depth"
    )


def defects_by_reporting_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up supervisor, timesheet and flagged timesheet counts over each supervisor's subtree."""
    checks = row_checks(read_campuses(spark, data_dir))
    counts_by_supervisor = count_flagged(
        read_timesheets(spark, data_dir), checks, ["supervisor_id"]
    )
    nodes = (
        read_table(spark, data_dir, "supervisors")
        .join(counts_by_supervisor, "supervisor_id", "left")
        .fillna(0, ["row_count", "flagged_rows"])
        .withColumn("line_size", lit(1).cast("bigint"))
        .withColumnsRenamed({"supervisor_id": "node", "reports_to": "parent"})
    )
    return roll_up(nodes, ["line_size", "row_count", "flagged_rows"]).withColumnRenamed(
        "node", "supervisor_id"
    )
