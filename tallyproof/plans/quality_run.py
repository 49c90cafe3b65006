"""Scheduled data quality pipeline, from CSV ingestion to reporting."""

from pyspark.sql import DataFrame, SparkSession

from tallyproof.operators.frames import union_all
from tallyproof.plans.findings import findings_report, publish_ranking
from tallyproof.plans.uploads import load_folder
from tallyproof.plans.verdicts import validate_suite
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import read_table
from tallyproof.timesheets.uploads import land_uploads, select_upload_metadata


def full_quality_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the uploads to a landing directory and process them with :func:`run_folder`."""
    store = TableStore(spark, output_dir)
    uploads = read_table(spark, data_dir, "upload_files")
    return run_folder(
        spark,
        land_uploads(uploads),
        data_dir,
        store.root,
        select_upload_metadata(uploads),
    )


def run_folder(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    upload_metadata: DataFrame | None = None,
) -> DataFrame:
    """Load a directory of CSV files, run the checks and validation suite on the stored tables, and rank the checks.

    Returns one row per stored table, check and rule, plus one for the overall suite result. Data quality failures
    are reported in these rows; only execution errors raise. Each stage overwrites its outputs, so an interrupted
    run is safe to restart.
    """
    table_counts = load_folder(
        spark, landing_dir, data_dir, output_dir, upload_metadata
    )
    check_totals = findings_report(spark, output_dir, output_dir).filter(
        "preview_no <= 1"
    )
    rule_results = validate_suite(spark, output_dir, output_dir)
    total_rows = dict(table_counts.collect())["timesheets"]
    publish_ranking(
        check_totals.selectExpr("*", f"{total_rows}L AS total_rows"),
        TableStore(spark, output_dir),
    )
    return union_all(
        [
            table_counts.selectExpr(
                "'load' AS stage", "table_name AS item", "row_count AS item_count"
            ),
            check_totals.selectExpr(
                "'check' AS stage", "check_name AS item", "failing_rows AS item_count"
            ),
            rule_results.selectExpr(
                "'rule' AS stage",
                "string(rule_no) AS item",
                "unexpected_count AS item_count",
                "success",
            ),
            rule_results.selectExpr(
                "'verdict' AS stage",
                "'suite' AS item",
                "count_if(NOT success) AS item_count",
                "bool_and(success) AS success",
            ),
        ]
    )
