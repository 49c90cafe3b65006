"""Jobs that handle duplicate timesheets, whether they share a record id or were resubmitted under a new one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyproof.operators import duplicates
from tallyproof.operators.frames import replace_nan_with_null
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import FIELDS, WORK_KEY, read_timesheets


def deduplicate_timesheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest row by ``sent_at`` for each record id to avoid double-counting pay.

    Retained rows are written to the output ``timesheets`` table and returned with their number of dropped
    duplicates. Dropped rows are written to ``dropped_timesheets``, where ``kept_row_id`` references the retained row.
    Rows without a record id are always retained.
    """
    store = TableStore(spark, output_dir)
    timesheets = replace_nan_with_null(read_timesheets(spark, data_dir))
    marked = duplicates.mark_latest(timesheets, ["record_id"], "sent_at", "row_id")
    with store.publish() as draft:
        draft.replace_both(
            ("timesheets", "dropped_timesheets"),
            marked,
            first=expr("row_id = kept_row_id"),
        )
    return store.read("timesheets").select("row_id", *FIELDS, "dropped_rows")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish duplicate loads from edited resubmissions and report the extra pay for each duplicate id."""
    timesheets = read_timesheets(spark, data_dir)
    conflicts = duplicates.compare_duplicates(
        timesheets, ["record_id"], FIELDS, "calculated_pay", "row_id"
    )
    return conflicts.withColumnRenamed("extra_amount", "extra_pay")


def reloaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reloaded batches by tracing exact duplicates to the batch that first loaded them.

    ``copied_share`` is the number of duplicates in a batch divided by the row count of their source batch. A value
    near 1 means the whole source batch was reloaded, so rolling back one load removes all of those duplicates.
    """
    timesheets = read_timesheets(spark, data_dir)
    exact_duplicates = duplicates.find_exact_duplicates(
        timesheets, ["record_id"], FIELDS, "batch_id", "row_id"
    )
    batch_sizes = timesheets.groupBy(col("batch_id").alias("source_batch_id")).agg(
        expr("count(*) AS source_rows")
    )
    return (
        exact_duplicates.filter("batch_id <> original_source")
        .groupBy("batch_id", col("original_source").alias("source_batch_id"))
        .agg(expr("count(*) AS copied_rows"))
        .join(batch_sizes, "source_batch_id")
        .select("batch_id", "source_batch_id", "copied_rows", "source_rows")
        .withColumn("copied_share", expr("copied_rows / source_rows"))
    )


def resubmitted_under_new_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timesheets that resubmit earlier work under a different record id, which the duplicate id check misses."""
    timesheets = read_timesheets(spark, data_dir).select(
        "row_id", "record_id", *WORK_KEY
    )
    return duplicates.find_relabelled_duplicates(
        timesheets, WORK_KEY, "record_id", "row_id"
    ).selectExpr(
        "row_id",
        "record_id",
        "employee_id",
        "original_row_id",
        "original_label AS original_record_id",
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all versions of a timesheet for review, linking them transitively across edits and id changes."""
    timesheets = read_timesheets(spark, data_dir)
    return duplicates.cluster_duplicates(
        timesheets, [["record_id"], WORK_KEY], "row_id", keep=["record_id"]
    )
