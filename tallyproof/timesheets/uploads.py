"""Ingestion of timesheet CSV uploads through a landing directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, substring_index

from tallyproof.operators.coercion import coerce_to_schema
from tallyproof.operators.ordered import running_totals
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.csv_text import TEXT_COLUMN, load_status, split_records
from tallyproof.sources.landing import land_files
from tallyproof.sources.scratch import scratch_folder, staged
from tallyproof.timesheets.tables import EMPTY_AS_NULL, FIELDS, TIMESHEET_SCHEMA


def land_uploads(uploads: DataFrame) -> str:
    """Write each row of an upload table as ``<file_id>.csv`` to a new scratch directory and return its path."""
    landing_dir = scratch_folder(uploads.sparkSession)
    land_files(uploads.select(landed_file_name(), TEXT_COLUMN), landing_dir)
    return landing_dir


def landed_file_name() -> Column:
    """Build an upload's ``source_file`` name from its ``file_id``."""
    return expr("concat(file_id, '.csv') AS source_file")


def landed_file_id() -> Column:
    """Extract an upload's ``file_id`` from its ``source_file`` name."""
    return expr("bigint(substring_index(source_file, '.', 1)) AS file_id")


def select_upload_metadata(uploads: DataFrame) -> DataFrame:
    """Select the ``file_name`` and ``sent_at`` of each landed ``source_file`` from an upload table."""
    return uploads.select(landed_file_name(), "file_name", "sent_at")


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse CSV chunks once into a staging table that both file validation and row loading read from."""
    return staged(split_records(chunks, TIMESHEET_SCHEMA))


def inspect_files(
    records: DataFrame, upload_metadata: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``source_file`` with its load ``status`` and validation metrics.

    ``file_name`` and ``sent_at`` come from ``upload_metadata`` (see :func:`select_upload_metadata`) if given,
    otherwise from the file's path and timestamp.
    """
    file_columns = ["digest", "sent_at", "problem", "has_text"]
    # Pre-aggregate the counts, because max() on string columns would require sorting all the records.
    counts = records.groupBy("source_file", "missing_columns", *file_columns).agg(
        expr("count(record_no) AS record_count"),
        expr("count_if(is_bad) AS bad_records"),
    )
    files = counts.groupBy("source_file").agg(
        *(F.max(name).alias(name) for name in file_columns),
        expr("max(missing_columns) FILTER (WHERE has_text) AS missing_columns"),
        *(F.sum(name).alias(name) for name in ("record_count", "bad_records")),
    )
    if upload_metadata is None:
        files = files.withColumn("file_name", substring_index("source_file", "/", -1))
    else:
        files = files.drop("sent_at").join(upload_metadata, "source_file", "left")
    return files.select(
        "source_file",
        "file_name",
        "sent_at",
        "digest",
        coalesce("problem", load_status()).alias("status"),
        "missing_columns",
        "record_count",
        expr("if(missing_columns = '', bad_records, NULL) AS bad_records"),
    )


def assign_batch_and_row_ids(
    files: DataFrame, last_batch_id: int = 0, last_row_id: int = 0
) -> DataFrame:
    """Assign a ``batch_id`` and a ``first_row_id`` to each file with status ``ok``, in ``source_file`` order."""
    increments = {
        "files_so_far": expr("if(status = 'ok', 1, 0)"),
        "rows_so_far": expr("if(status = 'ok', record_count, 0)"),
    }
    return running_totals(files, [], ["source_file"], increments).selectExpr(
        *files.columns,
        f"if(status = 'ok', {last_batch_id} + files_so_far, NULL) AS batch_id",
        f"if(status = 'ok', {last_row_id} + rows_so_far - record_count + 1, NULL) AS first_row_id",
    )


def typed_records(records: DataFrame, files_with_ids: DataFrame) -> DataFrame:
    """Convert the records of ``ok`` files to timesheet table rows, including ``source_file`` and ``file_name``."""
    file_columns = ["batch_id", "sent_at", "source_file", "file_name"]
    accepted_files = files_with_ids.filter("status = 'ok'").select(
        "first_row_id", *file_columns
    )
    accepted_records = size_aware_join(
        records.filter("record_no IS NOT NULL").drop("sent_at"),
        accepted_files,
        ["source_file"],
        "inner",
    )
    row_id_expr = "first_row_id + records_before + record_no - 1 AS row_id"
    return coerce_to_schema(
        accepted_records, TIMESHEET_SCHEMA, EMPTY_AS_NULL
    ).selectExpr(row_id_expr, *FIELDS, *file_columns)
