"""Audit, read and load CSV uploads into the timesheet table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2

from tallyproof.operators.duplicates import repeated_keys
from tallyproof.operators.frames import materialize_summary
from tallyproof.operators.skew import size_aware_join
from tallyproof.plans.tables import row_counts
from tallyproof.sources.csv_text import TEXT_COLUMN, inspect_texts, load_status
from tallyproof.sources.landing import LandingFolder, small_file_settings
from tallyproof.sources.scratch import checkpoint_dataframe
from tallyproof.sources.store import TableStore
from tallyproof.timesheets.tables import (
    FIELDS,
    TIMESHEET_SCHEMA,
    read_campuses,
    read_table,
)
from tallyproof.timesheets.uploads import (
    inspect_files,
    land_uploads,
    landed_file_id,
    assign_batch_and_row_ids,
    parse_chunks,
    select_upload_metadata,
    typed_records,
)

log = logging.getLogger(__name__)


def audit_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's load status, whether it has the declared record count, and whether it is a duplicate."""
    uploads = read_table(spark, data_dir, "upload_files").select(
        "file_id", "declared_rows", sha2(TEXT_COLUMN, 256).alias("digest"), TEXT_COLUMN
    )
    files = checkpoint_dataframe(inspect_texts(uploads, TIMESHEET_SCHEMA))
    duplicate_digests = repeated_keys(
        files.filter("has_text"), ["digest"], first_file_id=F.min("file_id")
    )
    return size_aware_join(files, duplicate_digests, ["digest"]).select(
        "file_id",
        load_status().alias("status"),
        "record_count",
        "bad_records",
        expr("record_count = declared_rows AS count_matches"),
        expr("nullif(first_file_id, file_id) AS copy_of"),
    )


def read_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the uploads to a landing folder and read their records as strings with :func:`read_folder`."""
    landing_dir = land_uploads(read_table(spark, data_dir, "upload_files"))
    return read_folder(spark, landing_dir, output_dir).select(landed_file_id(), *FIELDS)


def read_folder(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the timesheet fields of all CSV files in a folder as untrimmed strings, matching columns by name.

    Files with missing columns are skipped and listed, along with those columns, in the ``incomplete_files`` table.
    Unreadable files are listed in ``unread_files``.
    """
    with small_file_settings(spark), TableStore(
        spark, output_dir
    ).publish() as transaction:
        records = parse_chunks(
            LandingFolder(spark, landing_dir)
            .read()
            .select("source_file", "problem", TEXT_COLUMN)
        )
        invalid_files = records.filter("missing_columns <> ''").select(
            "source_file", "has_text", "missing_columns", "problem"
        )
        invalid_files = checkpoint_dataframe(invalid_files.distinct())
        transaction.replace(
            "incomplete_files",
            invalid_files.filter("has_text").select("source_file", "missing_columns"),
        )
        unreadable_files = transaction.replace(
            "unread_files", invalid_files.select("source_file", "problem").dropna()
        )
    complete_records = records.filter("missing_columns = '' AND record_no IS NOT NULL")
    return complete_records.join(unreadable_files, "source_file", "anti").select(
        "source_file", *FIELDS
    )


def load_timesheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the uploads to a landing folder, refresh the timesheet table with :func:`load_folder`, and read it back."""
    store = TableStore(spark, output_dir)
    uploads = read_table(spark, data_dir, "upload_files")
    load_folder(
        spark,
        land_uploads(uploads),
        data_dir,
        store.root,
        select_upload_metadata(uploads),
    )
    return store.read("timesheets").select(landed_file_id(), *FIELDS)


def load_folder(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    upload_metadata: DataFrame | None = None,
) -> DataFrame:
    """Run a full refresh of ``timesheets`` from the CSV files in a folder, and return the stored row counts.

    Each file is loaded or rejected in full, with its status recorded in ``load_manifest``. Loaded files become
    batches in file name order and ``row_id`` numbers their records, so the load is idempotent.
    ``valid_campuses`` is copied from ``data_dir`` so that other jobs can use the output folder as their input.
    A row's ``sent_at`` is the modification time of its file, unless ``upload_metadata`` overrides it.
    """
    with small_file_settings(spark), TableStore(
        spark, output_dir
    ).publish() as transaction:
        records = parse_chunks(LandingFolder(spark, landing_dir).read())
        manifest = transaction.replace(
            "load_manifest",
            assign_batch_and_row_ids(inspect_files(records, upload_metadata)),
        )
        timesheets = typed_records(records, manifest)
        tables = {
            "timesheets": timesheets,
            "valid_campuses": read_campuses(spark, data_dir).table(),
        }
        stored_tables = {
            name: transaction.replace(name, df) for name, df in tables.items()
        }
    counts = materialize_summary(row_counts(stored_tables))
    log.info(
        "Loaded %s; refused files are named in %s",
        dict(counts.collect()),
        transaction.location("load_manifest"),
    )
    return counts
