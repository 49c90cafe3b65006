"""Streaming ingestion of CSV uploads from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor
from pyspark.sql.streaming import StreamingQuery

from tallyproof.functions.draws import seeded_uniform
from tallyproof.operators.skew import equi_join
from tallyproof.sources.csv_text import TEXT_COLUMN
from tallyproof.sources.landing import LandingFolder, land_files, small_file_settings
from tallyproof.sources.scratch import checkpoint_dataframe
from tallyproof.sources.store import Draft, TableStore
from tallyproof.streaming.runtime import REPLAY_BATCHES, start_publishing
from tallyproof.timesheets.tables import FIELDS, read_table
from tallyproof.timesheets.uploads import (
    inspect_files,
    landed_file_name,
    assign_batch_and_row_ids,
    parse_chunks,
    select_upload_metadata,
    typed_records,
)

FILES_PER_BATCH = 50_000

_TABLES = ("timesheets", "upload_log")
_FILE_KEY = ["file_name", "digest"]


def stream_load_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the uploads to the landing directory in several batches and load each valid file exactly once."""
    store = TableStore(spark, output_dir)
    uploads = read_table(spark, data_dir, "upload_files")
    loader = UploadLoader(
        f"{store.root}/landing", store, select_upload_metadata(uploads)
    )
    assigned_batch = floor(
        seeded_uniform(col("file_id"), 0, "delivery") * REPLAY_BATCHES
    )
    for batch_index in range(REPLAY_BATCHES):
        land_files(
            uploads.filter(assigned_batch == batch_index).select(
                landed_file_name(), TEXT_COLUMN
            ),
            loader.landing_dir,
        )
        loader.catch_up()
    loader.log_overlooked_files()
    return store.read("timesheets").select("file_name", *FIELDS)


def load_new_files(spark: SparkSession, landing_dir: str, output_dir: str) -> DataFrame:
    """Load the CSV files that have landed since the last call and return the full upload log."""
    loader = UploadLoader(landing_dir, TableStore(spark, output_dir))
    loader.catch_up()
    loader.log_overlooked_files()
    return loader.store.read("upload_log")


class UploadLoader:
    """Appends the records of new files to ``timesheets``, and one row per file to ``upload_log``.

    A file's ``status`` is ``ok`` if it was loaded, the rejection reason if it was invalid, or ``resent`` if a file with
    the same name and content was already loaded. The name is the basename of the file's path, unless
    ``upload_metadata`` provides the ``file_name`` and ``sent_at`` of each ``source_file``.
    """

    def __init__(
        self,
        landing_dir: str,
        store: TableStore,
        upload_metadata: DataFrame | None = None,
    ):
        if (
            len(
                {
                    store.describe(table).version if store.has(table) else None
                    for table in _TABLES
                }
            )
            > 1
        ):
            raise ValueError(
                f"Another job has written timesheets to {store.root}; the stream needs its own folder"
            )
        self.landing_dir = landing_dir
        self.store = store
        self.senders = upload_metadata

    def start(
        self, interval: str | None = None, files_per_batch: int = FILES_PER_BATCH
    ) -> StreamingQuery:
        """Start a query that ingests files from the landing directory."""
        chunks = LandingFolder(self.store.spark, self.landing_dir).watch(
            files_per_batch
        )
        return start_publishing(
            chunks, self.store, "uploads", self._load, "append", interval
        )

    def catch_up(self) -> None:
        """Process all available files and wait for completion."""
        with small_file_settings(self.store.spark):
            self.start().awaitTermination()

    def log_overlooked_files(self) -> None:
        """Log the empty and hidden files that Spark's file source skips. The stream must not be running."""
        chunks = LandingFolder(self.store.spark, self.landing_dir).overlooked()
        if self.store.has("upload_log"):
            chunks = checkpoint_dataframe(
                chunks.join(self.store.read("upload_log"), "source_file", "anti")
            )
            if chunks.isEmpty():
                return
        with self.store.publish() as draft:
            self._load(draft, chunks)

    def _load(self, draft: Draft, chunks: DataFrame) -> None:
        records = parse_chunks(chunks)
        files = self._mark_resent(
            checkpoint_dataframe(inspect_files(records, self.senders))
        )
        log_df = draft.append(
            "upload_log", assign_batch_and_row_ids(files, *self._last_ids())
        )
        draft.append("timesheets", typed_records(records, log_df))

    def _last_ids(self) -> tuple[int, int]:
        """Return the highest batch id and row id assigned so far."""
        if not self.store.has("upload_log"):
            return 0, 0
        log_df = self.store.read("upload_log")
        return log_df.selectExpr(
            "coalesce(max(batch_id), 0)",
            "coalesce(max(first_row_id + record_count - 1), 0)",
        ).first()

    def _mark_resent(self, files: DataFrame) -> DataFrame:
        deduplicated_df = (
            files.filter("status = 'ok'")
            .groupBy(*_FILE_KEY)
            .agg(expr("min(source_file) AS source_file"))
        )
        if self.store.has("upload_log"):
            loaded_keys = (
                self.store.read("upload_log").filter("status = 'ok'").select(*_FILE_KEY)
            )
            deduplicated_df = equi_join(
                deduplicated_df, loaded_keys, _FILE_KEY, "anti", nulls_match=True
            )
        return (
            files.join(
                deduplicated_df.selectExpr("source_file", "true AS is_new"),
                "source_file",
                "left",
            )
            .withColumn(
                "status", expr("if(status = 'ok' AND is_new IS NULL, 'resent', status)")
            )
            .drop("is_new")
        )
