"""Table storage in output directories, with atomic overwrites and appends.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job loses the data,
and a table cannot be rebuilt from itself. Here each write goes to a new Parquet directory, ``<table>/<version>/``,
which becomes visible only once ``_published.json`` lists it. Nothing is deleted, and only one job may write to a
store at a time.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tallyproof.session import temporary_defaults
from tallyproof.sources import filesystem
from tallyproof.sources.scratch import scratch_folder

# Appends compact a table's small parts once there are this many, so reads never open thousands of directories.
MAX_SMALL_PARTS = 16
SMALL_PART_BYTES = 1024**3

_CATALOG_FILE = "_published.json"
# Serializes catalog updates, because streams in the same application may share a store.
_PUBLISH_LOCK = threading.Lock()


def open_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a published table from a data directory, falling back to ``<name>.parquet``."""
    store = TableStore(spark, data_dir)
    if store.has(name):
        return store.read(name)
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{data_dir}/{name}.parquet"
    )


class TableMetadata(NamedTuple):
    """Metadata for a table's latest ``version``, including each part's size in bytes and the write count."""

    version: str
    schema: dict
    partition_by: Sequence[str]
    parts: dict[str, int]
    writes: int = 1


class TableStore:
    """Manages the tables, exports and documents in an output directory, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark)

    @contextmanager
    def publish(
        self, stream_name: str | None = None, batch_id: int = 0
    ) -> Iterator["Draft"]:
        """Atomically commit all tables written in the block, if it exits without an error.

        For a stream, the batch id is recorded in the same commit.
        """
        version_number = self._catalog()["number"] + 1
        draft = Draft(
            self, version_number, f"{version_number:09d}-{uuid.uuid4().hex[:8]}"
        )
        yield draft
        with _PUBLISH_LOCK:
            catalog = self._catalog()
            catalog["number"] += 1
            catalog["batches"] |= {stream_name: batch_id} if stream_name else {}
            catalog["tables"] |= {
                table: metadata._asdict() for table, metadata in draft.tables.items()
            }
            filesystem.write_text(
                self.spark, f"{self.root}/{_CATALOG_FILE}", json.dumps(catalog)
            )

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last published micro-batch, or -1 if there is none."""
        return self._catalog()["batches"].get(stream_name, -1)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        with self.publish() as draft:
            return draft.replace(table, df, partition_by)

    @contextmanager
    def swap_folder(self, name: str) -> Iterator[str]:
        """Yield a staging directory for plain files, then move it to the fixed path ``<root>/<name>``.

        The previous contents are archived under ``_history``. Readers see the old files or the new ones, never a mix.
        """
        target_dir = f"{self.root}/{name}"
        archive_dir = f"{self.root}/_history/{name}/{uuid.uuid4().hex}"
        yield f"{archive_dir}-draft"
        if filesystem.exists(self.spark, target_dir):
            filesystem.move_folder(self.spark, target_dir, archive_dir)
        try:
            filesystem.move_folder(self.spark, f"{archive_dir}-draft", target_dir)
        finally:
            if filesystem.exists(self.spark, archive_dir) and not filesystem.exists(
                self.spark, target_dir
            ):
                filesystem.move_folder(self.spark, archive_dir, target_dir)

    def write_document(self, name: str, text: str) -> str:
        """Write or overwrite a report file next to the tables and return its path."""
        path = f"{self.root}/{name}"
        filesystem.write_text(self.spark, path, text)
        return path

    def has(self, table: str) -> bool:
        """Return whether the table has ever been published."""
        return table in self._catalog()["tables"]

    def describe(self, table: str) -> TableMetadata:
        """Return the metadata of the table's current version."""
        if (entry := self._catalog()["tables"].get(table)) is None:
            raise FileNotFoundError(f"No table {table!r} in {self.root}")
        return TableMetadata(**entry)

    def folders(self, table: str) -> list[str]:
        """List the table's Parquet directories, for use by external tools."""
        return [f"{self.root}/{part}" for part in self.describe(table).parts]

    def read(self, table: str) -> DataFrame:
        """Read the table's current version: the last overwrite plus all later appends."""
        metadata = self.describe(table)
        return _read_parts(self, metadata, metadata.parts)

    def obsolete_folders(self, table: str) -> list[str]:
        """List the table's directories that no new reader needs: superseded versions and orphans of interrupted jobs."""
        metadata = self.describe(table)
        dir_names = filesystem.list_names(self.spark, f"{self.root}/{table}")
        candidate_parts = (
            f"{table}/{name}" for name in dir_names if name <= metadata.version
        )
        return [
            f"{self.root}/{part}"
            for part in candidate_parts
            if part not in metadata.parts
        ]

    def _catalog(self) -> dict:
        if not filesystem.exists(self.spark, f"{self.root}/{_CATALOG_FILE}"):
            return {"number": 0, "batches": {}, "tables": {}}
        return json.loads(
            filesystem.read_text(self.spark, f"{self.root}/{_CATALOG_FILE}")
        )


@dataclass(frozen=True)
class Draft:
    """An uncommitted version, not yet visible to readers."""

    store: TableStore
    number: int
    name: str
    tables: dict[str, TableMetadata] = field(default_factory=dict)

    def location(self, table: str) -> str:
        """Return the directory for this version of a table."""
        return f"{self.store.root}/{table}/{self.name}"

    def read(self, table: str) -> DataFrame:
        """Read a table written in this draft as it will appear once published."""
        return _read_parts(self.store, self.tables[table], self.tables[table].parts)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        new_parts = self._write(f"{table}/{self.name}", df, partition_by)
        self.tables[table] = TableMetadata(
            self.name, df.schema.jsonValue(), partition_by, new_parts
        )
        return self.read(table)

    def replace_both(
        self, tables: tuple[str, str], df: DataFrame, first: Column
    ) -> None:
        """Overwrite the first table with the rows matching the condition ``first`` and the second with the rest.

        The rows are computed only once, because the tables are written as two partitions of a shared directory.
        """
        spark = self.store.spark
        shared_dir = f"{'_and_'.join(tables)}/{self.name}"
        routed_df = df.withColumn("table", when(first, tables[0]).otherwise(tables[1]))
        # Keep a writer open for each table so tasks can skip sorting their rows.
        with temporary_defaults(
            df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ):
            routed_df.write.parquet(
                f"{self.store.root}/{shared_dir}", partitionBy="table"
            )
        for table in tables:
            part = f"{shared_dir}/table={table}"
            filesystem.make_folder(spark, f"{self.store.root}/{part}")
            self.tables[table] = TableMetadata(
                self.name, df.schema.jsonValue(), (), self._measure(part)
            )

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table and return the appended rows as read back from storage.

        A missing table is created, and ``partition_by`` applies only in that case.
        """
        if not self.store.has(table):
            return self.replace(table, df, partition_by)
        metadata = self.store.describe(table)
        new_parts = self._write(f"{table}/{self.name}", df, metadata.partition_by)
        parts = metadata.parts | new_parts
        if parts_to_compact := _select_parts_to_compact(parts):
            compaction_df = _read_parts(self.store, metadata, parts_to_compact)
            parts = {
                part: size
                for part, size in parts.items()
                if part not in parts_to_compact
            }
            parts |= self._write(
                f"{table}/{self.name}-merged", compaction_df, metadata.partition_by
            )
        self.tables[table] = metadata._replace(
            version=self.name, parts=parts, writes=metadata.writes + 1
        )
        return df.sparkSession.read.schema(df.schema).parquet(self.location(table))

    def clear(self, table: str) -> None:
        """Truncate a table written in this draft."""
        self.tables[table] = self.tables[table]._replace(parts={}, writes=0)

    def _write(
        self, part: str, df: DataFrame, partition_by: Sequence[str]
    ) -> dict[str, int]:
        df.write.parquet(
            f"{self.store.root}/{part}", partitionBy=list(partition_by) or None
        )
        return self._measure(part)

    def _measure(self, part: str) -> dict[str, int]:
        return {
            part: filesystem.byte_size(self.store.spark, f"{self.store.root}/{part}")
        }


def _read_parts(
    store: TableStore, description: TableMetadata, parts: Iterable[str]
) -> DataFrame:
    reader = store.spark.read.schema(StructType.fromJson(description.schema))
    paths = [f"{store.root}/{part}" for part in parts]
    if description.partition_by and paths:
        # Spark's partition discovery supports only one root path.
        return reduce(DataFrame.union, map(reader.parquet, paths))
    return reader.parquet(*paths)


def _select_parts_to_compact(parts: dict[str, int]) -> list[str]:
    """Select the small parts to compact.

    A part is included only if compaction at least doubles its size, so each row is rewritten O(log n) times.
    """
    small_parts = sorted(
        (part for part, size in parts.items() if size < SMALL_PART_BYTES), key=parts.get
    )
    if len(small_parts) < MAX_SMALL_PARTS:
        return []
    while len(small_parts) > 2 and 2 * parts[small_parts[-1]] > sum(
        map(parts.get, small_parts)
    ):
        small_parts.pop()
    return small_parts
