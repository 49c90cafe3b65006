"""Write uploads to a landing folder and read its files as text chunks of bounded size.

The functions that run on executors are nested and self-contained, so this package need not be installed there.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, sha2, substr, when

from tallyproof.session import temporary_defaults, get_shuffle_partitions
from tallyproof.sources import filesystem
from tallyproof.sources.csv_text import (
    COMPLETE_LINE_PATTERN,
    LENIENT_LINE_PATTERN,
    TEXT_COLUMN,
)

CHUNK_BYTES = 16 * 1024**2
MAX_RECORD_BYTES = CHUNK_BYTES

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_CHUNK_SCHEMA = f"source_file string, sent_at timestamp_ntz, digest string, records_before bigint, {TEXT_COLUMN} string"
_LISTING_SCHEMA = "source_file string, kind string"
# Both patterns capture the complete lines in a block. Any trailing remainder yields one empty capture.
_STRICT_LINES, _LENIENT_LINES = (
    re.compile(f"({line})|(?s:.+)".encode())
    for line in (COMPLETE_LINE_PATTERN, LENIENT_LINE_PATTERN)
)
# Spark's readers skip these paths, which other tools use for in-progress and metadata files.
_HIDDEN_PATH = re.compile(r"(?:^|/)(?:\.|_[^/=]*(?:/|$))")
_EMPTY_LINES = (b"\n", b"\r\n")


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a PyArrow-compatible URI."""
    scheme, host, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", filesystem.qualify_path(spark, folder)
    ).groups()
    return f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(path)}"


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune reads for files of a few kilobytes, for which Spark would otherwise launch too many tasks."""
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
    return temporary_defaults(spark, settings)


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return file stream options. By default Spark would skip files more than a week older than the newest."""
    return {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` to the file named by ``source_file``. Null text produces an empty file.

    File names and contents are deterministic, so task retries are idempotent.
    """
    filesystem.make_folder(files.sparkSession, folder)
    uri = _to_arrow_uri(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(*batch.columns):
                with target_fs.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write((text.as_py() or "").encode())
            yield batch.select([0])

    written_files = files.select("source_file", TEXT_COLUMN).mapInArrow(
        write_files, "source_file string"
    )
    written_files.write.format("noop").mode("append").save()


class LandingFolder:
    """Reader for the CSV files in a folder and its subfolders.

    Files are read as *chunks*, each with ``source_file`` (the relative path), ``sent_at`` (the modification time),
    ``digest`` (the whole file's SHA-256), ``csv_text`` (starting with the file's header) and ``records_before``
    (the record offset). A file of up to ``piece_bytes`` is a single chunk. Larger files are streamed, split at
    record boundaries and repartitioned, so no task loads one into memory in full. Both paths yield the same records.

    A chunk without text may have a ``problem`` explaining why its file is unreadable: ``hidden_name``, or
    ``record_too_long`` if a record exceeds ``MAX_RECORD_BYTES``.
    """

    def __init__(self, spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path).rstrip("/")
        self.piece_bytes = piece_bytes

    def read(self) -> DataFrame:
        """Read all files as chunks."""
        reader = self.spark.read.format("binaryFile").schema(_FILE_SCHEMA)
        return self._pieces(
            reader.load(self.path, recursiveFileLookup=True)
        ).unionByName(self.overlooked())

    def watch(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame of chunks, excluding the files reported by :meth:`overlooked`.

        Files must be placed in the folder atomically, for example through a rename.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return self._pieces(
            reader.load(self.path, **file_stream_options(files_per_batch))
        )

    def overlooked(self) -> DataFrame:
        """Return an empty chunk for each file that Spark skips: empty files and hidden ``*.csv`` files.

        One task lists the root folder, then its subfolders are listed in parallel across executors.
        """
        uri = _to_arrow_uri(self.spark, self.path)

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            source_fs, root = FileSystem.from_uri(uri)

            def list_entries(folder: str) -> Iterator[tuple[str, str]]:
                for entry in source_fs.get_file_info(
                    FileSelector(f"{root}/{folder}", recursive=bool(folder))
                ):
                    name = entry.path[len(root) :].lstrip("/")
                    if entry.type == FileType.Directory and not folder:
                        yield name, "folder"
                    elif (
                        entry.is_file
                        and _HIDDEN_PATH.search(name)
                        and name.lower().endswith(".csv")
                    ):
                        yield name, "hidden_name"
                    elif entry.size == 0 and not _HIDDEN_PATH.search(name):
                        yield name, "empty"

            for batch in batches:
                for name, kind in zip(*batch.to_pydict().values()):
                    if entries := (
                        list(list_entries(name)) if kind == "folder" else [(name, kind)]
                    ):
                        yield pa.record_batch(
                            list(map(list, zip(*entries))), schema=batch.schema
                        )

        root_df = self.spark.range(0, 1, 1, 1).selectExpr(
            "'' AS source_file", "'folder' AS kind"
        )
        listing_df = (
            root_df.mapInArrow(expand_folders, _LISTING_SCHEMA)
            .repartition("source_file")
            .mapInArrow(expand_folders, _LISTING_SCHEMA)
        )
        return listing_df.selectExpr(
            "source_file",
            "NULL::timestamp_ntz AS sent_at",
            "string(NULL) AS digest",
            "0L AS records_before",
            f"'' AS {TEXT_COLUMN}",
            "nullif(kind, 'empty') AS problem",
        )

    def _pieces(self, files: DataFrame) -> DataFrame:
        source_file = substr("path", lit(len(self.path) + 2)).alias("source_file")
        sent_at = expr(
            "TIMESTAMP_NTZ '1970-01-01' + unix_millis(modificationTime) * INTERVAL '0.001' SECOND AS sent_at"
        )
        is_small = col("_metadata.file_size") <= self.piece_bytes
        small_file_chunks = files.filter(is_small).select(
            source_file,
            sent_at,
            sha2("content", 256).alias("digest"),
            lit(0).cast("bigint").alias("records_before"),
            col("content").cast("string").alias(TEXT_COLUMN),
        )
        large_file_chunks = self._cut(
            files.filter(~is_small).select(source_file, sent_at)
        ).repartition("source_file", "records_before")
        return small_file_chunks.unionByName(large_file_chunks).withColumn(
            "problem", when(isnull(TEXT_COLUMN), "record_too_long")
        )

    def _cut(self, files: DataFrame) -> DataFrame:
        uri = _to_arrow_uri(self.spark, self.path)
        piece_bytes = self.piece_bytes
        max_record_bytes = MAX_RECORD_BYTES

        def has_closing_quote(text: bytes, stream: pa.NativeFile) -> bool:
            """Look ahead in the stream for the closing quote of a field left open at the end of ``text``."""
            position = stream.tell()
            unpaired = text.replace(b'""', b"")[-1:]
            while b'"' not in unpaired[:-1] and (block := stream.read(piece_bytes)):
                unpaired = (unpaired[-1:] + block).replace(b'""', b"")
            stream.seek(position)
            return b'"' in unpaired

        def read_chunks(stream: pa.NativeFile) -> Iterator[tuple[int, bytes | None]]:
            header = b""
            buffer = b""
            records_before = 0
            pattern = _STRICT_LINES
            for block in chain(iter(lambda: stream.read(piece_bytes), b""), [b""]):
                buffer += block
                has_oversized_partial_line = (
                    len(buffer) > max_record_bytes and not pattern.match(buffer)[1]
                )
                if has_oversized_partial_line and not has_closing_quote(buffer, stream):
                    pattern = _LENIENT_LINES
                lines = list(filter(None, pattern.findall(buffer)))
                if max(map(len, lines), default=len(buffer)) > max_record_bytes:
                    yield records_before, None
                    return
                if records := [line for line in lines if line not in _EMPTY_LINES]:
                    header = header or records.pop(0)
                    yield records_before, header + b"".join(records)
                buffer = buffer[sum(map(len, lines)) :]
                records_before = records_before + len(records)
            yield records_before, (header + buffer) or b"\n"

        def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            source_fs, root = FileSystem.from_uri(uri)
            for file in (file for batch in batches for file in batch.to_pylist()):
                with source_fs.open_input_file(
                    f"{root}/{file['source_file']}"
                ) as stream:
                    file["digest"] = hashlib.file_digest(stream, "sha256").hexdigest()
                    stream.seek(0)
                    for records_before, text in read_chunks(stream):
                        chunk = pa.RecordBatch.from_pylist(
                            [file | {"records_before": records_before}]
                        )
                        yield chunk.append_column(
                            TEXT_COLUMN,
                            pa.array(
                                [text and text.decode(errors="replace")], pa.string()
                            ),
                        )

        return files.mapInArrow(split_files, _CHUNK_SCHEMA)
