"""Streaming sources and exactly-once writes of micro-batch results."""

import math
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyproof.operators.skew import size_aware_join
from tallyproof.session import (
    temporary_defaults,
    get_shuffle_partitions,
    temporary_settings,
)
from tallyproof.sources import filesystem
from tallyproof.sources.landing import file_stream_options
from tallyproof.sources.scratch import snapshot
from tallyproof.sources.store import Draft, TableStore

REPLAY_BATCHES = 3
CALENDAR_STATE_PARTITIONS = 4

# Per-record state outgrows the executor heap, so it is stored in RocksDB.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in a directory or its subdirectories as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(path)
    )


def replay_as_stream(
    store: TableStore, name: str, df: DataFrame, key: str = "row_id"
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches, for a backfill or a test run.

    The replay files persist in the store, so a restarted stream finds the same files, and a later call adds
    only the table's new rows. Rows with the same ``key`` must be identical. A stream cannot retract rows it has
    processed, so a ``ValueError`` is raised if a replayed row has been modified or deleted.
    """
    dir_name = f"{name}_deliveries"
    replay_dir = f"{store.root}/{dir_name}"
    reader = store.spark.read.schema(df.schema).option("recursiveFileLookup", True)
    if filesystem.exists(store.spark, replay_dir):
        df = _find_unreplayed_rows(df, reader.parquet(replay_dir), key)
    with store.swap_folder(f"{dir_name}/{uuid.uuid4().hex}") as staging_dir:
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / (2 * REPLAY_BATCHES))
        ).parquet(staging_dir)
        file_count = filesystem.count_files(store.spark, staging_dir, "*.parquet")
    return read_parquet_stream(
        store.spark, replay_dir, df.schema, math.ceil(file_count / REPLAY_BATCHES)
    )


def _find_unreplayed_rows(df: DataFrame, replayed_df: DataFrame, key: str) -> DataFrame:
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).alias("_digest")
    current_hashes, replayed_hashes = (
        side.select(key, row_hash, lit(side is df).alias("_current"))
        for side in (df, replayed_df)
    )
    versions = current_hashes.union(replayed_hashes).groupBy(key, "_digest")
    comparison_df = versions.agg(
        expr("bool_and(_current) AS _new"), expr("bool_or(_current) AS _kept")
    )
    changes = snapshot(
        comparison_df.filter("_new OR NOT _kept"), lost=count_if(~col("_kept"))
    )
    if changes.figures["lost"]:
        raise ValueError(
            f"{changes.figures['lost']} streamed rows have changed or gone; use a new output folder"
        )
    return size_aware_join(df, changes.select(key), [key], "semi")


def start_publishing(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that atomically publishes all tables written by ``write_batch`` for each micro-batch.

    With a trigger interval, such as ``"5 minutes"``, it runs until stopped. Without one, it processes the available
    data and terminates, which suits scheduled jobs. Its checkpoint is kept in the store, next to its tables.
    """
    checkpoint_dir = f"{store.root}/_checkpoints/{name}"
    if store.last_batch(name) >= 0 and not filesystem.exists(
        store.spark, checkpoint_dir
    ):
        # Batch ids would restart from zero, and new batches would be skipped as already published.
        raise FileNotFoundError(
            f"The stream {name!r} has published tables, but {checkpoint_dir} is gone"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch(name):
            # Spark can rerun a published batch after a restart. It must still be computed so its state is saved.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publish(name, batch_id) as draft:
            write_batch(draft, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint_dir)


def calendar_state_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context for starting streams with per-day or per-week state, which need few shuffle partitions."""
    num_partitions = min(get_shuffle_partitions(spark), CALENDAR_STATE_PARTITIONS)
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def record_state_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context for starting streams with per-record state, which is stored on disk in RocksDB.

    The state uses the session's shuffle partition count, which cannot change once checkpointed. Choose it for the
    eventual state size.
    """
    return temporary_defaults(spark, _ROCKSDB_SETTINGS)
