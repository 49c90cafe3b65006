"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That excludes
joining rows back to their own per-key aggregate, which is what most data-quality jobs do.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tallyproof.operators.frames import unique_column_name
from tallyproof.session import get_shuffle_partitions
from tallyproof.sources.scratch import Snapshot, snapshot

# A key is hot if it has at least this many rows and fills at least this fraction of an average shuffle partition.
HOT_KEY_ROWS = 20_000
HOT_KEY_PARTITION_SHARE = 0.25
PROBE_SHARE = 0.01

# Spark compares compressed file sizes to its broadcast threshold, whereas snapshot sizes are uncompressed.
_COMPRESSION_RATIO = 8
_MAX_BROADCAST_BYTES = 512 * 1024**2


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys, or None if there are none.

    Key frequencies are estimated from a sample. They only affect partitioning, never the result. Each hot key
    fills a minimum fraction of a partition, so the partition count bounds the number of hot keys.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    frequencies = dict(
        df.select(*keys)
        .sample(PROBE_SHARE, seed=0)
        .rollup(key_hash)
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * PROBE_SHARE)
        .orderBy(desc("count"))
        .take(int(num_partitions / HOT_KEY_PARTITION_SHARE) + 1)
    )
    avg_partition_size = frequencies.pop(None, 0) / num_partitions
    hot_hashes = [
        key
        for key, count in frequencies.items()
        if count >= HOT_KEY_PARTITION_SHARE * avg_partition_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
    provided: Column | None = None,
) -> DataFrame:
    """Join on same-named keys and the optional extra condition ``provided``, keeping the left side's key columns."""
    key_aliases = {key: unique_column_name(left_df, f"_other_{key}") for key in keys}
    equality_op = "<=>" if nulls_match else "="
    keys_match = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    condition = keys_match if provided is None else keys_match & provided
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    **join_options,
) -> DataFrame:
    """Run an :func:`equi_join`, salting hot keys to spread them across all partitions.

    ``right_df`` should have few rows per key. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    is_hot_key = None if left_df.isStreaming else build_hot_key_predicate(left_df, keys)
    if is_hot_key is None:
        return equi_join(left_df, right_df, keys, how, **join_options)
    num_salts = when(
        is_hot_key, get_shuffle_partitions(left_df.sparkSession)
    ).otherwise(1)
    salt_col = unique_column_name(left_df, "_salt")
    salted_df = left_df.withColumn(
        salt_col, pmod(_deterministic_salt(left_df), num_salts)
    )
    replicated_df = right_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return equi_join(
        salted_df, replicated_df, [*keys, salt_col], how, **join_options
    ).drop(salt_col)


def size_aware_join(
    left_df: DataFrame,
    right: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "left",
    **join_options,
) -> DataFrame:
    """Run an :func:`equi_join` to a derived table with few rows per key, whose size Spark cannot estimate.

    The right side is materialized and measured first. If it fits the session's broadcast threshold, it is broadcast
    and the left side is not shuffled. Otherwise this falls back to :func:`salted_join`.
    """
    right_snapshot = right if isinstance(right, Snapshot) else snapshot(right)
    if right_snapshot.byte_size <= _broadcast_limit(left_df.sparkSession):
        return equi_join(
            left_df, broadcast(right_snapshot.rows), keys, how, **join_options
        )
    return salted_join(left_df, right_snapshot.rows, keys, how, **join_options)


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that varies across the rows of a key and, unlike a random salt, is stable across task retries.

    It hashes the likely id columns, which are cheap to read, with the input partition id, which distinguishes even
    exact duplicates.
    """
    id_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    if isinstance(df.schema[0].dataType, StringType):
        id_cols.append(df.columns[0])
    return xxhash64(
        spark_partition_id(),
        *("`{}`".format(name.replace("`", "``")) for name in id_cols),
    )


def _broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum snapshot size to broadcast, in bytes; negative if the session disables broadcasting."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(threshold * _COMPRESSION_RATIO, _MAX_BROADCAST_BYTES)
