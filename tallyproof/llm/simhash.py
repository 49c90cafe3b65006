"""Detect near-duplicate documents by clustering SimHash fingerprints on Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from tallyproof.llm.vantage_tree import find_spanning_edges
from tallyproof.llm.workers import add_columns, sanitize_text
from tallyproof.operators.frames import top_n_per_group, unique_column_name
from tallyproof.operators.graph import connected_components
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot, staged

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_size`` words is
    treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    shard_size: int = 65_536,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Fingerprints within Hamming distance ``max_distance`` are linked, and clusters are the connected components. The
    search is exact. Fingerprints are deduplicated before searching, and ``shard_size`` affects only the execution
    plan. Null and empty texts have fingerprint 0 and are clustered normally. Duplicate rows are preserved, and a
    cluster whose ids are all null has a null ``component_id``. Other columns are ignored.
    """
    clustered_df = _cluster_documents(docs, shingle_size, max_distance, shard_size)
    return clustered_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    shard_size: int = 65_536,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then by row hash.
    """
    digest_col = unique_column_name(docs, "_digest")
    join_keys = ["doc_id", digest_col]
    is_first = expr("doc_id <=> first.doc_id AND digest = first.digest").alias(
        "is_first"
    )
    clustered_df = _cluster_documents(docs, shingle_size, max_distance, shard_size)
    key_counts_df = clustered_df.groupBy(
        "doc_id", col("digest").alias(digest_col), is_first
    ).count()
    duplicates = snapshot(
        key_counts_df.filter("NOT is_first OR count > 1"), repeated=count_if("is_first")
    )

    keyed_df = docs.withColumn(digest_col, xxhash64("text"))
    deduped_df = size_aware_join(
        keyed_df, duplicates.select(*join_keys), join_keys, "anti", nulls_match=True
    )
    if duplicates.figures["repeated"]:
        tied_df = size_aware_join(
            keyed_df,
            duplicates.rows.filter("is_first").select(join_keys),
            join_keys,
            "semi",
            nulls_match=True,
        )
        order_col = unique_column_name(docs, "_order")
        rank_col = unique_column_name(docs, "_place")
        tied_df = tied_df.withColumn(order_col, xxhash64(struct("*").cast("string")))
        deduped_df = deduped_df.union(
            top_n_per_group(tied_df, join_keys, [order_col], 1, rank_col).drop(
                order_col, rank_col
            )
        )
    return deduped_df.drop(digest_col)


def _cluster_documents(
    docs: DataFrame, shingle_size: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``fingerprint`` and ``first`` (its cluster's canonical row)."""
    if shingle_size < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "A shingle needs at least one word, and the distance must be from 0 to 64 bits"
        )

    def fingerprint_batch(texts: pa.Array) -> dict:
        unsigned_hashes = [
            fingerprint(text, shingle_size)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {"fingerprint": np.array(unsigned_hashes, np.uint64).view(np.int64)}

    hashed_df = add_columns(
        docs.select("doc_id", "text"),
        fingerprint_batch,
        "fingerprint BIGINT",
        sanitize_text("text"),
    )
    hashed_df = staged(
        hashed_df.select("doc_id", xxhash64("text").alias("digest"), "fingerprint")
    )
    first_doc = expr("min(struct(doc_id IS NULL AS unnamed, doc_id, digest)) AS first")
    nodes = snapshot(hashed_df.groupBy("fingerprint").agg(first_doc))

    edges_df = find_spanning_edges(
        nodes.rows.select("fingerprint"), nodes.row_count, max_distance, shard_size
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    membership = snapshot(size_aware_join(nodes.rows, components_df, ["fingerprint"]))
    canonical_df = (
        membership.rows.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    connected_df = size_aware_join(
        membership.rows.dropna(subset="component").drop("first"),
        canonical_df,
        ["component"],
        "inner",
    )
    canonical_lookup_df = (
        membership.rows.filter("component IS NULL")
        .unionByName(connected_df)
        .drop("component")
    )
    return size_aware_join(hashed_df, canonical_lookup_df, ["fingerprint"], "inner")
