"""Training data pipeline: quality filtering, near-deduplication, decontamination, secret redaction and tokenisation.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last return only the
document columns, preserving nulls. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyproof.llm import (
    corpus_jobs,
    decontamination,
    quality_rules,
    secret_scan,
    simhash,
)
from tallyproof.llm.byte_bpe import Vocabulary
from tallyproof.sources.scratch import staged
from tallyproof.sources.store import open_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules fitted on the labelled documents in ``sf_dir``. Null and empty texts are dropped."""
    rules = quality_rules.fit_rules(
        open_table(spark, sf_dir, "documents"), open_table(spark, sf_dir, "labels")
    )
    return quality_rules.apply_rules(docs, rules).filter("kept").select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. All texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs.select(COLUMNS), corpus_jobs.SHINGLE_WORDS, corpus_jobs.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = decontamination.find_leaks(
        docs, open_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Documents without secrets are unchanged."""
    n_chars = when(size("secrets") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    scanned_df = secret_scan.scan(docs, Vocabulary.load())
    return scanned_df.withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    ).select(COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, plus checksums of the ids and the decoded bytes. Null and empty texts produce no tokens."""
    tokenised_df = corpus_jobs.round_trip_with_checksums(docs, Vocabulary.load())
    return tokenised_df.select(
        *COLUMNS, "n_tokens", "token_ids", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the checkpoint directory."""
    docs = corpus_jobs.read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
