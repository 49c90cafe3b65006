"""Compute exact token counts from a histogram of document lengths.

The corpus is tokenized once. Since n distinct lengths require at least n * (n - 1) / 2 tokens, the histogram is much
smaller than the corpus. Totals, quantiles and context-limit statistics are derived from its suffix sums.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit

from tallyproof.llm.byte_bpe import Vocabulary, tokenizer
from tallyproof.llm.workers import add_columns, sanitize_text
from tallyproof.operators.ordered import running_totals
from tallyproof.sources.scratch import snapshot


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the document count ``n_documents`` for each distinct token length ``n_tokens`` of the full ``text``.

    ``longer_documents`` and ``longer_tokens`` are totals over all greater lengths. ``quantile`` is the fraction of
    documents at or below this length, and ``truncated_tokens`` is how many of ``total_tokens`` remain after
    truncating all ``total_documents`` to it. Null and empty texts have length 0, duplicate rows are counted
    separately, and other columns are ignored. Empty input produces an empty histogram.
    """

    def count_tokens(texts: pa.Array) -> dict:
        return {
            "n_tokens": tokenizer(vocabulary).encode(texts.to_pylist()).value_lengths()
        }

    lengths_df = add_columns(
        docs.select("text"), count_tokens, "n_tokens BIGINT", sanitize_text("text")
    )
    metrics = {
        "documents": col("n_documents"),
        "tokens": col("n_tokens") * col("n_documents"),
    }
    histogram = snapshot(
        lengths_df.groupBy("n_tokens").agg(count("*").alias("n_documents")),
        **{
            f"total_{name}": coalesce(F.sum(metric), lit(0))
            for name, metric in metrics.items()
        },
    )
    return (
        running_totals(histogram.rows, [], [desc("n_tokens")], metrics)
        .withColumns(
            {f"longer_{name}": col(name) - metric for name, metric in metrics.items()}
        )
        .withColumns(
            {name: lit(total).cast("long") for name, total in histogram.figures.items()}
        )
        .withColumn(
            "quantile", expr("(total_documents - longer_documents) / total_documents")
        )
        .withColumn(
            "truncated_tokens",
            expr("total_tokens - longer_tokens + n_tokens * longer_documents"),
        )
        .drop(*metrics)
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``, 0 to 1), return the minimum ``n_tokens`` covering that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share", explode(lit(sorted(map(float, probabilities))).cast("array<double>"))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``cut_documents``, ``cut_tokens`` and the remaining ``truncated_tokens`` for each ``context_limit``.

    A limit need not match any document length. Documents exactly at the limit are not truncated.
    """
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(sorted(limits)).cast("array<bigint>"))
    )
    suffix_sums = "longer_documents + n_documents AS documents, longer_tokens + n_tokens * n_documents AS tokens"
    return (
        exploded_df.groupBy("context_limit", "total_tokens")
        .agg(
            expr(
                f"min(struct(n_tokens, {suffix_sums})) FILTER (WHERE n_tokens > context_limit) AS beyond"
            )
        )
        .withColumn(
            "cut_tokens",
            expr("coalesce(beyond.tokens - context_limit * beyond.documents, 0)"),
        )
        .selectExpr(
            "context_limit",
            "coalesce(beyond.documents, 0) AS cut_documents",
            "cut_tokens",
            "total_tokens - cut_tokens AS truncated_tokens",
        )
    )
