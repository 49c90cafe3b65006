"""Main text extraction from web pages, using per-site templates learned from recurring DOM subtrees."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, when
from xxhash import xxh3_64_intdigest

from tallyproof.llm.addresses import extract_host
from tallyproof.llm.html_page import BLOCK_TAGS, Page
from tallyproof.llm.main_text import extract_main_text
from tallyproof.llm.workers import add_columns, sanitize_text
from tallyproof.operators.frames import unique_column_name
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import checkpoint_dataframe

# Sentinel digest emitted for every page, so its count is the host's page count.
_ANY_PAGE = -1
# Smoothing term added to each host's page count, so that chance matches among a few pages do not form a template.
_UNCERTAINTY_FACTOR = 2


def learn_templates(
    pages: DataFrame,
    min_pages: int = 3,
    fixed_share: float = 0.6,
    rotating_share: float = 0.01,
) -> DataFrame:
    """Return, for each ``host``, the digests of block-level subtrees that occur on at least ``min_pages`` pages.

    Subtrees on at least ``fixed_share`` of the pages are ``fixed`` (e.g. a menu). Others on at least
    ``rotating_share`` are ``rotating`` (e.g. one of several ads). Each list is therefore bounded by ``1 / share``
    times the average number of subtrees per page, regardless of host size. Pages are deduplicated by article text,
    so a duplicated article is never mistaken for a template. Pages without a host are ignored.
    """

    def fingerprint_pages(html_batch: pa.Array) -> dict:
        article_digests, subtree_digests = [], []
        for page in map(Page, html_batch.to_pylist()):
            article_digests.append(xxh3_64_intdigest(extract_main_text(page)[0]) >> 1)
            subtree_digests.append(
                sorted(
                    {
                        _ANY_PAGE,
                        *(
                            element.digest
                            for element in page.elements
                            if element.tag in BLOCK_TAGS
                        ),
                    }
                )
            )
        return {"article": article_digests, "subtrees": subtree_digests}

    with_host = pages.select(extract_host(col("url")).alias("host"), "html").filter(
        "host <> ''"
    )
    fingerprinted = add_columns(
        with_host,
        fingerprint_pages,
        "article BIGINT, subtrees ARRAY<BIGINT>",
        sanitize_text("html"),
    )
    deduplicated = fingerprinted.groupBy("host", "article").agg(
        F.min("subtrees").alias("subtrees")
    )
    counts = (
        deduplicated.select("host", explode("subtrees").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    recurring = checkpoint_dataframe(counts.filter(col("count") >= min_pages))
    page_counts = recurring.filter(col("digest") == _ANY_PAGE).select(
        "host", col("count").alias("pages")
    )
    share = col("count") / (col("pages") + _UNCERTAINTY_FACTOR)
    return (
        size_aware_join(
            recurring.filter(col("digest") != _ANY_PAGE), page_counts, ["host"], "inner"
        )
        .filter(share >= min(rotating_share, fixed_share))
        .groupBy("host")
        .agg(
            collect_list(when(share >= fixed_share, col("digest"))).alias("fixed"),
            collect_list(when(share < fixed_share, col("digest"))).alias("rotating"),
        )
    )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's main ``text``, its length ``n_chars``, and the ``n_template_blocks`` removed from ``html``.

    The host's template is removed first, followed by boilerplate and user comments detected from markup or link
    density, which need not recur. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines. Pages that are null, empty or have no article produce an empty string. Pages are
    parsed in full, however large, deeply nested or malformed. Existing columns with these three names are overwritten.
    """

    def extract_batch(html_batch: pa.Array, *digest_arrays: pa.Array) -> dict:
        fixed, rotating = (
            array.fill_null([]).to_numpy(zero_copy_only=False)
            for array in digest_arrays
        )
        results = [
            extract_main_text(
                Page(html), set(fixed_digests.tolist()), set(rotating_digests.tolist())
            )
            for html, fixed_digests, rotating_digests in zip(
                html_batch.to_pylist(), fixed, rotating
            )
        ]
        texts = [text for text, _ in results]
        removed_counts = [count for _, count in results]
        return {
            "text": texts,
            "n_chars": list(map(len, texts)),
            "n_template_blocks": removed_counts,
        }

    host_col, *digest_cols = temp_cols = [
        unique_column_name(pages, name) for name in ("_host", "_fixed", "_rotating")
    ]
    host_templates = templates.select("host", "fixed", "rotating").toDF(*temp_cols)
    joined = size_aware_join(
        pages.withColumn(host_col, extract_host(col("url"))), host_templates, [host_col]
    )
    schema = "text STRING, n_chars BIGINT, n_template_blocks BIGINT"
    return add_columns(
        joined, extract_batch, schema, sanitize_text("html"), *map(col, digest_cols)
    ).drop(*temp_cols)
