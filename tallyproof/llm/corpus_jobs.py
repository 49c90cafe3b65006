"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyproof.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    language_id,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
)
from tallyproof.llm.byte_bpe import Vocabulary
from tallyproof.llm.text_statistics import COUNTS
from tallyproof.llm.url_filter import ALLOW, BLOCK, UrlRule
from tallyproof.sources.store import open_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# A host with one of these words in its name is a blocked seed: gambling, pornography, drug spam and advertising.
BLOCKED_HOST_WORDS = (
    "bets betting casino poker adult porn xxx pills viagra spam ads adserver".split()
)
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_texts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of texts or pages, repartitioning it if it has too few partitions to use every core."""
    df = open_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's trust scores in the link graph."""
    pages = open_table(spark, data_dir, "pages")
    seeds = url_filter.find_seed_hosts(pages, URL_RULES, BLOCKED_HOST_WORDS)
    verdicts_df = url_filter.filter_urls(
        pages,
        URL_RULES,
        url_filter.propagate_trust(url_filter.build_host_graph(pages), seeds),
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and flag whether it passes the quality rules."""
    docs = read_texts(spark, data_dir, "documents")
    rules = quality_rules.fit_rules(docs, open_table(spark, data_dir, "labels"))
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id", *COUNTS, "base_failed", "kept", "rule_score"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents, with one fifth held out for evaluation.
    """
    docs = read_texts(spark, data_dir, "documents")
    model = language_id.fit_text_model(docs.filter(~_is_held_out()))
    page_langs_df = language_id.identify_page_languages(
        read_texts(spark, data_dir, "pages"), model
    )
    combined_df = page_langs_df.unionByName(
        language_id.identify_document_languages(docs, model), allowMissingColumns=True
    )
    return combined_df.select("doc_id", *page_langs_df.columns)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best match."""
    docs = read_texts(spark, data_dir, "documents")
    flagged_df = decontamination.find_leaks(
        docs, open_table(spark, data_dir, "benchmark")
    )
    summary_cols = {"n_items": size("leaks").cast("long"), "best": get("leaks", 0)}
    return flagged_df.withColumns(summary_cols).select(
        "doc_id", "contaminated", "n_items", "best.*"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without labels from the ``held_out`` fold."""
    docs = read_texts(spark, data_dir, "documents")
    is_held_out = _is_held_out()
    classifier = quality_classifier.fit_classifier(
        docs, open_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = quality_classifier.classify(docs, classifier, QUALITY_THRESHOLD)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_texts(spark, data_dir, "pages")
    extracted_df = html_extraction.extract_text(
        pages, html_extraction.learn_templates(pages)
    )
    return extracted_df.select("page_id", "url", "text", "n_chars", "n_template_blocks")


def encode_and_decode(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Tokenise and decode each document, returning checksums of both outputs for comparing runs."""
    tokenised_df = round_trip_with_checksums(
        read_texts(spark, data_dir, "documents"), Vocabulary.load(rank_file)
    )
    return tokenised_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def round_trip_with_checksums(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each text, and add ``ids_sha256`` and ``decoded_sha256``."""
    checksum_cols = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded_bytes", 256),
    }
    return byte_bpe.round_trip(docs, vocabulary).withColumns(checksum_cols)


def count_tokens(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with the quantile and truncated token total at each length."""
    return token_counts.length_histogram(
        read_texts(spark, data_dir, "documents"), Vocabulary.load(rank_file)
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate cluster."""
    clusters_df = simhash.find_near_duplicates(
        read_texts(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def find_secrets(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` is a checksum of only the known-pattern spans.
    """
    scanned_df = secret_scan.scan(
        read_texts(spark, data_dir, "documents"), Vocabulary.load(rank_file)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_SECRET_PATTERNS
        ),
        sha2(
            format_spans(filter_by_kind(*secret_scan.KNOWN_SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(secret_scan.RANDOM)).cast("long").alias("n_random"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
