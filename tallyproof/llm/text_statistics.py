"""Compute language-independent text quality features and build labelled training samples."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallyproof.llm.words import TextBytes, Words, count_between, split_on_whitespace
from tallyproof.llm.workers import add_columns, sanitize_text
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "symbols_per_word",
    "exclamations_per_word",
    "stops_per_word",
    "digit_share",
    "capital_word_share",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeat_pair_share",
    "repeat_word_share",
    "dup_line_share",
)

_SYMBOLS = b"#*$%&|<>"
_SHORT_WORD_CHARS = 3
_REPEAT_WINDOW = 8


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``COUNTS`` and ``FEATURES`` for each text.

    Words are split on ASCII whitespace, and all values are 0 for a text with no words. ``word_chars`` counts the
    code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than
    once in the text. All counts are exact.
    """
    text_bytes = TextBytes.of(texts)
    words = split_on_whitespace(text_bytes)
    n_words = np.diff(words.bounds)
    per_word = 1 / np.maximum(n_words, 1)

    def compute_word_share(vocabulary_mask: pa.Array) -> np.ndarray:
        return (
            count_between(
                vocabulary_mask.to_numpy(zero_copy_only=False)[words.ids], words.bounds
            )
            * per_word
        )

    word_lengths = pc.utf8_length(words.vocabulary)
    word_chars = np.diff(
        np.append(0, np.cumsum(word_lengths.to_numpy()[words.ids]))[words.bounds]
    )
    n_symbols = text_bytes.count(_SYMBOLS)
    n_lines, n_dup_lines = _count_lines(texts)
    repeat_counts = _count_repeats(words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeat_counts["repeat_word"],
        "mean_word_length": word_chars * per_word,
        "words_per_line": n_words / np.maximum(n_lines, 1),
        "symbols_per_word": n_symbols * per_word,
        "exclamations_per_word": text_bytes.count(b"!?") * per_word,
        "stops_per_word": text_bytes.count(b".,;:") * per_word,
        "digit_share": text_bytes.count(string.digits.encode())
        / np.maximum(word_chars, 1),
        "capital_word_share": compute_word_share(pc.utf8_is_upper(words.vocabulary)),
        "short_word_share": compute_word_share(
            pc.less_equal(word_lengths, _SHORT_WORD_CHARS)
        ),
        "plain_word_share": compute_word_share(
            pc.utf8_is_alpha(pc.ascii_trim(words.vocabulary, ".,;:\"'()"))
        ),
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        **{
            f"{name}_share": counts * per_word for name, counts in repeat_counts.items()
        },
    }


def feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [np.asarray(statistics[name], np.float64) for name in FEATURES]
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and 0/1 labels for at most ``max_rows`` documents, sampled by hash in deterministic order.

    ``labels`` has columns ``doc_id`` and ``quality``. Null ids and labels other than 0 and 1 are ignored, and
    conflicting labels are averaged. Rows are deduplicated by id and text.
    """
    valid_labels = labels.filter(col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(avg(col("quality").cast("double")).alias("label"))
    labelled_ids = snapshot(
        size_aware_join(
            docs.select("doc_id"), valid_labels, ["doc_id"], "inner"
        ).distinct()
    )
    # Downsample first so that the sort only processes a small multiple of max_rows.
    downsampled_df = labelled_ids.rows.filter(
        xxhash64("doc_id") % max(labelled_ids.row_count // (2 * max_rows), 1) == 0
    )
    selected_df = downsampled_df.orderBy(xxhash64("doc_id")).limit(max_rows)

    texts_df = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(selected_df), "doc_id"
    )
    features_df = add_columns(
        texts_df, measure, ", ".join(f"{name} DOUBLE" for name in FEATURES), col("text")
    )
    features_df = features_df.select(
        xxhash64("doc_id", "text").alias("draw"), "label", *FEATURES
    ).distinct()
    sample = features_df.orderBy("draw").limit(max_rows).toArrow()
    return (
        feature_matrix({name: sample[name].to_numpy() for name in FEATURES}),
        sample["label"].to_numpy(),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines_by_text).to_numpy()
    )[has_word]
    _, first_indices = np.unique(
        text_ids * len(lines) + _number(lines)[has_word], return_index=True
    )
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(text_ids[first_indices], minlength=len(texts))


def _count_repeats(words: Words) -> dict[str, np.ndarray]:
    """Count repeated n-grams by prefix doubling. An n-gram repeats only if both halves do, which prunes most starts."""
    n_words = len(words.ids)
    n_texts = len(words.bounds) - 1
    text_ids = np.repeat(np.arange(n_texts), np.diff(words.bounds))
    ngram_ids = _number(text_ids * len(words.vocabulary) + words.ids)
    term_counts = np.bincount(ngram_ids)
    term_text_ids = np.zeros(len(term_counts), np.int64)
    term_text_ids[ngram_ids] = text_ids
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)
    consecutive_repeats = count_between(ngram_ids[1:] == ngram_ids[:-1], words.bounds)

    starts = np.flatnonzero(term_counts[ngram_ids] > 1)
    ngram_ids = ngram_ids[starts]
    width = 1
    coverage = {}
    while width < _REPEAT_WINDOW:
        ngram_at = np.full(n_words + width, -1)
        ngram_at[starts] = ngram_ids
        starts = starts[
            (ngram_at[starts + width] >= 0)
            & (starts + width < words.bounds[text_ids[starts] + 1])
        ]
        ngram_ids = _number(ngram_at[starts] * n_words + ngram_at[starts + width])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        width = 2 * width
        newly_covered = np.minimum(np.diff(starts, append=n_words), width)
        coverage[width] = np.bincount(text_ids[starts], newly_covered, n_texts).astype(
            np.int64
        )
    return {
        "distinct_word": np.bincount(term_text_ids, minlength=n_texts),
        "top_word": max_term_counts,
        "stutter": consecutive_repeats,
        "repeat_pair": coverage[2],
        "repeat_word": coverage[_REPEAT_WINDOW],
    }


def _number(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer ids."""
    return pc.dictionary_encode(values).indices.to_numpy()
