"""Document quality rules: two fixed thresholds followed by boosted trees with monotonic constraints."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyproof.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from tallyproof.llm.text_statistics import (
    COUNTS,
    FEATURES,
    feature_matrix,
    labelled_sample,
    measure,
)
from tallyproof.llm.workers import add_columns, sanitize_text

# Monotonic constraints: the score is non-increasing (-1) or non-decreasing (1) in each feature.
DIRECTIONS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "digit_share": -1,
    "capital_word_share": -1,
    "top_word_share": -1,
    "stutter_share": -1,
    "repeat_pair_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "n_words": 1,
    "plain_word_share": 1,
    "distinct_word_share": 1,
}


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    monotonic_constraints: Mapping[str, int] = DIRECTIONS,
    params: BoostingParams = BoostingParams(trees=60, depth=3, learning_rate=0.2),
    max_training_rows: int = 30_000,
) -> BoostedTrees:
    """Train the rule model on at most ``max_training_rows`` documents using ``labels`` (``doc_id``, ``quality``).

    The score satisfies ``monotonic_constraints`` for all feature values, even outside the training range. Without
    usable labels, every score is 0.5, so only the fixed thresholds affect the result.
    """
    if unknown_features := monotonic_constraints.keys() - set(FEATURES):
        raise ValueError(f"Unknown features: {sorted(unknown_features)}")
    features, targets = labelled_sample(docs, labels, max_training_rows)
    return fit_boosted_trees(
        features,
        targets,
        params,
        [monotonic_constraints.get(name, 0) for name in FEATURES],
    )


def apply_rules(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the counts for each ``text`` (see :func:`measure`), ``rule_score``, ``base_failed`` and ``kept``.

    A text fails the base checks if it has fewer than ``min_words`` words (including null and empty texts) or more
    than ``max_repeat_percent`` of its words are in repeated n-grams. Other texts are marked ``kept`` if they score
    at least ``min_score``. Values equal to a threshold pass. Each row is evaluated independently on its full text,
    and existing columns with these names are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        statistics = measure(texts)
        return {
            **statistics,
            "rule_score": model.probability(feature_matrix(statistics)),
        }

    schema = ", ".join([*(f"{name} BIGINT" for name in COUNTS), "rule_score DOUBLE"])
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    flag_columns = {
        "base_failed": failed,
        "kept": ~failed & (col("rule_score") >= min_score),
    }
    return add_columns(docs, score_batch, schema, sanitize_text("text")).withColumns(
        flag_columns
    )
