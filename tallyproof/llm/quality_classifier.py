"""Document quality classification using histogram-based boosted trees on text statistics."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyproof.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from tallyproof.llm.text_statistics import feature_matrix, labelled_sample, measure
from tallyproof.llm.workers import add_columns, sanitize_text


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_training_rows: int = 50_000,
) -> BoostedTrees:
    """Train a classifier on at most ``max_training_rows`` documents using ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored and conflicting labels are averaged. Without usable labels, every score is 0.5.
    """
    return fit_boosted_trees(*labelled_sample(docs, labels, max_training_rows), params)


def classify(
    docs: DataFrame, classifier: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability that ``text`` is high quality) and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the full text, so duplicate rows get the same score. Null and empty texts are scored
    as texts with no words. Existing columns with these names are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        return {"score": classifier.probability(feature_matrix(measure(texts)))}

    scored_df = add_columns(docs, score_batch, "score DOUBLE", sanitize_text("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
