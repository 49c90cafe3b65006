"""Tests for text statistics, boosted trees, the quality rules and the quality classifier."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyproof.llm import corpus_jobs, quality_classifier, quality_rules
from tallyproof.llm.boosting import BoostingParams, fit_boosted_trees
from tallyproof.llm.text_statistics import COUNTS, FEATURES, labelled_sample, measure
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    results,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def generate_low_quality_text(seed):
    return "!! ".join(generate_text(seed, 80).upper().split())


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (
            generate_low_quality_text(seed)
            if seed % 4 == 0
            else generate_text(seed, 20 + seed)
        )
        for seed in range(120)
    ]
    return documents(spark, texts), spark.createDataFrame(
        [(seed, int(seed % 4 > 0)) for seed in range(120)], LABEL_SCHEMA
    )


def test_statistics_match_reference_and_are_independent_of_batching():
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "a\n", "é\t"], [9, 2, 1, 1], k=rng.randrange(60))
        )
        for _ in range(300)
    ]
    batch_stats = measure(pa.array(["skipped", *texts])[1:])
    for i, text in enumerate(texts):
        single_stats = measure(pa.array([text]))
        assert [batch_stats[name][i] for name in COUNTS] == reference_counts(text)
        assert [batch_stats[name][i] for name in FEATURES] == [
            single_stats[name][0] for name in FEATURES
        ]


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(2).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(
        features[:1500], labels[:1500] * 1.0, BoostingParams(trees=30)
    )

    def traverse_tree(row, node):
        while model.left[node] != node:
            node = model.left[node] + (row[model.feature[node]] > model.threshold[node])
        return model.value[node]

    margins = np.array(
        [
            model.bias + sum(traverse_tree(row, root) for root in model.roots)
            for row in features[1500:]
        ]
    )
    assert model.probability(features[1500:]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert ((margins > 0) == labels[1500:]).mean() > 0.97


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(3)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 3
    labels = (signal > rng.normal(0, 0.2, 3000)) * 1.0

    def compute_deltas(model, feature):
        sweep = np.repeat(features[:50], 60, axis=0)
        sweep[:, feature] = np.tile(np.linspace(-0.1, 1.1, 60), 50)
        return np.diff(model.probability(sweep).reshape(50, 60))

    constrained, unconstrained = (
        fit_boosted_trees(features, labels, BoostingParams(trees=30), constraints)
        for constraints in ([1, -1, 0], None)
    )
    assert (
        compute_deltas(constrained, 0).min() >= 0 < compute_deltas(constrained, 0).max()
        and compute_deltas(constrained, 1).max() <= 0
    )
    assert (
        compute_deltas(constrained, 2).min() < 0 < compute_deltas(constrained, 2).max()
        and compute_deltas(unconstrained, 0).min() < 0
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, training):
    docs, labels = training
    first, second = (
        labelled_sample(df, labels, 25)
        for df in (docs, docs.union(docs).repartition(3))
    )
    assert first[0].shape == (25, len(FEATURES)) and all(
        map(np.array_equal, first, second)
    )
    edge_case_labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 7), (999, 1)], LABEL_SCHEMA
    )
    assert labelled_sample(docs, edge_case_labels, 25)[1].tolist() == [0.5]


def test_rules_handle_edge_cases_and_use_inclusive_thresholds(spark, training):
    rules = quality_rules.fit_rules(*training)
    repeated_text = generate_text(7, 15)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        *(
            f"{repeated_text} {generate_text(8, n_words)} {repeated_text}"
            for n_words in (69, 70)
        ),
    ]
    texts = [
        *boundary_texts,
        generate_low_quality_text(500),
        generate_text(501, 90),
        generate_text(501, 90),
        generate_text(502, 400_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "N_WORDS", "rule_score"
    )
    rows = results(quality_rules.apply_rules(docs, rules))
    assert [[row[name] for name in COUNTS] for row in rows] == [
        reference_counts(text or "") for text in texts
    ]
    assert [row["base_failed"] for row in rows[:4]] == [True, False, True, False]
    assert [row["kept"] for row in rows[4:]] == [False, True, True, True] + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert {(row["_computed"], row["odd.name"]) for row in rows} == {("clash", "clash")}
    assert quality_rules.apply_rules(docs.limit(0), rules).count() == 0


def test_classifier_scores_edge_case_texts(spark, training):
    texts = [
        generate_low_quality_text(500),
        generate_text(501, 90),
        generate_text(501, 90),
        generate_text(502, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    rows = results(
        quality_classifier.classify(docs, quality_classifier.fit_classifier(*training))
    )
    assert [row["predicted"] for row in rows[:4]] == [0, 1, 1, 1]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert rows[1]["score"] == rows[2]["score"] and rows[4]["score"] == rows[5]["score"]


def test_scores_equal_threshold_when_training_set_is_empty(spark, training):
    docs, labels = training
    classifier = quality_classifier.fit_classifier(docs.limit(0), labels)
    assert set(
        quality_classifier.classify(docs, classifier)
        .select("score", "predicted")
        .collect()
    ) == {(0.5, 1)}
    assert quality_classifier.classify(docs.limit(0), classifier).count() == 0


def test_predicts_held_out_labels_without_label_leakage(spark, medium_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    rows = results(corpus_jobs.score_quality(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        > 0.95
    )

    flipped = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert results(corpus_jobs.score_quality(spark, str(tmp_path))) == rows
