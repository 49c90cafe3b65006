"""Tests for benchmark decontamination. The benchmark items and their paraphrases are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyproof.llm import latent_space
from tallyproof.llm.decontamination import LeakSearchConfig, align, find_leaks
from tallyproof.llm.latent_space import Passages
from tallyproof.llm.words import TextBytes, split_on_non_alphanumeric
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    results,
    with_conflicting_columns,
)
from tests.support.spark_tools import scans_of

ITEM_SCHEMA = "item_id bigint, text string, answer string"


def replace_content_words(text, interval):
    """Replace one in every ``interval`` content words (words longer than five characters)."""
    counter = itertools.count()
    return " ".join(
        "other" if len(word) > 5 and next(counter) % interval == 1 else word
        for word in text.split()
    )


def test_words_are_split_at_any_punctuation():
    words = split_on_non_alphanumeric(
        TextBytes.of(pa.array(["«Café»—it’s 42", "x日本。y"]))
    )
    assert words.vocabulary.take(words.ids).to_pylist() == [
        "Café",
        "it",
        "s",
        "42",
        "x",
        "日",
        "本",
        "y",
    ]


def test_word_hashes_are_case_insensitive_and_otherwise_distinct():
    permuted = [
        "".join(parts)
        for parts in itertools.product(["aaaaaaaa", "bbbbbbbb", "aaaaaaab"], repeat=3)
    ]
    words = [
        "café",
        "cafe",
        "слово",
        "straße",
        *("a" * size for size in range(1, 24)),
        *permuted,
        "z" * 100_000,
    ]
    words += sorted(
        set(generate_text(1, 20_000).replace(",", "").replace(".", "").split()) - {"a"}
    )
    text = " — ".join(words)
    upper_text = f"«{text.upper()}".replace(
        "STRASSE", "STRA\N{LATIN CAPITAL LETTER SHARP S}E"
    )
    hashes, upper_hashes = np.split(
        Passages.of(pa.array([text, "", "—", upper_text])).hashes, 2
    )
    assert hashes.tolist() == upper_hashes.tolist() and len(set(hashes)) == len(words)


def test_idf_counts_each_term_once_per_passage(spark):
    weights = latent_space.fit_term_weights(
        documents(spark, ["red " * 48, "Red blue blue", "green", None])
    )
    terms = latent_space.hashes_to_terms(
        Passages.of(pa.array(["red blue absent"])).hashes
    )
    assert weights.n_passages == 4
    assert weights.idf[terms] == pytest.approx(np.log1p([5 / 4, 5 / 2, 5 / 1]))


def test_alignment_matches_dynamic_programming_reference():
    rng = np.random.default_rng(6)
    for _ in range(50):
        query, weights, target = (
            rng.integers(0, 4, 12),
            rng.random(12),
            rng.integers(0, 4, 20),
        )
        dp = np.zeros((13, 21))
        for row, column in np.ndindex(12, 20):
            match_score = dp[row, column] + weights[row] * (
                query[row] == target[column]
            )
            dp[row + 1, column + 1] = max(
                match_score, dp[row, column + 1], dp[row + 1, column]
            )
        query_text, target_text = (
            "".join(map(str, sequence)) for sequence in (query, target)
        )
        longest_run = max(
            end - start
            for start, end in np.ndindex(13, 13)
            if query_text[start:end] in target_text
        )
        prefix_scores, run_length, end = align(query, weights, target)
        assert (
            prefix_scores == pytest.approx(dp[:, -1])
            and run_length == longest_run
            and target_text[end - run_length : end] in query_text
        )


def test_distributed_svd_approximates_exact_svd(spark):
    texts = [generate_text(seed, 10 + seed) for seed in range(80)]
    items = [generate_text(seed, 30) for seed in range(70, 110)]
    corpus, queries = (Passages.of(pa.array(part)) for part in (texts, items))
    weights = latent_space.fit_term_weights(documents(spark, texts))
    _, space = latent_space.fit_latent_spaces(
        documents(spark, texts), weights, [corpus, queries], rank=20, passes=3
    )

    def build_tfidf_matrix(passages):
        terms, columns = np.unique(passages.terms(), return_inverse=True)
        vectors = (
            np.array([np.bincount(row, minlength=len(terms)) for row in columns])
            * weights.idf[terms]
        )
        matrix = np.zeros((len(vectors), len(space.basis)))
        matrix[:, space.column[terms]] = vectors / np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        matrix[:, 0] = 0
        return matrix

    assert weights.n_passages == len(corpus.first)
    assert space.embed(corpus) == pytest.approx(
        build_tfidf_matrix(corpus) @ space.basis, abs=1e-5
    )
    stacked = np.vstack(
        [
            build_tfidf_matrix(part) / len(part.first) ** 0.5
            for part in (corpus, queries)
        ]
    )
    exact_energy = (np.linalg.svdvals(stacked)[:20] ** 2).sum()
    assert (
        0.93 * exact_energy
        < ((stacked @ space.basis) ** 2).sum()
        < 1.0001 * exact_energy
    )


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(block_bytes=700),
        LeakSearchConfig(block_bytes=700, blocks_per_pass=1),
    ],
    ids=["one block", "two blocks together", "two blocks in turn"],
)
def test_detects_each_leak_type_without_false_positives(spark, search):
    copied, paraphrased, quoted, question = (
        generate_text(seed, 40) for seed in range(1000, 1004)
    )
    items = [
        (1, copied, None),
        (1, copied, None),
        (2, paraphrased, ""),
        (3, quoted, None),
        (4, question, "Forty-two"),
    ]
    partial_question = replace_content_words(question, 2)
    leaks = [
        copied.upper().replace(" ", " — "),
        replace_content_words(paraphrased, 5),
        " ".join(quoted.split()[9:22]),
    ]
    leaks.append(f"{partial_question}? forty two")
    negatives = [
        f"{partial_question}? two forty",
        " ".join(quoted.split()[9:19]),
        " ".join(reversed(paraphrased.split())),
    ]
    texts = [
        f"É {generate_text(i, 100)} {snippet} {generate_text(50 + i, 77)}"
        for i, snippet in enumerate(leaks + negatives)
    ]
    texts += [f"{generate_text(9, 400_000)} {copied}", texts[0], *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts), "leaks", "contaminated", "_digest"
    )
    rows = results(
        find_leaks(
            docs,
            spark.createDataFrame(
                [*items, (5, None, None), (None, "?", "")], ITEM_SCHEMA
            ),
            search,
        )
    )

    expected = [
        [(1, "copy")],
        [(2, "paraphrase")],
        [(3, "excerpt")],
        [(4, "answer")],
        [],
        [],
        [],
    ]
    expected += [[(1, "copy")]] * 2 + [[]] * len(EDGE_CASE_TEXTS)
    assert [
        [(leak["item_id"], leak["evidence"]) for leak in row["leaks"]] for row in rows
    ] == expected
    assert [row["contaminated"] for row in rows] == list(map(bool, expected))
    assert texts[0][rows[0]["leaks"][0]["start"] : rows[0]["leaks"][0]["end"]] == leaks[
        0
    ].rstrip(".,")


def test_multiple_blocks_share_three_corpus_scans(spark, tmp_path):
    items = [(seed, generate_text(seed, 40), None) for seed in range(6)]
    documents(spark, [text for _, text, _ in items]).write.parquet(
        f"{tmp_path}/texts.parquet"
    )
    docs = spark.read.parquet(f"{tmp_path}/texts.parquet")
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    with scans_of(spark, "texts.parquet") as scans:
        rows = results(find_leaks(docs, benchmark, LeakSearchConfig(block_bytes=300)))
    assert [[leak["item_id"] for leak in row["leaks"]] for row in rows] == [
        [0],
        [1],
        [2],
        [3],
        [4],
        [5],
    ]
    assert scans == [6, 6, 6]


def test_empty_inputs_produce_no_leaks(spark):
    docs = documents(spark, [generate_text(1, 30)])
    benchmark = spark.createDataFrame([(1, generate_text(1, 30), None)], ITEM_SCHEMA)
    assert find_leaks(docs, benchmark.limit(0)).select("contaminated").collect() == [
        (False,)
    ]
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_low_rank_retrieval_approximates_brute_force_search(spark, medium_dir):
    rng = random.Random(7)
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    for doc_id in range(300):
        words = texts[doc_id].split()
        item = rng.choice(items).split()
        insert_at = rng.randrange(len(words))
        start = rng.randrange(len(item) - 12)
        texts[doc_id] = " ".join(
            words[:insert_at] + item[start : start + 13] + words[insert_at:]
        )

    def extract_ngrams(text):
        word_hashes = Passages.of(pa.array([text])).hashes.tolist()
        return set(zip(*(word_hashes[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if extract_ngrams(text) & benchmark_ngrams
    }
    result = find_leaks(
        documents(spark, texts),
        spark.read.parquet(f"{medium_dir}/benchmark.parquet"),
        LeakSearchConfig(rank=32),
    )
    flagged = {
        row.doc_id for row in result.filter("contaminated").select("doc_id").collect()
    }
    assert flagged <= expected and len(flagged) >= 0.95 * len(expected) >= 280
