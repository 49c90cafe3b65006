"""Tests for byte-level BPE and token counts, using tiktoken as the reference implementation."""

import base64
import hashlib
import random
import struct
import sys

import pytest
import regex
import tiktoken

from tallyproof.llm import byte_bpe, corpus_jobs, token_counts
from tallyproof.llm.byte_bpe import Tokenizer, Vocabulary
from tallyproof.llm.pair_merging import merge_piece
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    results,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def build_reference_encoder(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_single_and_batch_encoding_match_tiktoken(vocabulary):
    rng = random.Random(4)
    reference_encode = build_reference_encoder(vocabulary)
    tokenizer = byte_bpe.tokenizer(vocabulary)
    alphabets = ["a", "ab", "etaoin", "01", "=-.", " \n", "é日😀 ", "aB1 '\ts \x1c"]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(140)))
        for alphabet in alphabets * 150
    ]
    assert tokenizer.encode(texts).to_pylist() == list(map(reference_encode, texts))
    assert [tokenizer.encode([text])[0].as_py() for text in texts[:40]] == list(
        map(reference_encode, texts[:40])
    )


def test_pretokenization_matches_tiktoken_for_all_letters_numbers_and_whitespace(
    vocabulary,
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # A contraction stays intact after a letter or number; after a symbol, its apostrophe is grouped with that symbol.
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    assert byte_bpe.tokenizer(vocabulary).encode(texts).to_pylist() == list(
        map(build_reference_encoder(vocabulary), texts)
    )


def test_ties_merge_leftmost_and_exact_vocabulary_matches_skip_merging():
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    assert merge_piece(b"aaa", {token: rank for rank, token in enumerate(tokens)}) == [
        256,
        97,
    ]
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    assert Tokenizer(Vocabulary(b"\n".join(lines))).encode(
        ["xyz", "aaa"]
    ).to_pylist() == [[257], [256, 97]]
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(Vocabulary(b"\n".join(lines[1:])))


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "one", generate_text(1, 400_000), "ab" * 20_000]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded_text"
    )
    reference_encode = build_reference_encoder(vocabulary)
    for row, text in zip(
        results(corpus_jobs.round_trip_with_checksums(docs_df, vocabulary)),
        texts,
        strict=True,
    ):
        token_ids = reference_encode(text or "")
        assert (row["token_ids"], row["n_tokens"], row["decoded_text"]) == (
            token_ids,
            len(token_ids),
            text or "",
        )
        assert (
            row["ids_sha256"]
            == hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest()
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )
    assert (
        corpus_jobs.round_trip_with_checksums(docs_df.limit(0), vocabulary).count() == 0
    )


def test_unknown_ids_and_invalid_utf8_decode_to_replacement_characters(
    spark, vocabulary
):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -5, 10**6]), (2, [127])],
        "doc_id int, token_ids array<int>",
    )
    assert [
        row["decoded_text"] for row in results(byte_bpe.decode(ids_df, vocabulary))
    ] == ["", "a���", "�"]
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        byte_bpe.decode(byte_bpe.encode(invalid_utf8_df, vocabulary), vocabulary)
        .first()
        .decoded_text
        == "a�"
    )


def test_histogram_statistics_match_per_document_token_counts(
    spark, vocabulary, large_scale_plans
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["one"] * 20,
        *(generate_text(seed, seed % 30) for seed in range(69)),
        generate_text(1, 50_000),
    ]
    lengths = sorted(
        map(
            len,
            map(build_reference_encoder(vocabulary), (text or "" for text in texts)),
        )
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_tokens", "n_documents"
    )
    histogram_df = token_counts.length_histogram(docs_df, vocabulary)
    buckets = results(histogram_df, "n_tokens")
    assert [
        bucket["n_tokens"] for bucket in buckets for _ in range(bucket["n_documents"])
    ] == lengths
    for bucket in buckets:
        assert bucket["truncated_tokens"] == sum(
            min(length, bucket["n_tokens"]) for length in lengths
        )
        assert (bucket["total_documents"], bucket["total_tokens"]) == (
            100,
            sum(lengths),
        )

    quantiles = dict(
        token_counts.length_quantiles(histogram_df, [0, 0.07, 0.5, 0.99, 1]).collect()
    )
    assert quantiles == {
        0: 0,
        0.07: lengths[6],
        0.5: lengths[49],
        0.99: lengths[98],
        1: lengths[99],
    }
    limits = [0, 1, 17, 1000, lengths[-1], 10**10]
    totals = results(
        token_counts.truncation_totals(histogram_df, limits), "context_limit"
    )
    for row, limit in zip(totals, limits, strict=True):
        assert row["truncated_tokens"] == sum(min(length, limit) for length in lengths)
        assert row["cut_documents"] == sum(length > limit for length in lengths)


def test_empty_input_returns_empty_histogram(spark, vocabulary):
    assert token_counts.length_histogram(documents(spark, []), vocabulary).count() == 0
