"""Tests for the corpus pipeline. The texts and the password are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, results, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = generate_text(900, 30)
SECRET_TEXT = f"{generate_text(901, 80)} password: correct-horse-9"


def make_document(doc_id, text):
    return doc_id, text, "en", "web", len(text)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    clean = [generate_text(seed, 60 + seed) for seed in range(40)]
    low_quality = [" ### ".join(generate_text(seed, 50).split()) for seed in range(9)]
    other_rejects = [
        "too short",
        clean[0],
        clean[1].replace("the", "The"),
        f"{generate_text(902, 99)} {ITEM}",
    ]
    rows = [
        make_document(*row)
        for row in enumerate([*clean, SECRET_TEXT, *low_quality, *other_rejects])
    ]
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "labels": spark.range(0, 50, 2).selectExpr(
            "id AS doc_id", "int(id <= 40) AS quality"
        ),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_only_clean_documents_are_tokenized(spark, data_dir):
    rows = results(corpus_pipeline.run(spark, data_dir))
    texts = [
        *(generate_text(seed, 60 + seed) for seed in range(40)),
        f"{generate_text(901, 80)} password: [SECRET]",
    ]
    assert [tuple(row.values())[:5] for row in rows] == [
        make_document(*row) for row in enumerate(texts)
    ]
    assert [row["decoded_sha256"] for row in rows] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4, None]),
        ("secret_scan", [1, 2, 3, 3, 4, None]),
        ("byte_bpe", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 70)),
        (3, generate_text(3, 70)),
        (4, generate_text(4, 50_000)),
        (None, generate_text(5, 70)),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(docs, "kept", "leaks", "secrets", "token_ids")
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, data_dir)
    expected = [(doc_id, dict(texts)[doc_id], None, None, None) for doc_id in kept]
    assert [tuple(row.values())[:5] for row in results(result)] == expected
    assert name == "byte_bpe" or result.dtypes == docs.dtypes[:5]
    assert stage(spark, docs.limit(0), data_dir).count() == 0
