"""Tests for language identification. All pages and hosts are synthetic."""

import html

import pytest
from pyspark.sql.functions import col

from tallyproof.llm import language_id
from tallyproof.llm.addresses import extract_registered_domain, extract_tld
from tests.llm.corpus import DOCUMENT_SCHEMA, pages, results, with_conflicting_columns

SAMPLES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft durch die straße",
    "en": "the quick brown fox jumps over the lazy dog and runs through the street",
    "fr": "le renard brun rapide saute par-dessus le chien paresseux et court dans la rue",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    incomplete_rows = [(None, "unlabelled"), ("", "unlabelled"), ("en", None)]
    return language_id.fit_text_model(
        spark.createDataFrame([*SAMPLES.items(), *incomplete_rows], LABELLED_SCHEMA)
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    known_pages = [
        ("http://www.paris.test/", SAMPLES["fr"]),
        ("http://berlin.paris.test/", SAMPLES["de"]),
    ]
    known_pages = (
        [known_pages[0]] * 30
        + [known_pages[1]] * 10
        + [("http://big.test/", SAMPLES["en"])] * 60
    )
    cases = [
        (
            "http://www.paris.test/",
            f'<html lang="fr">{SAMPLES["de"]} ' + "<p>der hund</p>" * 30_000,
            "de",
        ),
        ("http://new.test/", '<HTML LANG="de-AT">42', "de"),
        ("http://new.test/", '<meta content="fr" http-equiv="Content-Language">', "fr"),
        ("http://berlin.paris.test/", "", "de"),
        ("http://shop.paris.test/", None, "fr"),
        ("http://unseen.de/", '<html lang="xx">', "de"),
        (None, None, "en"),
    ]
    crawl = with_conflicting_columns(
        pages(spark, [case[:2] for case in cases] + known_pages),
        "lang",
        "host",
        "vote",
        "confidence",
    )
    rows = results(language_id.identify_page_languages(crawl, model), "page_id")
    assert [row["lang"] for row in rows] == [case[2] for case in cases] + [
        "fr"
    ] * 30 + ["de"] * 10 + ["en"] * 60
    assert [rows[0][name] for name in ("text_lang", "declared_lang", "host_lang")] == [
        "de",
        "fr",
        "fr",
    ]
    assert rows[6]["text_lang"] is None and rows[6]["confidence"] == pytest.approx(
        61 / 104
    )


def test_document_without_letters_falls_back_to_source_language(spark, model):
    rows = [
        (None, "novels"),
        ("", None),
        *[(SAMPLES["fr"], "novels")] * 9,
        *[(SAMPLES["en"], "news")] * 12,
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        f"{DOCUMENT_SCHEMA}, source string",
    )
    predictions = results(
        language_id.identify_document_languages(
            with_conflicting_columns(docs, "lang", "host"), model
        )
    )
    assert [row["lang"] for row in predictions] == ["fr", "en"] + ["fr"] * 9 + [
        "en"
    ] * 12


def test_handles_ties_and_empty_tables(spark, model):
    tied = language_id.identify_page_languages(
        pages(spark, [(None, None)]), model
    ).first()
    assert (tied.lang, tied.confidence) == ("de", pytest.approx(1 / 3))
    assert language_id.identify_page_languages(pages(spark, []), model).count() == 0
    untrained = language_id.fit_text_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        language_id.identify_page_languages(
            pages(spark, [("http://a.de/", "text")]), untrained
        )
        .first()
        .lang
        == "und"
    )


def test_extracts_registered_domain_and_tld_from_host(spark):
    hosts = spark.createDataFrame(
        [("me@a.b.co.uk:80",), ("a.b.de.",), ("local",), ("",)], "host string"
    )
    parts = hosts.select(
        extract_registered_domain(col("host")), extract_tld(col("host"))
    ).collect()
    assert parts == [("b.co.uk", "uk"), ("b.de", "de"), ("local", "local"), ("", "")]


def test_identifies_held_out_documents_despite_wrong_declared_language(
    spark, medium_dir
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = docs.filter("doc_id % 3 = 0").collect()
    crawl = pages(
        spark,
        [
            ("http://a.test/", f'<html lang="en"><p>{html.escape(doc.text)}')
            for doc in held_out
        ],
    )
    rows = results(
        language_id.identify_page_languages(
            crawl, language_id.fit_text_model(docs.filter("doc_id % 3 > 0"))
        ),
        "page_id",
    )
    assert sum(
        row["lang"] == doc.lang for row, doc in zip(rows, held_out, strict=True)
    ) > 0.97 * len(held_out)
