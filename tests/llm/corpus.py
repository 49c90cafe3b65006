"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()
_STOP_WORDS = "the of and to in a is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÀÉ İi ǅ straße no break\x1c\x85 here\x00too",
    "😀 日本語のテキスト 👨‍👩‍👧 é",
    "line\nline\n\n \n \nline\r\nline \nline",
    "a " * 9,
    "# * $ % & | < > ## <|endoftext|> it's we'll   spaced   \n\n out  ",
]


def generate_text(seed, n_words):
    """Generate synthetic text with punctuation, line breaks and about one third stop words."""
    rng = random.Random(seed)

    def generate_word():
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def documents(spark, texts):
    """Create a DataFrame from texts, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def pages(spark, rows):
    """Create a DataFrame from ``(url, html)`` pairs, using each pair's index as its ``page_id``."""
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], PAGE_SCHEMA
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "_computed", "odd.name"))
    )


def results(df, key="doc_id"):
    """Collect the rows as dictionaries, sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()
