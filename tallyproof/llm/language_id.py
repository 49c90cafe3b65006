"""Bayesian language identification for web pages and documents, based on their text, markup and URL.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

Only the text model needs labelled data. Its predictions are aggregated over the crawl as soft votes, to estimate the
reliability of language declarations and each host's language distribution. Priors are hierarchical: a host's is
smoothed towards its domain's, the domain's towards its TLD's, and the TLD's towards the crawl-wide distribution and
the primary language of its country.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from tallyproof.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_tld,
)
from tallyproof.llm.html_page import Page
from tallyproof.llm.main_text import extract_main_text
from tallyproof.llm.words import TextBytes
from tallyproof.llm.workers import add_columns, sum_over_texts, sanitize_text
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import checkpoint_dataframe, staged

UNDETERMINED = "und"
# Primary language of selected country-code TLDs.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), "en"),
    **dict.fromkeys(("ar", "cl", "es", "mx", "pe"), "es"),
    **dict.fromkeys(("at", "de"), "de"),
    **dict.fromkeys(("br", "pt"), "pt"),
    **dict.fromkeys(("cn", "tw"), "zh"),
    **{
        tld: tld
        for tld in (
            "bg",
            "fi",
            "fr",
            "hu",
            "id",
            "it",
            "nl",
            "no",
            "pl",
            "ro",
            "ru",
            "th",
            "tr",
        )
    },
    **{
        "cz": "cs",
        "dk": "da",
        "gr": "el",
        "jp": "ja",
        "kr": "ko",
        "se": "sv",
        "ua": "uk",
        "vn": "vi",
    },
}

_BUCKET_BITS = 16
_HASH_MULTIPLIER = np.uint32(2654435761)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_BLANK_TRIGRAM = int.from_bytes(b"   ")
# Each byte appears in three overlapping trigrams, so down-weight them to avoid triple-counting evidence.
_TRIGRAM_WEIGHT = 1 / 3
# Uniform smoothing weight, so that a single unseen trigram cannot rule out a language.
_NOISE = 0.01
# Prior reliability of a language declaration or country-code TLD, before observing the crawl.
_CUE_RELIABILITY = 0.8
_LANG_DECLARATION_PATTERNS = (
    re.compile(
        r"""<html\b[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
        re.IGNORECASE,
    ),
    re.compile(
        r"""<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})\b""",
        re.IGNORECASE,
    ),
)
_PRIOR_LEVELS = ("suffix", "domain", "host")
_PAGE_EVIDENCE_FIELDS = (
    "log_likelihoods ARRAY<DOUBLE>, vote ARRAY<DOUBLE>, declared_lang STRING, claim INT"
)
_RESULT_COLUMNS = (
    "host",
    "lang",
    "confidence",
    "text_lang",
    "declared_lang",
    "host_lang",
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed byte trigrams, with one row of log probabilities per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) matrix, shifted so each row's maximum is 0. Texts with no letters get all 0s."""
        text_indices, buckets = _hash_trigrams(texts)
        scores = np.column_stack(
            [
                np.bincount(text_indices, row[buckets], len(texts))
                for row in self.log_probabilities
            ]
        )
        return (scores - scores.max(axis=1, keepdims=True)) * _TRIGRAM_WEIGHT


def fit_text_model(docs: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a trigram model on every ``text`` with a ``lang`` label. With no labels, the only language is ``und``.

    ``max_languages`` caps the model size, at 256 kB per language. More distinct labels raise ``ValueError``.
    """
    labelled = docs.select("text", col("lang").cast("string")).filter("lang <> ''")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    languages = languages or [UNDETERMINED]

    def count_trigrams(acc: np.ndarray, texts: pa.Array, labels: pa.Array) -> None:
        for language in labels.unique().to_pylist():
            _, buckets = _hash_trigrams(texts.filter(pc.equal(labels, language)))
            acc[languages.index(language)] += np.bincount(
                buckets, minlength=acc.shape[1]
            )

    shape = (len(languages), 2**_BUCKET_BITS)
    counts = sum_over_texts(
        labelled, count_trigrams, shape, np.int64, sanitize_text("text"), col("lang")
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log((1 - _NOISE) * frequencies + _NOISE / shape[1], dtype=np.float32),
    )


def identify_page_languages(
    pages: DataFrame, model: TextModel, prior_strength: float = 5.0
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, most likely ``lang`` and its probability, ``confidence``.

    ``text_lang``, ``declared_lang`` and ``host_lang`` give the prediction from each signal. A broader prior has a
    pseudocount of ``prior_strength`` pages at the next level down, and a page's own vote is excluded from its priors.

    A page with no letters (e.g. null or empty) has a null ``text_lang`` and no vote, so the other signals determine
    its language. Declarations of languages unknown to the model are ignored. A page without a host uses the
    crawl-wide prior. Ties are broken alphabetically, duplicate rows each vote, and other columns are ignored.
    """

    def extract_evidence(html_batch: pa.Array) -> dict:
        html_docs = html_batch.to_pylist()
        texts = pa.array(
            [_readable_text(html) for html in html_docs], pa.large_string()
        )
        return _compute_page_evidence(
            model, texts, [_declared_language(html) for html in html_docs]
        )

    with_host = pages.select(
        "page_id", "url", extract_host(col("url")).alias("host"), "html"
    )
    predictions = _combine_evidence(
        add_columns(
            with_host, extract_evidence, _PAGE_EVIDENCE_FIELDS, sanitize_text("html")
        ).drop("html"),
        model,
        prior_strength,
    )
    return predictions.select("page_id", "url", *_RESULT_COLUMNS)


def identify_document_languages(
    docs: DataFrame, model: TextModel, prior_strength: float = 5.0
) -> DataFrame:
    """Like :func:`identify_page_languages`, but return one row per ``doc_id``.

    Plain ``text`` has no declared language, and ``source`` is used as the host.
    """

    def extract_evidence(texts: pa.Array) -> dict:
        return _compute_page_evidence(model, texts, [None] * len(texts))

    with_host = docs.select("doc_id", sanitize_text("source").alias("host"), "text")
    predictions = _combine_evidence(
        add_columns(
            with_host, extract_evidence, _PAGE_EVIDENCE_FIELDS, sanitize_text("text")
        ).drop("text"),
        model,
        prior_strength,
    )
    return predictions.select("doc_id", *_RESULT_COLUMNS)


def _compute_page_evidence(
    model: TextModel, texts: pa.Array, declared_langs: list[str | None]
) -> dict:
    """Compute per-row evidence. ``claim`` is the 1-based index of the declared language, or 0 if missing or unknown."""
    language_ids = {language: i for i, language in enumerate(model.languages, 1)}
    log_likelihoods = model.log_likelihoods(texts)
    return {
        "log_likelihoods": list(log_likelihoods),
        "vote": list(
            _normalize_rows(np.exp(log_likelihoods))
            * log_likelihoods.any(axis=1, keepdims=True)
        ),
        "declared_lang": declared_langs,
        "claim": [language_ids.get(language, 0) for language in declared_langs],
    }


def _combine_evidence(
    page_evidence: DataFrame, model: TextModel, prior_strength: float
) -> DataFrame:
    evidence = staged(
        page_evidence.withColumns(
            {
                "domain": extract_registered_domain(col("host")),
                "suffix": extract_tld(col("host")),
            }
        )
    )
    vote_sums = array(*(F.sum(col("vote")[i]) for i in range(len(model.languages))))
    vote_counts = checkpoint_dataframe(
        evidence.groupBy(*_PRIOR_LEVELS, "claim").agg(vote_sums.alias("vote"))
    )
    votes_by_claim = np.zeros((len(model.languages) + 1, len(model.languages)))
    for claim, votes in vote_counts.groupBy("claim").agg(vote_sums).collect():
        votes_by_claim[claim] = votes

    priors = (
        vote_counts.groupBy(*_PRIOR_LEVELS)
        .agg(vote_sums.alias("host_votes"))
        .filter("host <> ''")
    )
    for level in _PRIOR_LEVELS[:-1]:
        priors = size_aware_join(
            priors,
            vote_counts.groupBy(level).agg(vote_sums.alias(f"{level}_votes")),
            [level],
        )
    with_priors = size_aware_join(evidence, priors.drop(*_PRIOR_LEVELS[:-1]), ["host"])
    combiner = _EvidenceCombiner(model.languages, votes_by_claim, prior_strength)
    input_cols = [col(name) for name in ("log_likelihoods", "vote", "claim", "suffix")]
    input_cols += [coalesce(f"{level}_votes", "vote") for level in _PRIOR_LEVELS]
    schema = "lang STRING, confidence DOUBLE, text_lang STRING, host_lang STRING"
    return add_columns(with_priors, combiner.decide, schema, *input_cols)


class _EvidenceCombiner:
    """Computes page posteriors, given crawl-wide votes by declared language (rows) and text language (columns)."""

    def __init__(
        self, languages: list[str], votes_by_claim: np.ndarray, prior_strength: float
    ):
        self._languages = np.array(languages)
        self._by_claim = votes_by_claim
        self._prior_pages = prior_strength

    def decide(
        self,
        log_likelihoods: pa.Array,
        vote: pa.Array,
        claim: pa.Array,
        suffix: pa.Array,
        *votes_by_level: pa.Array,
    ) -> dict:
        page_votes = self._matrix(vote)
        prior = _normalize_rows(self._by_claim.sum(axis=0) - page_votes + 1)
        is_tld_language = (
            np.array([SUFFIX_LANGUAGES.get(tld, "") for tld in suffix.to_pylist()])[
                :, None
            ]
            == self._languages
        )
        prior = _normalize_rows(
            (1 - _CUE_RELIABILITY) * prior + _CUE_RELIABILITY * is_tld_language
        )
        for level_votes in votes_by_level:
            prior = _normalize_rows(
                np.maximum(self._matrix(level_votes) - page_votes, 0)
                + self._prior_pages * prior
            )
        text_likelihoods = np.exp(self._matrix(log_likelihoods))
        posterior = _normalize_rows(
            text_likelihoods
            * self._claim_likelihoods(claim.to_numpy(), page_votes)
            * prior
        ).round(9)
        return {
            "lang": self._languages[posterior.argmax(axis=1)],
            "confidence": posterior.max(axis=1),
            "text_lang": np.where(
                page_votes.any(axis=1), self._languages[page_votes.argmax(axis=1)], None
            ),
            "host_lang": self._languages[prior.round(9).argmax(axis=1)],
        }

    def _claim_likelihoods(
        self, claims: np.ndarray, page_votes: np.ndarray
    ) -> np.ndarray:
        """Estimate P(declared language | language) for each page, leave-one-out over the pages with a declaration."""
        n_languages = len(self._languages)
        expected = (
            _CUE_RELIABILITY * (claims[:, None] == np.arange(1, n_languages + 1))
            + (1 - _CUE_RELIABILITY) / n_languages
        )
        same_claim_votes = (
            np.maximum(self._by_claim[claims] - page_votes, 0)
            + self._prior_pages * expected
        )
        any_claim_votes = (
            np.maximum(self._by_claim[1:].sum(axis=0) - page_votes, 0)
            + self._prior_pages
        )
        return np.where(claims[:, None] > 0, same_claim_votes / any_claim_votes, 1)

    def _matrix(self, list_array: pa.Array) -> np.ndarray:
        return list_array.flatten().to_numpy().reshape(-1, len(self._languages))


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _readable_text(html: str) -> str:
    page = Page(html)
    return extract_main_text(page)[0] or "".join(page.pieces)


def _declared_language(html: str) -> str | None:
    matches = (pattern.search(html) for pattern in _LANG_DECLARATION_PATTERNS)
    return next((match[1].lower() for match in matches if match), None)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's text index and hash bucket, ignoring case and treating ASCII non-letters as spaces."""
    content = TextBytes.of(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", "  "
        )
    )
    letters = np.frombuffer(
        content.data.translate(_LETTERS_ONLY) + b"  ", np.uint8
    ).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(content.bounds)
    )
    has_letter = trigrams != _BLANK_TRIGRAM
    return (
        text_indices[has_letter],
        trigrams[has_letter] * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS,
    )
