"""Detect and redact secrets using three known patterns and a tokenizer compression heuristic.

A vocabulary has long tokens for words, names and paths, so these average three or more characters per token. Random
keys split into tokens of one or two characters. Digests and ids also look random, so their formats are excluded first.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyproof.llm.byte_bpe import Vocabulary, tokenizer
from tallyproof.llm.workers import add_columns, sanitize_text

# Patterns for credential assignments, cloud access key ids and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{12,})",
    "hex": r"([0-9a-f]{32,})",
}
RANDOM = "random"

_MIN_VALUE_CHARS = 8
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Single-case strings compress better than mixed strings even when random, and rare words have similar ratios.
_ONE_CASE_FACTOR = 0.92
# Non-secret strings that look random: UUIDs, ULIDs, integrity hashes, content ids, and hex object ids and digests.
_DIGESTS = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | 0[0-9A-HJKMNP-TV-Z]{25}
        | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
        | (?i:(?:0x)?(?:[0-9a-f]{8}){3,16})
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"(?i)\b(?:md5|sha-?\d+|checksum|digest|etag|commit|uuid|guid|isbn|doi)(?:sum)?\W{1,4}\Z"
)
_LABEL_CHARS = 20
# An identifier or path segment: a number, or single-case or camel-case words with an optional short numeric suffix.
_NAME_PART = re.compile(
    r"\d+(?:T\d+)?[A-Za-z]{0,2}|(?:[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,})*)\d{0,4}"
)
_LONGEST_NAME_WORD = 19


class Span(NamedTuple):
    """A match from ``start`` to ``end`` (exclusive), in code points. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def scan(
    docs: DataFrame,
    vocabulary: Vocabulary,
    min_chars: int = 16,
    max_chars_per_token: float = 2.0,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Add the ``secrets`` detected in each full ``text``, and ``redacted_text`` with them replaced by a placeholder.

    ``secrets`` lists each :class:`Span`, ordered by start and then kind: ``KNOWN_SECRET_PATTERNS`` first, then
    ``random``. A ``random`` span has at least ``min_chars`` key characters, averages fewer than
    ``max_chars_per_token`` characters per token and is not covered by a known pattern. Overlapping spans share one
    placeholder. Texts without secrets, including null and empty texts, get an empty list and are unchanged.
    Existing columns with these names are overwritten.
    """
    scanner = _Scanner(vocabulary, min_chars, max_chars_per_token)

    def scan_batch(texts: pa.Array) -> dict:
        secrets = scanner.find(texts)
        segments = (
            _text_outside_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, secrets)
        )
        return {
            "secrets": secrets,
            "redacted_text": [parts and placeholder.join(parts) for parts in segments],
        }

    schema = "secrets ARRAY<STRUCT<kind STRING, start INT, end INT, value_start INT>>, redacted_text STRING"
    scanned_df = add_columns(docs, scan_batch, schema, sanitize_text("text"))
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))


class _Scanner:
    def __init__(
        self, vocabulary: Vocabulary, min_chars: int, max_chars_per_token: float
    ):
        self._vocabulary = vocabulary
        self._min_chars = min_chars
        self._max_chars_per_token = max_chars_per_token
        self._forms = {
            kind: re.compile(pattern, re.ASCII)
            for kind, pattern in KNOWN_SECRET_PATTERNS.items()
        }
        self._candidates = re.compile(
            f"(?<!{_KEY_CHARACTER})({_KEY_CHARACTER}{{{min_chars},}})(?:==?(?!\\w))?"
        )
        self._any_candidate = f"{_KEY_CHARACTER}{{{min_chars}}}"

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans detected in each text."""
        secrets = [[] for _ in range(len(texts))]
        for kind, regex in self._forms.items():
            for row, text in _filter_matching_texts(texts, regex.pattern):
                matches = (
                    match
                    for match in regex.finditer(text)
                    if len(match[1]) >= _MIN_VALUE_CHARS
                )
                secrets[row] += (
                    Span(kind, *match.span(), match.start(1)) for match in matches
                )

        prefiltered = _filter_matching_texts(texts, self._any_candidate)
        candidates = [
            (row, *candidate)
            for row, text in prefiltered
            for candidate in self._suspects(text, secrets[row])
        ]
        token_counts = (
            tokenizer(self._vocabulary)
            .encode([value for _, _, value, _ in candidates])
            .value_lengths()
        )
        for (row, span, value, threshold), n_tokens in zip(
            candidates, token_counts.to_pylist()
        ):
            if len(value) < threshold * n_tokens:
                secrets[row].append(span)
        return [sorted(spans, key=lambda span: span.start) for spans in secrets]

    def _suspects(
        self, text: str, known_spans: list[Span]
    ) -> Iterator[tuple[Span, str, float]]:
        """Yield (span, string to tokenize, characters-per-token threshold) for each candidate of no known format."""
        covered = np.zeros(len(text), bool)
        for span in known_spans:
            covered[span.start : span.end] = True
        for match in self._candidates.finditer(text):
            (start, end), candidate = match.span(1), _DIGESTS.sub("", match[1])
            if (
                len(candidate) < self._min_chars
                or _is_identifier(candidate)
                or covered[start:end].all()
            ):
                continue
            if _DIGEST_LABEL.search(text, max(start - _LABEL_CHARS, 0), start):
                continue
            span = Span(RANDOM, start, match.end(), start)
            if candidate.isalpha() and (candidate[1:].islower() or candidate.isupper()):
                yield span, candidate.lower(), _ONE_CASE_FACTOR * self._max_chars_per_token
            else:
                yield span, candidate, self._max_chars_per_token


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for texts containing the pattern. Arrow filters much faster than Python."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _is_identifier(candidate: str) -> bool:
    has_valid_word_lengths = all(
        len(word) <= _LONGEST_NAME_WORD
        for word in re.findall("[a-z]+|[A-Z]+", candidate)
    )
    return has_valid_word_lengths and all(
        map(_NAME_PART.fullmatch, re.split("[+/_-]", candidate))
    )


def _text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text segments before, between and after the secret values."""
    position = 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= position:
            yield text[position : span.value_start]
        position = max(position, span.end)
    yield text[position:]
