"""Benchmark contamination detection: find exact copies, excerpts and paraphrases of benchmark items in a corpus.

Candidates are retrieved by cosine similarity between corpus and benchmark passages in a latent space. Each candidate
is then verified by aligning its surrounding words with the item. Only the alignment determines whether it is a leak.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    md5,
    octet_length,
    size,
    sort_array,
)

from tallyproof.llm import latent_space
from tallyproof.llm.latent_space import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    TermWeights,
)
from tallyproof.llm.workers import add_columns, sanitize_text
from tallyproof.operators.frames import union_all, unique_column_name
from tallyproof.operators.ordered import running_totals
from tallyproof.operators.skew import size_aware_join
from tallyproof.sources.scratch import snapshot, staged

_LEAKS_SCHEMA = "ARRAY<STRUCT<overlap DOUBLE, item_id BIGINT, evidence STRING, cosine DOUBLE, start INT, end INT>>"
# With fewer words than this, non-contiguous matches occur by chance.
_MIN_PARAPHRASE_WORDS = 10
# Maximum length of a paraphrase relative to the original.
_WINDOW_LENGTH_FACTOR = 1.5
_COSINES_PER_BATCH = 2**18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and leak verification.

    A passage is a candidate if its cosine similarity is at least ``min_similarity`` times that of an exact copy and
    it contains at least ``min_shared`` of the benchmark passage's words. Overlap is the fraction of an item's words in
    its longest common subsequence with the window around the candidate. Both fractions are IDF-weighted.
    The benchmark is loaded into memory in blocks of up to ``block_bytes`` plus one item, each with its own latent
    space. ``blocks_per_pass`` blocks are loaded at a time and share the corpus scan and passage splitting.
    """

    rank: int = 128
    svd_passes: int = 1
    min_similarity: float = 0.15
    min_shared: float = 0.24
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    excerpt_words: int = 13
    closing_words: int = 4
    block_bytes: int = 512 * 1024
    blocks_per_pass: int = 8

    def __post_init__(self):
        if min(self.rank, self.svd_passes, self.block_bytes, self.blocks_per_pass) < 1:
            raise ValueError(
                "The rank, the number of passes and the block settings must be at least 1"
            )


class Leak(NamedTuple):
    """A benchmark item found in a text. ``start`` and ``end`` are code point offsets of the longest verbatim match."""

    overlap: float
    item_id: int | None
    evidence: str
    cosine: float
    start: int
    end: int


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Scan each full ``text`` and add ``leaks`` (by overlap and item id, descending) and a ``contaminated`` flag.

    ``benchmark`` has columns ``item_id``, ``text`` and optionally ``answer``. An item without an answer is treated as
    a completion task whose last words are the answer. A :class:`Leak`'s ``evidence`` is the first rule that matches:

    - ``copy``: all words of the item appear contiguously;
    - ``paraphrase``: the overlap is at least ``min_overlap``;
    - ``excerpt``: at least ``excerpt_words`` of its words appear contiguously;
    - ``answer``: the answer is present and the overlap with the question is at least ``min_overlap_with_answer``.

    Matching ignores case and punctuation. Texts and items that are null, empty or have no words never match, and an
    empty benchmark flags nothing. Items are deduplicated. Existing columns with either output name are overwritten.
    """
    weights = latent_space.fit_term_weights(docs)
    blocks = _split_benchmark(benchmark, config.block_bytes)
    batches = [
        blocks[start : start + config.blocks_per_pass]
        for start in range(0, len(blocks), config.blocks_per_pass)
    ]

    def with_leaks(df: DataFrame, batch: list[DataFrame]) -> DataFrame:
        indexes = docs.sparkSession.sparkContext.broadcast(
            _build_indexes(docs, weights, batch, config)
        )
        return add_columns(
            df,
            lambda texts: _find_leaks_in_batch(texts, indexes.value),
            f"leaks {_LEAKS_SCHEMA}",
            sanitize_text("text"),
        )

    if len(batches) == 1:
        result = with_leaks(docs, batches[0])
    else:
        digest_col = unique_column_name(docs, "_digest")
        keyed = docs.drop("leaks").withColumn(digest_col, md5(sanitize_text("text")))
        batch_leaks = (
            with_leaks(keyed, batch).select(digest_col, explode("leaks").alias("leak"))
            for batch in batches
        )
        leaks_by_digest = (
            union_all(map(staged, batch_leaks))
            .groupBy(digest_col)
            .agg(collect_set("leak").alias("leaks"))
        )
        result = size_aware_join(keyed, leaks_by_digest, [digest_col]).drop(digest_col)
    leaks = sort_array(coalesce("leaks", array().cast(_LEAKS_SCHEMA)), asc=False)
    return result.withColumn("leaks", leaks).withColumn(
        "contaminated", size("leaks") > 0
    )


def align(
    words: np.ndarray, weights: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Align two word sequences by weighted longest common subsequence (LCS).

    Returns the weighted LCS score for each prefix of ``words``, the length of the longest contiguous match, and the
    end offset of its first occurrence in ``other``.
    """
    lcs_scores = np.zeros(len(other) + 1)
    run_lengths = np.zeros(len(other) + 1, np.int64)
    prefix_scores = np.zeros(len(words) + 1)
    longest_run = 0
    run_end = 0
    for i, (word, weight) in enumerate(zip(words, weights), 1):
        is_match = other == word
        lcs_scores[1:] = np.maximum.accumulate(
            np.maximum(lcs_scores[1:], lcs_scores[:-1] + weight * is_match)
        )
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        prefix_scores[i] = lcs_scores[-1]
        if run_lengths[best_end := run_lengths.argmax()] > longest_run:
            longest_run = int(run_lengths[best_end])
            run_end = int(best_end)
    return prefix_scores, longest_run, run_end


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    )
    item_bytes = octet_length("text") + octet_length("answer") + PASSAGE_WORDS
    with_totals = running_totals(
        items.distinct(), [], items.columns, {"filled": item_bytes}
    )
    with_block_ids = with_totals.withColumn(
        "block", floor((col("filled") - item_bytes) / block_bytes)
    )
    saved = snapshot(with_block_ids, last=coalesce(F.max("block"), lit(0)))
    return [
        saved.rows.filter(f"block = {block}").select(items.columns)
        for block in range(saved.figures["last"] + 1)
    ]


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item as word hashes with weights that sum to 1. The first ``asked`` words are the question."""

    item_id: int | None
    words: list[int]
    weights: list[float]
    asked: int
    answer: list[int]

    def match(
        self, window: np.ndarray, config: LeakSearchConfig
    ) -> tuple[str, float, int, int] | None:
        """Return the evidence type, overlap and word range of the longest contiguous match, or None if no leak."""
        window_words = set(window.tolist())
        mask = bytes(map(window_words.__contains__, self.words))
        can_paraphrase = len(self.words) >= _MIN_PARAPHRASE_WORDS
        has_answer = (
            self.asked >= _MIN_PARAPHRASE_WORDS
            and window_words.issuperset(self.answer)
            and self._is_answered(window)
        )
        may_have_run = b"\1" * min(config.excerpt_words, len(self.words)) in mask
        if not (
            has_answer
            or may_have_run
            or can_paraphrase
            and sum(compress(self.weights, mask)) >= config.min_overlap
        ):
            return None

        overlaps, run_length, run_end = align(
            np.array(self.words, np.uint64), np.array(self.weights), window
        )
        rules = {
            "copy": run_length == len(self.words),
            "paraphrase": can_paraphrase and overlaps[-1] >= config.min_overlap,
            "excerpt": run_length >= config.excerpt_words,
            "answer": has_answer
            and overlaps[self.asked]
            >= config.min_overlap_with_answer * sum(self.weights[: self.asked]),
        }
        evidence = next(compress(rules, rules.values()), None)
        return evidence and (
            evidence,
            round(float(overlaps[-1]), 6),
            run_end - run_length,
            run_end,
        )

    def _is_answered(self, window: np.ndarray) -> bool:
        starts = np.flatnonzero(window == self.answer[0])
        return any(
            window[start : start + len(self.answer)].tolist() == self.answer
            for start in starts
        )


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        passages: Passages,
        space: LatentSpace,
        config: LeakSearchConfig,
    ):
        self._space = space
        self._search = config
        self._terms = passages.terms()
        self._owners = passages.owner.tolist()
        self._offsets = passages.offset.tolist()
        embeddings = space.embed(passages)
        # The embedding norm is the cosine similarity between an exact copy of a passage and its latent projection.
        self._retained = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._directions = np.ascontiguousarray(embeddings.T / self._retained**2)

        answers = Passages.of(items["answer"].combine_chunks())
        self._items = []
        hashes_by_item = (
            np.split(part.hashes, part.words.bounds[1:-1])
            for part in (passages, answers)
        )
        for item_id, words, answer in zip(
            items["item_id"].to_pylist(), *hashes_by_item
        ):
            idf = space.idf[latent_space.hashes_to_terms(words)].astype(np.float64)
            question_length = (
                len(words) if len(answer) else max(len(words) - config.closing_words, 0)
            )
            weights = idf / max(idf.sum(), 1)
            answer = answer if len(answer) else words[question_length:]
            self._items.append(
                _BenchmarkItem(
                    item_id,
                    words.tolist(),
                    weights.tolist(),
                    question_length,
                    answer.tolist(),
                )
            )

    def find(self, passages: Passages) -> list[list[Leak]]:
        """Return the leaks in each text, keeping only the match with the highest cosine similarity per item."""
        bounds = passages.words.bounds.tolist()
        leaks_by_text = [{} for _ in bounds[1:]]
        for cosine, text_idx, offset, query_idx in sorted(
            self._candidates(passages), key=lambda candidate: -candidate[0]
        ):
            if (item_idx := self._owners[query_idx]) in leaks_by_text[text_idx]:
                continue
            item = self._items[item_idx]
            n_before = self._offsets[query_idx]
            n_after = max(item.asked + len(item.answer) - n_before - PASSAGE_WORDS, 0)
            start = bounds[text_idx] + max(
                offset - BLOCK_WORDS - int(_WINDOW_LENGTH_FACTOR * n_before), 0
            )
            end = min(
                bounds[text_idx]
                + offset
                + PASSAGE_WORDS
                + BLOCK_WORDS
                + int(_WINDOW_LENGTH_FACTOR * n_after),
                bounds[text_idx + 1],
            )
            if match := item.match(passages.hashes[start:end], self._search):
                evidence, overlap, run_start, run_end = match
                byte_span = (
                    passages.words.starts[start + run_start],
                    passages.words.ends[start + run_end - 1],
                )
                char_span = (
                    len(
                        passages.content.data[
                            passages.content.bounds[text_idx] : pos
                        ].decode()
                    )
                    for pos in byte_span
                )
                leaks_by_text[text_idx][item_idx] = Leak(
                    overlap, item.item_id, evidence, round(cosine, 3), *char_span
                )
        return [list(leaks.values()) for leaks in leaks_by_text]

    def _candidates(self, passages: Passages) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine similarity, text index, word offset, benchmark passage index) for each candidate pair."""
        embeddings = self._space.embed(passages)
        batch_size = _COSINES_PER_BATCH // len(self._owners) + 1
        for start in range(0, len(embeddings), batch_size):
            similarities = (
                embeddings[start : start + batch_size] @ self._directions
            ).ravel()
            hits = np.flatnonzero(similarities >= self._search.min_similarity)
            rows = start + hits // len(self._owners)
            queries = hits % len(self._owners)
            query_terms = self._terms[queries]
            weights = self._space.idf[query_terms]
            is_shared = (passages.terms(rows)[:, :, None] == query_terms[:, None]).any(
                axis=1
            )
            is_candidate = (weights * is_shared).sum(
                axis=1
            ) >= self._search.min_shared * weights.sum(axis=1)
            columns = (
                similarities[hits] * self._retained[queries],
                passages.owner[rows],
                passages.offset[rows],
                queries,
            )
            yield from zip(*(column[is_candidate].tolist() for column in columns))


def _build_indexes(
    docs: DataFrame,
    weights: TermWeights,
    blocks: list[DataFrame],
    config: LeakSearchConfig,
) -> list[_BenchmarkIndex]:
    """Build an index for each benchmark block, skipping blocks with no words."""
    tables = (
        block.toArrow().sort_by([(name, "ascending") for name in block.columns])
        for block in blocks
    )
    tokenized = (
        (items, Passages.of(items["text"].combine_chunks())) for items in tables
    )
    if not (
        non_empty := [
            (items, passages) for items, passages in tokenized if len(passages.first)
        ]
    ):
        return []
    query_sets = [passages for _, passages in non_empty]
    spaces = latent_space.fit_latent_spaces(
        docs, weights, query_sets, config.rank, config.svd_passes
    )
    return [
        _BenchmarkIndex(items, passages, space, config)
        for (items, passages), space in zip(non_empty, spaces)
    ]


def _find_leaks_in_batch(
    texts: pa.Array, indexes: list[_BenchmarkIndex]
) -> dict[str, list[list[Leak]]]:
    passages = Passages.of(texts)
    leaks_by_index = [index.find(passages) for index in indexes]
    return {
        "leaks": [
            [leak for leaks_by_text in leaks_by_index for leak in leaks_by_text[i]]
            for i in range(len(texts))
        ]
    }
