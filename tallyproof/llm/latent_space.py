"""Latent semantic analysis of passages: TF-IDF vectors and their randomised SVD, computed over a whole corpus.

Texts are split into 16-word blocks, and each pair of adjacent blocks forms a passage, so any 17 consecutive words fall
within one passage. The passage matrix is never materialised: tasks multiply their slices and the products are summed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyproof.llm.words import TextBytes, Words, split_on_non_alphanumeric
from tallyproof.llm.workers import sum_over_texts, sanitize_text

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Number of feature hashing buckets (terms). Term 0 is reserved for padding and has zero weight.
NUM_TERM_BUCKETS = 2**20

_OVERSAMPLING = 8
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts, ignoring case and punctuation.

    ``hashes`` holds a hash for each of the ``words``, and ``blocks`` holds their term ids. Passage ``i`` consists of
    blocks ``first[i]`` and ``first[i] + 1``, and starts at word ``offset[i]`` of text ``owner[i]``.
    """

    content: TextBytes
    words: Words
    hashes: np.ndarray
    blocks: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages. A short text produces one passage, and a text with no words produces none."""
        content = TextBytes.of(texts)
        words = split_on_non_alphanumeric(content)
        hashes = words.caseless_hashes()

        n_words = np.diff(words.bounds)
        n_blocks = np.where(n_words > 0, np.maximum(-(-n_words // BLOCK_WORDS), 2), 0)
        blocks = _pack_padded_rows(hashes_to_terms(hashes), n_words, n_blocks, 0)
        text_indices = np.repeat(np.arange(len(n_words)), n_blocks)
        first_blocks = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        offsets = (
            first_blocks - (n_blocks.cumsum() - n_blocks)[text_indices[first_blocks]]
        ) * BLOCK_WORDS
        return cls(
            content,
            words,
            hashes,
            blocks,
            first_blocks,
            text_indices[first_blocks],
            offsets,
        )

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of term ids for each selected passage."""
        return self.blocks.take(
            self.first[indices, None] + np.arange(2), axis=0
        ).reshape(-1, PASSAGE_WORDS)

    def sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's sorted term ids, concatenated, and the indices of duplicates within a passage."""
        terms = np.sort(self.terms(), axis=1).ravel()
        is_duplicate = terms == np.roll(terms, 1)
        is_duplicate[::PASSAGE_WORDS] = False
        return terms, np.flatnonzero(is_duplicate)


@dataclass(frozen=True)
class TermWeights:
    """The inverse document frequency (IDF) of each term, treating each of the ``n_passages`` as a document."""

    idf: np.ndarray
    n_passages: int


@dataclass(frozen=True)
class LatentSpace:
    """An orthonormal basis of a TF-IDF subspace. Row ``column[term]`` of ``basis`` holds that term's loadings."""

    idf: np.ndarray
    column: np.ndarray
    column_idf: np.ndarray
    basis: np.ndarray

    def with_basis(self, basis: np.ndarray) -> "LatentSpace":
        """Return a copy with a new basis over the same terms."""
        return replace(self, basis=np.ascontiguousarray(basis, np.float32))

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's unit-length TF-IDF vector onto the basis."""
        return self._project(passages, self._squared_norms(passages) ** -0.5)

    def gram_product(self, passages: Passages) -> np.ndarray:
        """Compute ``A.T @ A @ basis``, where the rows of ``A`` are the passages' unit-length TF-IDF vectors."""
        by_second_block = np.zeros(
            (len(passages.blocks) + 2, self.basis.shape[1]), np.float32
        )
        by_second_block[passages.first + 1] = self._project(
            passages, 1 / self._squared_norms(passages)
        )
        block_sums = by_second_block[:-1] + by_second_block[1:]

        columns = self.column.take(passages.blocks).ravel()
        nonzero = np.flatnonzero(columns)
        entries = np.sort(
            columns[nonzero].astype(np.int64) << 32 | nonzero // BLOCK_WORDS
        )
        term_counts = np.bincount(entries >> 32, minlength=len(self.basis))
        n_rows = -(-term_counts // BLOCK_WORDS)
        partial_sums = _sum_rows(
            block_sums,
            _pack_padded_rows(
                entries & 0xFFFFFFFF, term_counts, n_rows, len(passages.blocks)
            ),
        )
        product = np.zeros_like(self.basis)
        product[term_counts > 0] = np.add.reduceat(
            partial_sums, (n_rows.cumsum() - n_rows)[term_counts > 0]
        )
        return product * self.column_idf

    def _project(self, passages: Passages, scales: np.ndarray) -> np.ndarray:
        block_sums = _sum_rows(
            self.basis * self.column_idf, self.column.take(passages.blocks)
        )
        projected = _sum_rows(block_sums, passages.first[:, None] + np.arange(2))
        projected *= scales[:, None]
        return projected

    def _squared_norms(self, passages: Passages) -> np.ndarray:
        """Return each TF-IDF vector's squared L2 norm. Term counts are squared by summing 1 + 3 + 5 + ..."""
        terms, duplicate_indices = passages.sorted_terms()
        first_indices = np.maximum.accumulate(
            np.where(
                np.diff(duplicate_indices, prepend=-1) > 1, duplicate_indices - 1, 0
            )
        )
        squares = self.idf.take(terms) ** 2
        squares[duplicate_indices] *= 2 * (duplicate_indices - first_indices) + 1
        return squares.reshape(-1, PASSAGE_WORDS) @ np.ones(PASSAGE_WORDS, np.float32)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term id."""
    return np.maximum((hashes // (2**64 // NUM_TERM_BUCKETS)).astype(np.int32), 1)


def fit_term_weights(docs: DataFrame) -> TermWeights:
    """Compute IDF weights from the number of corpus passages that contain each term."""

    def count_terms(acc: np.ndarray, texts: pa.Array) -> None:
        passages = Passages.of(texts)
        np.add.at(acc, np.delete(*passages.sorted_terms()), 1)
        acc[NUM_TERM_BUCKETS] += len(passages.first)

    counts = sum_over_texts(
        docs, count_terms, (NUM_TERM_BUCKETS + 1,), np.int64, sanitize_text("text")
    )
    idf = np.log1p(
        (1 + counts[NUM_TERM_BUCKETS]) / (1 + counts[:NUM_TERM_BUCKETS]),
        dtype=np.float32,
    )
    idf[0] = 0
    return TermWeights(idf, int(counts[NUM_TERM_BUCKETS]))


def fit_latent_spaces(
    docs: DataFrame,
    weights: TermWeights,
    query_sets: Sequence[Passages],
    rank: int,
    passes: int = 1,
) -> list[LatentSpace]:
    """For each query set, compute the top right singular vectors of the matrix of all corpus and query passages.

    The queries get the same total weight as the corpus; otherwise truncation would discard their rare words first.
    Only query terms get a column: other words affect a passage's norm but not its dot product with a query.

    Each of the ``passes`` over the corpus multiplies every set's random basis by its Gram matrix. The last product
    yields the singular vectors by the Nystrom approximation (Halko, Martinsson and Tropp, 2011), without another pass.
    """
    spaces = [
        _random_space(weights, queries, rank + _OVERSAMPLING) for queries in query_sets
    ]
    for _ in range(passes - 1):
        sketches = _compute_sketches(docs, weights, spaces, query_sets)
        spaces = [
            space.with_basis(np.linalg.qr(sketch).Q)
            for space, sketch in zip(spaces, sketches)
        ]
    sketches = _compute_sketches(docs, weights, spaces, query_sets)
    return [
        space.with_basis(_nystrom(space.basis, sketch)[:, :rank])
        for space, sketch in zip(spaces, sketches)
    ]


def _random_space(
    weights: TermWeights, queries: Passages, n_components: int
) -> LatentSpace:
    terms = np.union1d(queries.blocks, [0])
    term_to_column = np.zeros(NUM_TERM_BUCKETS, np.int32)
    term_to_column[terms] = np.arange(len(terms))
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(terms), n_components))
    ).Q
    return LatentSpace(
        weights.idf,
        term_to_column,
        weights.idf[terms, None],
        np.ascontiguousarray(basis, np.float32),
    )


def _compute_sketches(
    docs: DataFrame,
    weights: TermWeights,
    spaces: Sequence[LatentSpace],
    query_sets: Sequence[Passages],
) -> Iterator[np.ndarray]:
    """Multiply each space's basis by the Gram matrix of the corpus and its queries, all in a single corpus pass."""
    broadcast_spaces = docs.sparkSession.sparkContext.broadcast(spaces)
    *split_points, total_size = accumulate(space.basis.size for space in spaces)

    def add_gram_products(acc: np.ndarray, texts: pa.Array) -> None:
        passages = Passages.of(texts)
        for product, space in zip(np.split(acc, split_points), broadcast_spaces.value):
            product += space.gram_product(passages).ravel()

    products = np.split(
        sum_over_texts(
            docs, add_gram_products, (total_size,), np.float32, sanitize_text("text")
        ),
        split_points,
    )
    broadcast_spaces.unpersist()
    for product, space, queries in zip(products, spaces, query_sets):
        corpus_sketch = product.reshape(space.basis.shape).astype(np.float64) / max(
            weights.n_passages, 1
        )
        yield corpus_sketch + space.gram_product(queries) / len(queries.first)


def _nystrom(basis: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    significant = eigvals > 1e-6 * eigvals[-1]
    return np.linalg.svd(
        sketch @ (eigvecs[:, significant] / np.sqrt(eigvals[significant])),
        full_matrices=False,
    ).U


def _pack_padded_rows(
    values: np.ndarray, group_sizes: np.ndarray, n_rows: np.ndarray, pad_value: int
) -> np.ndarray:
    """Pack consecutive groups of values into rows of 16, padding group ``i`` to ``n_rows[i]`` rows."""
    rows = np.full((n_rows.sum(), BLOCK_WORDS), pad_value, np.int32)
    pad_sizes = n_rows * BLOCK_WORDS - group_sizes
    rows.ravel()[
        np.arange(len(values)) + np.repeat(pad_sizes.cumsum() - pad_sizes, group_sizes)
    ] = values
    return rows


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``matrix[indices].sum(axis=1)`` in batches that fit in the CPU cache."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch_sums = sums[start : start + _ROWS_PER_BATCH]
        for row_indices in indices[start : start + _ROWS_PER_BATCH].T:
            batch_sums += matrix.take(row_indices, axis=0)
    return sums
