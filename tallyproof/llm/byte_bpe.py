"""Byte-level BPE encoding and decoding, using a rank file in the ``.tiktoken`` format."""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyproof.llm.pair_merging import ABSENT, BatchMerger, merge_piece
from tallyproof.llm.words import TextBytes
from tallyproof.llm.workers import add_columns, sanitize_text

# Pre-tokenisation pattern for the 50k vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_FIELDS = "token_ids ARRAY<INT>, n_tokens BIGINT"
_DECODED_FIELDS = "decoded_bytes BINARY, packed_ids BINARY"
_MIN_BATCH_PIECES = 32
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Letters and numbers added after Unicode 16, which tiktoken 0.14 treats as unassigned code points.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
    1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS)
)
_UNASSIGNED_CODE_POINT = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """Rank file contents and split pattern. Serialised with the job, so executors do not need a copy of the file."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
            ).read_bytes(),
            pattern,
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise ``text`` without truncation, adding or overwriting the ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts produce no tokens. Special token strings are encoded as ordinary text. When two
    pairs have the same rank, the leftmost is merged first.
    """
    return add_columns(
        docs, partial(_encoded, vocabulary), _ENCODED_FIELDS, sanitize_text("text")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding the raw ``decoded_bytes`` and the UTF-8 string ``decoded_text``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format training jobs read. A null list is treated
    as empty. Null and out-of-vocabulary ids decode to U+FFFD, and a null id is packed as -1.
    """
    decoded_df = add_columns(
        df,
        partial(_decode_batch, vocabulary),
        _DECODED_FIELDS,
        col("token_ids").cast("array<int>"),
    )
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""

    def round_trip_batch(texts: pa.Array) -> dict:
        encoded = _encoded(vocabulary, texts)
        return encoded | _decode_batch(vocabulary, encoded["token_ids"])

    decoded_df = add_columns(
        docs,
        round_trip_batch,
        f"{_ENCODED_FIELDS}, {_DECODED_FIELDS}",
        sanitize_text("text"),
    )
    return decoded_df.withColumn("decoded_text", sanitize_text("decoded_bytes"))


class Tokenizer:
    """A BPE tokenizer built from a vocabulary. ``tokens`` maps each id to its bytes, or to null if the id is unused."""

    def __init__(self, vocabulary: Vocabulary):
        entries = vocabulary.rank_file.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(entries[::2], entries[1::2], strict=True)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )
        self._ranks = ranks
        self._merger = BatchMerger(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pattern = regex.compile(vocabulary.pattern)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Pieces are deduplicated across the batch, so each is merged only once."""
        has_recent_characters = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _RECENT
        ).to_pylist()
        pieces = pa.array(
            list(map(self._split, texts, has_recent_characters)), pa.list_(pa.string())
        )
        dict_encoded = pieces.flatten().dictionary_encode()
        ids_by_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def _split(self, text: str, has_recent_characters: bool) -> list[str]:
        """Split text into pieces using Unicode 16 character classes, so newer Unicode versions do not change ids."""
        if not has_recent_characters:
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            regex.sub(_RECENT, _UNASSIGNED_CODE_POINT, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up pieces that are single tokens. Merge the rest in length buckets, or individually in small buckets."""
        exact_match_ids = (
            pc.index_in(pieces.cast(pa.binary()), self.tokens)
            .fill_null(ABSENT)
            .to_numpy()
        )
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(
            exact_match_ids == ABSENT, 2 ** np.frexp(lengths)[1].astype(np.int64), 0
        )
        encoded_buckets = [_to_token_lists(exact_match_ids[widths == 0, None])]
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = pieces.filter(widths == width)
            if len(bucket) < _MIN_BATCH_PIECES:
                merged = [
                    merge_piece(piece.encode(), self._ranks)
                    for piece in bucket.to_pylist()
                ]
                encoded_buckets.append(pa.array(merged, pa.list_(pa.int32())))
            else:
                padded = np.full((len(bucket), width), ABSENT)
                padded[np.arange(width) < lengths[widths == width, None]] = (
                    self._byte_ids[TextBytes.of(bucket).values]
                )
                encoded_buckets.append(_to_token_lists(self._merger.merge(padded)))
        return pa.concat_arrays(encoded_buckets).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )


@lru_cache(maxsize=1)
def tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    """Return the tokenizer, cached per process for reuse across tasks."""
    return Tokenizer(vocabulary)


def _encoded(vocabulary: Vocabulary, texts: pa.Array) -> dict:
    ids = tokenizer(vocabulary).encode(texts.to_pylist())
    return {"token_ids": ids, "n_tokens": ids.value_lengths()}


def _decode_batch(vocabulary: Vocabulary, lists: pa.Array) -> dict:
    tokens = tokenizer(vocabulary).tokens.fill_null(_REPLACEMENT)
    ids = lists.flatten().fill_null(-1).to_numpy().astype("<u4")
    offsets = np.append(0, pc.list_value_length(lists).fill_null(0).to_numpy().cumsum())
    token_bytes = pa.ListArray.from_arrays(
        offsets, tokens.take(np.minimum(ids, len(tokens) - 1))
    )
    packed_ids = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
    return {"decoded_bytes": pc.binary_join(token_bytes, b""), "packed_ids": packed_ids}


def _to_token_lists(padded: np.ndarray) -> pa.ListArray:
    is_token = padded != ABSENT
    return pa.ListArray.from_arrays(
        np.append(0, is_token.sum(axis=1).cumsum()), padded[is_token].astype(np.int32)
    )
