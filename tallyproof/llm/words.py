"""Vectorized word tokenization that operates directly on UTF-8 bytes."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACES = b" \t\n\v\f\r"

_NOT_SPACES = bytes(set(range(256)) - set(ASCII_SPACES))
_LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)
# UTF-8 lead bytes of U+0080-00BF and U+2000-2FFF: spaces, punctuation and symbols.
_LATIN_SIGN, _GENERAL_SIGN = 0xC2, 0xE2
# UTF-8 lead bytes of U+3000-9FFF: CJK scripts, written without spaces. The range starts with CJK punctuation.
_FIRST_UNSPACED = 0xE3
_LAST_UNSPACED = 0xE9
_UNSPACED_SIGN = 0x80
# The SplitMix64 increment, and the (shift, multiplier) pairs of its mixing function.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_PREFIX_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBytes:
    """Texts concatenated into one buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        """Build from an Arrow string array, which must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    @property
    def values(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def mask(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return count_between(self.mask(byte_set), self.bounds)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` hold each word's byte offsets into ``data``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """Each word's index into ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    def caseless_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word. Only words with non-ASCII letters are copied to strings."""
        hashes = _hash_ranges(self.data.lower(), self.starts, self.ends)
        if len(hashes):
            lead_offsets = np.flatnonzero(
                np.frombuffer(self.data, np.uint8) > _LATIN_SIGN
            )
            word_indices = np.searchsorted(self.starts[1:], lead_offsets, "right")
            non_ascii_indices = word_indices[np.diff(word_indices, prepend=-1) > 0]
            lowercased = TextBytes.of(pc.utf8_lower(self._spellings(non_ascii_indices)))
            hashes[non_ascii_indices] = _hash_ranges(
                lowercased.data, lowercased.bounds[:-1], lowercased.bounds[1:]
            )
        return hashes

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self._spellings(slice(None)).dictionary_encode()

    def _spellings(self, indices: np.ndarray | slice) -> pa.Array:
        # Segments alternate between words and the gaps after them, so the words are at even indices.
        offsets = np.append(
            np.column_stack([self.starts[indices], self.ends[indices]]), len(self.data)
        )
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return segments.take(np.arange(0, len(segments), 2))


def count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def split_on_whitespace(texts: TextBytes) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _find_words(texts, texts.mask(_NOT_SPACES), texts.bounds)


def split_on_non_alphanumeric(texts: TextBytes) -> Words:
    """Split texts into runs of letters and digits. Each Chinese or Japanese character is a separate word."""
    values = texts.values
    in_word = texts.mask(_LETTERS_AND_DIGITS).copy()
    lead_offsets = np.flatnonzero(values >= _LATIN_SIGN)
    lead_bytes = values[lead_offsets]
    second_bytes = values[lead_offsets + 1]
    symbol_offsets = lead_offsets[
        (lead_bytes == _GENERAL_SIGN)
        | ((lead_bytes == _FIRST_UNSPACED) & (second_bytes == _UNSPACED_SIGN))
    ]
    in_word[lead_offsets[lead_bytes == _LATIN_SIGN, None] + np.arange(2)] = False
    in_word[symbol_offsets[:, None] + np.arange(3)] = False
    cjk_offsets = lead_offsets[
        (lead_bytes >= _FIRST_UNSPACED) & (lead_bytes <= _LAST_UNSPACED)
    ]
    return _find_words(
        texts, in_word, np.concatenate([texts.bounds, cjk_offsets, cjk_offsets + 3])
    )


def _find_words(texts: TextBytes, in_word: np.ndarray, breaks: np.ndarray) -> Words:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[breaks] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by mixing each of its 8-byte blocks with the block index and summing the results."""
    block_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)

    def read_blocks(offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return block_view[offsets] & _PREFIX_BYTE_MASKS.take(sizes, mode="clip")

    sizes = ends - starts
    hashes = _mix_bits(read_blocks(starts, sizes))
    long_ranges = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, tail_counts)
    tail_starts = tail_counts.cumsum() - tail_counts
    block_indices = np.arange(len(range_indices)) - np.repeat(
        tail_starts - 1, tail_counts
    )
    tail_blocks = read_blocks(
        starts[range_indices] + 8 * block_indices,
        sizes[range_indices] - 8 * block_indices,
    )
    hashes[long_ranges] += np.add.reduceat(
        _mix_bits(tail_blocks + block_indices.view(np.uint64) * _INCREMENT), tail_starts
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    return values
