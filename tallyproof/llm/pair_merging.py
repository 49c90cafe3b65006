"""BPE merging with a segment tree, in O(n log n) time for a piece of n bytes.

The tree has one leaf per byte position. The leaf at the start of each current token stores a (rank, position) key for
merging that token with the next one. Each internal node stores the minimum of its children, so the root is the leftmost
lowest-rank pair. A merge updates three leaves: those of the pair's left and right tokens and of the preceding token.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pandas as pd

ABSENT = -1

_NO_PAIR = 2**62


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece of any length by merging adjacent tokens, lowest rank first, until no pair can be merged.

    The tree and the doubly linked token list are packed arrays that use 32 bytes per input byte.
    """
    size = len(piece)
    next_start = array("q", range(1, size + 1))
    prev_start = array("q", range(-1, size))

    def get_pair_key(start: int) -> int:
        right_start = next_start[start]
        rank = (
            ranks.get(piece[start : next_start[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank * size + start

    def update(position: int, key: int) -> None:
        node = size + position
        while node and tree[node] != key:
            tree[node] = key
            node, key = node >> 1, min(key, tree[node ^ 1])

    tree = array("q", [_NO_PAIR]) * size
    tree.extend(map(get_pair_key, range(size)))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while size and tree[1] != _NO_PAIR:
        start = tree[1] % size
        right_start = next_start[start]
        next_start[start] = next_start[right_start]
        prev_start[next_start[start]] = start
        update(right_start, _NO_PAIR)
        if start:
            update(prev_start[start], get_pair_key(prev_start[start]))
        update(start, get_pair_key(start))

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return token_ids


class BatchMerger:
    """Vectorized BPE merging for short pieces. Each piece has its own tree, and each step merges one pair per piece."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(pair_ranks.keys(), dtype=np.int64)
        self._ranks = np.array([*pair_ranks.values(), ABSENT])

    def merge(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge rows of single-byte token ids, returning each token's id at its start and ``ABSENT`` elsewhere.

        The width must be a power of two, and each row must be padded with at least one ``ABSENT``.
        """
        n_rows, width = byte_ids.shape
        # Positions index the flattened batch. Padding prevents merges across rows.
        token_ids = byte_ids.astype(np.int64).ravel()
        positions = np.arange(n_rows * width)
        next_start = np.roll(positions, -1)
        prev_start = np.roll(positions, 1)
        trees = np.empty((n_rows, 2 * width), np.int64)
        nodes = trees.ravel()
        height = width.bit_length() - 1

        def get_pair_keys(starts: np.ndarray) -> np.ndarray:
            ranks = self._ranks[
                self._pairs.get_indexer(
                    token_ids[starts] << 32 | token_ids[next_start[starts]]
                )
            ]
            return np.where(ranks == ABSENT, _NO_PAIR, ranks << 32 | starts)

        def update(starts: np.ndarray, keys: np.ndarray | int) -> None:
            tree_offset = starts >> height << height + 1
            node = starts & width - 1 | width
            nodes[tree_offset + node] = keys
            for _ in range(height):
                node, keys = node >> 1, np.minimum(
                    keys, nodes[tree_offset + (node ^ 1)]
                )
                nodes[tree_offset + node] = keys

        trees[:, width:] = get_pair_keys(positions).reshape(n_rows, width)
        for level in (width >> step for step in range(1, height + 1)):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        active_rows = np.arange(n_rows)
        while len(active_rows := active_rows[trees[active_rows, 1] != _NO_PAIR]):
            ranks, starts = np.divmod(trees[active_rows, 1], 2**32)
            right_starts = next_start[starts]
            token_ids[starts], token_ids[right_starts] = ranks, ABSENT
            next_start[starts] = next_start[right_starts]
            prev_start[next_start[starts]] = starts
            update(right_starts, _NO_PAIR)
            update(prev_start[starts], get_pair_keys(prev_start[starts]))
            update(starts, get_pair_keys(starts))
        return token_ids.reshape(n_rows, width)
