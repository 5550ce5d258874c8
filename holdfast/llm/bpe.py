"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Each leaf stores the rank and position of an adjacent token pair, and each internal node stores the minimum of its
children, so the root is the leftmost pair with the lowest rank. A merge updates three leaves in O(log n) each, so
encoding a pre-token (piece) of n bytes takes O(n log n). Each distinct piece in a batch has its own tree. Merges
are vectorized across trees, with a scalar fallback once only a few trees remain active.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.columns import quoted_column, sanitized_text
from holdfast.llm.pieces import PreTokens
from holdfast.llm.tasks import with_arrow_columns
from holdfast.llm.texts import (
    Texts,
    lengths_to_offsets,
    list_offsets,
    to_list_array,
    ranges,
)
from holdfast.llm.vocabulary import Vocabulary

_DELETED = -1
_NO_MERGE = np.iinfo(np.int64).max
_LEAVES_PER_BATCH = 2**16
# One vectorized step costs about as much as this many scalar merges.
_MIN_VECTORIZED_BATCH = 32


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into ``token_ids``, replacing any existing column of that name.

    No BOS/EOS tokens are inserted, but added tokens in the text map to their IDs. Null or empty text produces no
    tokens. Rows are encoded independently, including duplicates, with no shuffle.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return with_arrow_columns(
        docs,
        [sanitized_text(text_col)],
        "token_ids array<int>",
        lambda texts: [codec.value.encode(texts)],
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` text column, replacing any existing column of that name.

    Added tokens are included in the output. Null and unknown IDs are skipped, a null list decodes to an empty
    string, and invalid UTF-8 bytes become U+FFFD.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))
    return with_arrow_columns(
        docs,
        [quoted_column(ids_col)],
        "decoded string",
        lambda ids: [codec.value.decode(ids)],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` using one Python worker per task instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def encode_and_decode(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)]

    return with_arrow_columns(
        docs,
        [sanitized_text(text_col)],
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )


class MinSegmentTrees:
    """A batch of equal-height min segment trees. Leaves are indexed globally, with ``2 ** height`` per tree."""

    def __init__(self, leaves: np.ndarray, height: int):
        levels = [leaves]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.concatenate(levels)
        self._shifts = np.arange(height + 1)
        self._level_starts = lengths_to_offsets([len(level) for level in levels])[:-1]
        self.roots = self._nodes[self._level_starts[-1] :]
        self._cells = memoryview(self._nodes)
        *self._below_roots, self._roots_start = self._level_starts.tolist()

    def update(self, leaf_indices: np.ndarray, values: np.ndarray | int) -> None:
        """Update at most one leaf per tree, recomputing ancestors as a running minimum over the path's siblings."""
        indices = leaf_indices[:, None] >> self._shifts
        path = np.empty_like(indices)
        path[:, 0] = values
        path[:, 1:] = self._nodes[self._level_starts[:-1] + (indices[:, :-1] ^ 1)]
        self._nodes[self._level_starts + indices] = np.minimum.accumulate(path, axis=1)

    def update_one(self, index: int, value: int) -> None:
        """Update a single leaf and propagate upward, stopping at the first unchanged node."""
        nodes = self._cells
        for start in self._below_roots:
            if nodes[start + index] == value:
                return
            nodes[start + index] = value
            if (sibling := nodes[start + (index ^ 1)]) < value:
                value = sibling
            index >>= 1
        nodes[self._roots_start + index] = value


class Codec:
    """BPE encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = PreTokens(Texts.of(texts), self._vocabulary.added)
        piece_tokens = self._encode_pieces(pieces.distinct).take(pieces.codes)
        return to_list_array(
            piece_tokens.offsets.to_numpy()[pieces.bounds], piece_tokens.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._vocabulary.tokens)
        token_bytes = Texts.of(
            self._spellings.take(
                np.where((flat_ids >= 0) & (flat_ids < unk_id), flat_ids, unk_id)
            )
        )
        texts = Texts(token_bytes.data, token_bytes.bounds[list_offsets(ids)])
        return [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self._vocabulary.tokens, b""], pa.large_binary())

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self._pair(*self._vocabulary.merges.T[:2]))

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._ranks.tolist())}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (len(self._vocabulary.tokens) + 1) + right

    def _encode_pieces(self, distinct_pieces: pa.Array) -> pa.ListArray:
        pieces = Texts.of(distinct_pieces)
        starts = pieces.bounds[:-1]
        lengths = np.diff(pieces.bounds)
        tokens = self._vocabulary.byte_ids[pieces.octets]
        # Each tree has at least one padding leaf to separate its piece from the next.
        heights = np.frexp(lengths)[1]
        for content, token_id in self._vocabulary.added.items():
            if (piece := distinct_pieces.index(content).as_py()) >= 0:
                tokens[starts[piece] : starts[piece] + lengths[piece]] = [token_id] + [
                    _DELETED
                ] * (len(content) - 1)
                heights[piece] = 0
        for height in np.unique(heights[heights > 1]).tolist():
            piece_indices = np.flatnonzero(heights == height)
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            for batch in np.split(
                piece_indices, range(batch_size, len(piece_indices), batch_size)
            ):
                positions = ranges(starts[batch], lengths[batch])
                leaf_indices = ranges(np.arange(len(batch)) << height, lengths[batch])
                padded = np.full(len(batch) << height, _DELETED)
                padded[leaf_indices] = tokens[positions]
                self._merge(padded, leaf_indices, height)
                tokens[positions] = padded[leaf_indices]
        valid_positions = np.flatnonzero(tokens != _DELETED)
        return to_list_array(
            np.searchsorted(valid_positions, pieces.bounds), tokens[valid_positions]
        )

    def _merge(self, tokens: np.ndarray, leaf_indices: np.ndarray, height: int) -> None:
        """Merge in place until no mergeable pair remains. Each merged token replaces the left token of its pair."""
        next_pos = np.arange(len(tokens)) + 1
        prev_pos = np.arange(len(tokens)) - 1

        def compute_priorities(positions: np.ndarray) -> np.ndarray:
            ranks = self._ranks.get_indexer(
                self._pair(tokens[positions], tokens[next_pos[positions]])
            )
            return np.where(ranks < 0, _NO_MERGE, ranks << 32 | positions)

        leaves = np.full(len(tokens), _NO_MERGE)
        leaves[leaf_indices] = compute_priorities(leaf_indices)
        trees = MinSegmentTrees(leaves, height)
        while (
            len(best := trees.roots[trees.roots != _NO_MERGE]) >= _MIN_VECTORIZED_BATCH
        ):
            left = best & 0xFFFFFFFF
            right = next_pos[left]
            tokens[left], tokens[right] = (
                self._vocabulary.merges[best >> 32, 2],
                _DELETED,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            predecessors = prev_pos[left][tokens[prev_pos[left]] != _DELETED]
            priorities = compute_priorities(np.concatenate([left, predecessors]))
            trees.update(right, _NO_MERGE)
            trees.update(left, priorities[: len(left)])
            trees.update(predecessors, priorities[len(left) :])
        self._finish(trees, *map(memoryview, (tokens, prev_pos, next_pos)))

    def _finish(
        self,
        trees: MinSegmentTrees,
        tokens: memoryview,
        prev_pos: memoryview,
        next_pos: memoryview,
    ) -> None:
        """Apply the remaining merges one tree at a time. Very long pieces are merged entirely on this scalar path."""
        roots = memoryview(trees.roots)
        merged_ids = memoryview(self._vocabulary.merges[:, 2])
        for tree in np.flatnonzero(trees.roots != _NO_MERGE).tolist():
            while (best := roots[tree]) != _NO_MERGE:
                left = best & 0xFFFFFFFF
                right = next_pos[left]
                tokens[left], tokens[right] = merged_ids[best >> 32], _DELETED
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                trees.update_one(right, _NO_MERGE)
                for pos in (prev_pos[left], left):
                    if tokens[pos] != _DELETED:
                        rank = self._rank_of.get(
                            self._pair(tokens[pos], tokens[next_pos[pos]])
                        )
                        trees.update_one(
                            pos, _NO_MERGE if rank is None else rank << 32 | pos
                        )
