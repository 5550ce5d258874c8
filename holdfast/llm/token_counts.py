"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining bytes. Also, of all tokens ending at a given
byte, exactly one is compatible with the last token of the preceding prefix, meaning no merge crosses their boundary
(Berglund and van der Merwe, 2023). A single pass therefore finds each prefix's last token, and the prefix's count is
one more than the count before that token. Counts are not monotonic in prefix length, so binary search with an encoder
would not be exact.
"""

import math
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from holdfast.errors import InputError
from holdfast.llm.columns import sanitized_text
from holdfast.llm.pieces import PreTokens
from holdfast.llm.tasks import with_arrow_columns
from holdfast.llm.texts import Texts, to_list_array, ranges
from holdfast.llm.vocabulary import Vocabulary

_START = -1
_PAIR_CACHE_SIZE = 2**18


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    budget: int,
    text_col: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` (more tokens than ``budget``) and ``fit_chars``.

    ``fit_chars`` is the length of the longest prefix that encodes to at most ``budget`` tokens. ``keep_prefixes`` also
    adds ``prefix_tokens``, whose element i is the count for the first i + 1 code points. Store it to query other
    lengths or budgets later with ``tokens_in_prefix`` and ``longest_prefix``, which do not need a tokenizer.

    Counts match ``bpe.encode`` on each prefix, and are all 0 for null or empty text. Rows, including duplicates, are
    processed independently without a shuffle. Input columns with the same names as the output columns are replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(vocabulary)
    )

    def compute_counts(array: pa.Array) -> list:
        texts = Texts.of(array)
        counts, offsets = broadcast_counter.value.by_character(texts)
        totals = np.where(
            np.diff(offsets) > 0, np.append(counts, np.int32(0))[offsets[1:] - 1], 0
        )
        ends_in_budget = np.flatnonzero(np.append(True, counts <= budget))
        fit_chars = np.maximum(
            ends_in_budget[np.searchsorted(ends_in_budget, offsets[1:], "right") - 1]
            - offsets[:-1],
            0,
        )
        columns = [np.diff(texts.bounds), totals, totals > budget, fit_chars]
        return [*columns, to_list_array(offsets, counts)] if keep_prefixes else columns

    schema = "n_bytes bigint, n_tokens bigint, over_limit boolean, fit_chars bigint"
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"
    return with_arrow_columns(docs, [sanitized_text(text_col)], schema, compute_counts)


def tokens_in_prefix(prefix_tokens: Column, length: Column | int) -> Column:
    """Return the token count of a text truncated to ``length`` code points."""
    return coalesce(
        get(prefix_tokens, least(lit(length), size(prefix_tokens)).cast("int") - 1),
        lit(0),
    )


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    lengths_in_budget = transform(
        prefix_tokens, lambda count, i: when(count <= budget, i + 1)
    )
    return coalesce(array_max(lengths_in_budget), lit(0))


class PrefixCounter:
    """Computes token counts for every prefix in a batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        rank_by_token = np.full(len(vocabulary.tokens), -1)
        ranks = np.arange(len(vocabulary.merges))
        rank_by_token[vocabulary.merges[:, 2]] = ranks
        if (rank_by_token[vocabulary.merges].max(axis=1) > ranks).any():
            raise InputError(
                "prefix counts need merges that make each token once, before it is used"
            )
        self._vocabulary = vocabulary

    def by_character(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each code point, and the text offsets into those counts."""
        is_char_end = np.roll(~texts.continues, -1)
        return self._by_byte(texts)[is_char_end], texts.character_offsets(texts.bounds)

    def _by_byte(self, texts: Texts) -> np.ndarray:
        """Count the tokens of each byte prefix by summing over its complete pre-tokens and its trailing partial one."""
        pre_tokens = PreTokens(texts, self._vocabulary.added)
        offsets = Texts.of(pre_tokens.distinct).bounds
        pre_token_counts = []
        for pre_token in pre_tokens.distinct.to_pylist():
            pre_token_counts += (
                [1] * len(pre_token)
                if pre_token in self._vocabulary.added
                else self._within_piece(pre_token)
            )
        deltas = np.diff(np.array(pre_token_counts, np.int32), prepend=np.int32(0))
        deltas[offsets[:-1]] = 1
        cumulative_counts = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(
            to_list_array(offsets, deltas).take(pre_tokens.codes).values.to_numpy(),
            out=cumulative_counts[1:],
        )

        counts = cumulative_counts[1:].copy()
        for starts, ends in pre_tokens.fragile:
            if len(starts):
                excerpt_counts = self._by_byte(texts.excerpts(starts, ends))
                counts[ranges(starts, ends - starts)] = (
                    np.repeat(cumulative_counts[starts], ends - starts) + excerpt_counts
                )
        counts -= np.repeat(cumulative_counts[texts.bounds[:-1]], np.diff(texts.bounds))
        return counts

    def _within_piece(self, pre_token: bytes) -> list[int]:
        """Return the token counts for the first 1, 2, ... bytes of a pre-token."""
        last_tokens = [_START]
        counts = [0]
        prefix_length = 0
        is_compatible = self._may_follow
        for end, (token, token_length) in self._finder.iter(
            pre_token.decode("latin-1")
        ):
            if end == prefix_length and is_compatible(
                last_tokens[-token_length], token
            ):
                last_tokens.append(token)
                counts.append(counts[-token_length] + 1)
                prefix_length += 1
        return counts[1:]

    @cached_property
    def _may_follow(self):
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {(left, right): rank for rank, left, right in self._origins.values()}

    @cached_property
    def _origins(self) -> dict[int, tuple[int, int, int]]:
        """Mapping from each merged token to the ``(rank, left, right)`` of the merge that produces it."""
        return {
            merged: (rank, left, right)
            for rank, (left, right, merged) in enumerate(
                self._vocabulary.merges.tolist()
            )
        }

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton matching the tokens ending at each byte, except those that don't encode to themselves."""
        reachable_tokens = set(self._vocabulary.byte_ids.tolist())
        for token, (rank, left, right) in self._origins.items():
            if (
                left in reachable_tokens
                and right in reachable_tokens
                and self._stay_apart(left, right, rank)
            ):
                reachable_tokens.add(token)
        automaton = ahocorasick.Automaton()
        for token in reachable_tokens:
            token_bytes = self._vocabulary.tokens[token]
            automaton.add_word(token_bytes.decode("latin-1"), (token, len(token_bytes)))
        automaton.make_automaton()
        return automaton

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two adjacent tokens form without any merge ranked below ``rank_limit`` crossing their boundary.

        Merges adjacent to the boundary are undone in reverse order to check every intermediate pair that spans it.
        Merges of equal rank apply left to right, so ties favour the left token, then the boundary, then the right token.
        """
        no_merge = (-1, None, None)
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins.get(left, no_merge)
            right_rank, right_inner, _ = self._origins.get(right, no_merge)
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False
