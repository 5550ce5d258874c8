"""Detect and remove benchmark passages from training documents.

Benchmark items are compiled into a suffix automaton, and each document streams through it word by word, so the cost
per word does not depend on the number of items. Words are runs of ASCII letters, digits and non-ASCII characters,
with ASCII letters lowercased.
"""

import math
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from holdfast.llm.automaton import WindowMatcher
from holdfast.llm.columns import SPANS_SCHEMA, quoted_column, sanitized_text
from holdfast.llm.tasks import with_arrow_columns
from holdfast.llm.texts import (
    NON_ALPHANUMERIC,
    Texts,
    Words,
    coverage_mask,
    to_list_array,
    find_runs,
)
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import materialize

WINDOW = 13
MAX_COVERAGE_PERCENT = 5
AUTOMATON_BYTES = 8 * 2**20

# Result of matching one text against one automaton: matched word indices, item IDs and longest match length.
_MATCH_SCHEMA = "struct<words:array<int>,items:array<string>,longest:int>"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    max_coverage_percent: float = MAX_COVERAGE_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
    min_cut_words: int = 1,
) -> DataFrame:
    """Flag document words that match a ``window``-word n-gram of a benchmark item, or a shorter item in full.

    Adds ``n_words``; ``n_hit``; ``item_ids``, as sorted strings; ``longest_match``, the word count of the longest item
    passage ending in a matched window; ``hit_spans``; ``clean_text``; and ``contaminated``, true if there are hits and
    they cover at least ``max_coverage_percent`` of the words. Input columns with these names are replaced.

    ``clean_text`` omits matched spans of at least ``min_cut_words`` words, or all of them if the text is contaminated.
    Raise that threshold if items can be common phrases, such as a one-word answer.

    Null text is treated as empty. Each row is evaluated in full and independently, including duplicates. Items without
    words never match, items and IDs are deduplicated, and an item with a null ID can match but is not listed.

    An automaton uses about 30 times its text size in memory. Items are therefore hash-partitioned into shards of about
    ``automaton_bytes``, and each shard requires one scan of the documents. With a single shard, documents are not
    shuffled.
    """
    sc = docs.sparkSession.sparkContext
    items = (
        items.select(
            quoted_column(item_id_col).cast("string"), sanitized_text(item_text_col)
        )
        .toDF("id", "text")
        .distinct()
    )
    items = materialize(items)
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "id", "text")))).first()[0] or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)

    def broadcast_shard(shard_id: int):
        shard_items = items.filter(
            pmod(xxhash64("id", "text"), lit(n_shards)) == shard_id
        )
        return sc.broadcast(BenchmarkIndex(shard_items.toArrow(), window))

    digest_col, prior_matches_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "earlier")
    )
    if n_shards > 1:
        matches = reduce(
            DataFrame.union,
            (
                _find_benchmark_matches(docs, text_col, broadcast_shard(shard_id))
                for shard_id in range(1, n_shards)
            ),
        )
        matches = (
            matches.groupBy("digest")
            .agg(collect_list("finding"))
            .toDF(digest_col, prior_matches_col)
        )
        docs = _join_matches(
            docs.withColumn(digest_col, _text_digest(text_col)), matches, digest_col
        )
    else:
        docs = docs.withColumn(
            prior_matches_col, lit(None).cast(f"array<{_MATCH_SCHEMA}>")
        )

    final_shard = broadcast_shard(0)
    schema = f"n_words bigint, n_hit bigint, item_ids array<string>, longest_match bigint, hit_spans {SPANS_SCHEMA}"
    schema += ", clean_text string, contaminated boolean"

    def decontaminate_batch(texts: pa.Array, prior_matches: pa.Array) -> list:
        return _measure_contamination(
            final_shard.value, texts, prior_matches, max_coverage_percent, min_cut_words
        )

    return with_arrow_columns(
        docs,
        [sanitized_text(text_col), col(prior_matches_col)],
        schema,
        decontaminate_batch,
    ).drop(digest_col, prior_matches_col)


class BenchmarkIndex:
    """Searchable n-gram index over a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = _split_words(items["text"].combine_chunks())
        codes, self._known = words.encode(lower=True)
        self._ids = items["id"].to_pylist()
        self._matcher = WindowMatcher(
            to_list_array(words.bounds, codes).to_pylist(), window
        )

    def find(self, words: Words) -> list[dict | None]:
        """Return the match result for each text, or None for texts with no match."""
        codes, unique_words = words.encode(lower=True)
        codes = pc.index_in(unique_words, self._known).fill_null(-1).to_numpy()[codes]
        # Out-of-vocabulary words reset the automaton, so runs too short to contain a window can be skipped.
        starts, ends = find_runs(codes >= 0, words.bounds)
        is_candidate = ends - starts >= self._matcher.shortest
        hit_mask = np.zeros(len(words), bool)
        windows_by_row = {}
        longest_by_row = {}
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist()
        ):
            for window, match_start, match_end, length in self._matcher.find(
                codes[start:end].tolist()
            ):
                row = words.rows[start]
                hit_mask[start + match_start : start + match_end] = True
                windows_by_row.setdefault(row, set()).add(window)
                longest_by_row[row] = max(longest_by_row.get(row, 0), length)

        matches = [None] * len(words.texts)
        for row, matched_windows in windows_by_row.items():
            matches[row] = {
                "words": np.flatnonzero(
                    hit_mask[words.bounds[row] : words.bounds[row + 1]]
                ).tolist(),
                "items": sorted(
                    {
                        self._ids[item]
                        for item in self._matcher.items_of(matched_windows)
                    }
                    - {None}
                ),
                "longest": longest_by_row[row],
            }
        return matches


def _split_words(texts: pa.Array) -> Words:
    return Words(Texts.of(texts), NON_ALPHANUMERIC)


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(sanitized_text(text_col), 256))


def _find_benchmark_matches(
    docs: DataFrame, text_col: str, index_broadcast
) -> DataFrame:
    """Materialize a (``digest``, ``finding``) row for each distinct matching text, then destroy the broadcast."""
    texts = docs.select(
        _text_digest(text_col).alias("digest"), sanitized_text(text_col).alias("text")
    )
    matches = with_arrow_columns(
        texts,
        [col("text")],
        f"finding {_MATCH_SCHEMA}",
        lambda array: [index_broadcast.value.find(_split_words(array))],
    )
    materialized = materialize(
        matches.filter(col("finding").isNotNull())
        .select("digest", "finding")
        .distinct()
    )
    index_broadcast.destroy()
    return materialized


def _join_matches(docs: DataFrame, matches: DataFrame, digest_col: str) -> DataFrame:
    """Join matches on the text digest, salting hot keys with a hash of the full row to reduce skew."""
    row_hash_col = f"row_{uuid.uuid4().hex}"
    return lookup_join(
        docs.withColumn(row_hash_col, xxhash64(struct("*").cast("string"))),
        matches,
        [digest_col],
        row_hash_col,
    ).drop(row_hash_col)


def _measure_contamination(
    index: BenchmarkIndex,
    texts: pa.Array,
    prior_matches: pa.Array,
    max_percent: float,
    min_cut_words: int,
) -> list:
    words = _split_words(texts)
    hit_mask = np.zeros(len(words), bool)
    item_ids = []
    longest_matches = []
    for word_offset, shard_match, other_matches in zip(
        words.bounds.tolist(), index.find(words), prior_matches.to_pylist()
    ):
        matches = [match for match in (shard_match, *(other_matches or ())) if match]
        for match in matches:
            hit_mask[word_offset:][match["words"]] = True
        item_ids.append(sorted({item for match in matches for item in match["items"]}))
        longest_matches.append(max((match["longest"] for match in matches), default=0))
    n_hit, (starts, ends) = words.totals(hit_mask), find_runs(hit_mask, words.bounds)
    contaminated = (n_hit > 0) & (100 * n_hit >= max_percent * words.counts)
    should_remove = (ends - starts >= min_cut_words) | contaminated[words.rows[starts]]
    clean_texts = words.texts.without(
        *words.byte_ranges(
            coverage_mask(len(words), starts[should_remove], ends[should_remove])
        )
    )
    spans = words.texts.spans(*words.byte_ranges(hit_mask))
    return [
        words.counts,
        n_hit,
        item_ids,
        longest_matches,
        spans,
        clean_texts.to_arrow(),
        contaminated,
    ]
