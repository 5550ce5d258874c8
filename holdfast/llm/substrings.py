"""Deduplicate substrings across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. Wherever a
passage starts in two documents, both copies therefore reach a covered position at the same offset, less than one
period in (Burkhardt and Kärkkäinen, 2003). Hashing a short *anchor* only at covered positions (three in seven for
13-word windows) thus misses no shared window. Anchors found in multiple documents are then extended left and right
into full candidate windows, and those windows determine what is removed. Documents are never compared pairwise.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length
from xxhash import xxh3_64_intdigest

from holdfast.errors import InputError
from holdfast.llm.columns import SPANS_SCHEMA, quoted_column, sanitized_text
from holdfast.llm.occurrences import PACKED_SCHEMA, Exchange
from holdfast.llm.tasks import with_arrow_columns, iter_chunk_slices, distribute_library
from holdfast.llm.texts import Texts, Words, list_offsets, coverage_mask
from holdfast.runtime import get_shuffle_partitions

WINDOW = 13
BUCKET_BYTES = 8 * 2**20


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences produce every residue modulo ``period``."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "DifferenceCover":
        """Return the sparsest perfect cover (up to six residues mod 31) whose anchors span at least half the window."""
        size = max(size for size in range(1, 7) if size * (size - 1) <= window // 2)
        period = size * (size - 1) + 1
        candidates = combinations(range(period), size)
        return cls(
            period,
            next(
                c
                for c in candidates
                if len({(a - b) % period for a in c for b in c}) == period
            ),
        )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` (the text without those spans), replacing input
    columns with the same names. Words are split on ASCII whitespace and compared without normalization, using a hash
    of over 64 bits per window. Windows are matched against the original input, not the deduplicated text.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are unchanged and cause no removals from other rows.

    ``bucket_bytes`` is the amount of text whose hashes a task holds in memory at once. It does not affect the result.
    """
    if window < 1:
        raise InputError("a window needs at least one word")
    spark = docs.sparkSession
    distribute_library(spark)
    doc_id = quoted_column(id_col).cast("bigint")
    text = sanitized_text(text_col)
    total_bytes = docs.agg(F.sum(octet_length(quoted_column(text_col)))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / bucket_bytes), get_shuffle_partitions(spark)
    )
    cover = DifferenceCover.for_window(window)
    # Anchors only select candidate windows, so a short hash is enough: collisions add work but don't affect the result.
    anchor_exchange = Exchange(n_buckets, digest_bytes=4)
    window_exchange = Exchange(n_buckets, digest_bytes=8)
    join_key, ranges_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "ranges"))
    version = crc32(text.cast("binary"))

    def join_ranges(ranges_df: DataFrame) -> DataFrame:
        return docs.join(
            ranges_df.toDF(join_key, ranges_col), doc_id == col(join_key), "left"
        )

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, doc_ids in _iter_non_null_chunks(batches):
            anchor_mask = np.isin(_word_positions(words) % cover.period, cover.residues)
            yield from _emit_window_hashes(
                anchor_exchange,
                words,
                anchor_mask,
                window - cover.period + 1,
                doc_ids,
                np.zeros_like(doc_ids),
            )

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, doc_ids, versions, candidate_ranges in _iter_non_null_chunks(
            batches
        ):
            candidate_mask = _in_ranges(words, candidate_ranges, np.zeros_like(doc_ids))
            yield from _emit_window_hashes(
                window_exchange,
                words,
                candidate_mask,
                window,
                doc_ids,
                versions.to_numpy(),
            )

    anchor_hashes = docs.select(text, doc_id).mapInArrow(hash_anchors, PACKED_SCHEMA)
    candidates_df = anchor_exchange.repeated_ranges(
        anchor_hashes, before=cover.period - 1, after=1, with_first=True
    )
    window_hashes = (
        join_ranges(candidates_df)
        .select(text, doc_id, version, ranges_col)
        .mapInArrow(extend_anchors, PACKED_SCHEMA)
    )
    duplicates_df = window_exchange.repeated_ranges(
        window_hashes, before=0, after=window, with_first=False
    )
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}, kept_text string"
    return with_arrow_columns(
        join_ranges(duplicates_df),
        [text, version, col(ranges_col)],
        schema,
        _remove_ranges,
    ).drop(join_key, ranges_col)


def _iter_non_null_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the words, ids and remaining columns of each chunk, dropping rows that contain nulls.

    Filtering in Spark would give the two document joins different plans and shuffle the texts twice.
    """
    for batch in batches:
        texts, doc_ids, *extra_columns = batch.drop_null().columns
        for chunk in iter_chunk_slices(texts):
            yield Words(Texts.of(texts[chunk])), doc_ids[chunk].to_numpy(), *(
                column[chunk] for column in extra_columns
            )


def _word_positions(words: Words) -> np.ndarray:
    return np.arange(len(words)) - words.bounds[words.rows]


def _emit_window_hashes(
    exchange: Exchange,
    words: Words,
    start_mask: np.ndarray,
    length: int,
    doc_ids: np.ndarray,
    versions: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit a routing hash and a digest for each window of ``length`` words whose first word is in ``start_mask``.

    Both are sums of the word hashes multiplied by pseudorandom odd coefficients.
    """
    starts = np.flatnonzero(start_mask)
    starts = starts[starts + length <= words.bounds[words.rows[starts] + 1]]
    codes, unique_words = words.encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words.to_numpy(zero_copy_only=False)), np.uint64
    )[codes]
    routing_hashes, digests = np.zeros((2, len(starts)), np.uint64)
    for offset in range(length):
        hashes = word_hashes[starts + offset]
        routing_hashes += hashes * np.uint64(xxh3_64_intdigest(b"route", offset) | 1)
        digests += hashes * np.uint64(xxh3_64_intdigest(b"digest", offset) | 1)
    rows = words.rows[starts]
    return exchange.send(
        routing_hashes,
        digests,
        doc_ids[rows],
        versions[rows],
        starts - words.bounds[rows],
    )


def _in_ranges(words: Words, ranges: pa.ListArray, versions: np.ndarray) -> np.ndarray:
    """Return a mask of the words inside their row's ranges, ignoring ranges for other versions of the text."""
    rows = np.repeat(np.arange(len(ranges)), np.diff(list_offsets(ranges)))
    range_versions, starts, ends = (
        field.to_numpy() for field in ranges.flatten().flatten()
    )
    version_matches = range_versions == versions[rows]
    starts, ends = (
        words.bounds[rows] + np.clip(positions, 0, words.counts[rows])
        for positions in (starts, ends)
    )
    return coverage_mask(len(words), starts[version_matches], ends[version_matches])


def _remove_ranges(texts: pa.Array, versions: pa.Array, ranges: pa.ListArray) -> list:
    words = Words(Texts.of(texts))
    removed_mask = _in_ranges(words, ranges, versions.to_numpy())
    byte_ranges = words.byte_ranges(removed_mask)
    return [
        words.counts,
        words.totals(removed_mask),
        words.texts.spans(*byte_ranges),
        words.texts.without(*byte_ranges).to_arrow(),
    ]
