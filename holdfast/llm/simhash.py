"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

import uuid
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from holdfast.llm.byte_index import hamming_components
from holdfast.llm.columns import quoted_column, sanitized_text
from holdfast.llm.tasks import with_arrow_columns
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_SHINGLES_PER_BATCH = 65_536


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a bigint whose bits are those set in more than half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle is counted. Text
    shorter than ``shingle_words`` forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs, [sanitized_text(text_col)], "fingerprint bigint", fingerprint_batch
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH])
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. Other columns are not read.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id``
    is the smallest id in the connected component. Only distinct fingerprints are searched, so each exact duplicate
    adds just one row of work. Null and empty texts are matched like any other text with fingerprint 0. Rows that
    share an id are separate documents. ``component_id`` is null only if every id in the component is null.
    """
    grouped_df = _with_canonical_keys(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return grouped_df.select(
        col("row.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` component, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text and then of the whole row, so the
    result is deterministic.
    """
    key_col, rank_col = (f"{name}_{uuid.uuid4().hex}" for name in ("row", "rank"))
    grouped_df = _with_canonical_keys(
        docs, id_col, text_col, shingle_words, max_distance
    )
    canonical_keys = (
        grouped_df.filter("row = leader").select(col("row").alias(key_col)).distinct()
    )
    keyed_df = docs.withColumns(
        {
            key_col: _row_key(id_col, text_col),
            rank_col: xxhash64(struct("*").cast("string")),
        }
    )
    deduped_df = keyed_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
    ).filter(col(rank_col) == 1)
    return deduped_df.join(canonical_keys, key_col, "left_semi").drop(key_col, rank_col)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a row key from the id and a hash of the text. Keys sort by id, with nulls last."""
    doc_id = quoted_column(id_col)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(quoted_column(text_col)).alias("text"),
    )


def _with_canonical_keys(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``leader``, the smallest row key in its component."""
    keyed_df = docs.select(
        _row_key(id_col, text_col).alias("row"), quoted_column(text_col).alias("text")
    )
    fingerprints = materialize(
        with_fingerprints(keyed_df, "text", shingle_words).drop("text")
    )
    components = lookup_join(
        fingerprints,
        hamming_components(fingerprints, max_distance),
        ["fingerprint"],
        "row",
        broadcast_bytes=0,
    )
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = components.groupBy("root").agg(
        F.min("row").alias("leader"), count("*").alias("size")
    )
    joined_df = lookup_join(
        components,
        groups.filter("size > 1").drop("size"),
        ["root"],
        "row",
        broadcast_bytes=0,
    )
    return joined_df.withColumn("leader", coalesce("leader", "row"))
