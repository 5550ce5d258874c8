"""Cluster 64-bit fingerprints by Hamming distance using a byte-position inverted index and a count filter.

Fingerprints that differ in at most d bits match in at least 8 - d of their 8 bytes. The index has one posting
list per (position, byte value). Scanning the lists counts the matching bytes for each pair. Pairs with at least
8 - d matches become candidates and are verified with a popcount.

A single index over n fingerprints would generate n * n / 64 matches, so it is sharded by the first few bytes that
a pair can share. With a two-byte shard key, each fingerprint goes to 15 shards of n / 65,536 entries, and each shard
counts only the positions after its key. Pairs stay local to a task, which emits a spanning forest of verified pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from holdfast.errors import InputError
from holdfast.llm.components import connected_components
from holdfast.llm.tasks import distribute_library
from holdfast.llm.texts import key_change_mask, ranges
from holdfast.operators.lookups import lookup_join
from holdfast.runtime import materialize

BLOCK_SIZE = 256
_ROWS_PER_BATCH = 2_048


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    block_size: int = BLOCK_SIZE,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    Neither ``block_size`` nor ``shard_bytes`` affects the result. The default shard key is the shortest (at least
    two bytes) that keeps the average shard within half a block. Shards larger than ``block_size`` are hash-partitioned
    into blocks. Each block is searched independently first, which connects most of a large near-duplicate cluster.
    Only entries outside the shard's largest component are then compared against the other blocks.
    """
    if not 0 <= max_distance <= 7:
        raise InputError(
            "the distance must be 0 to 7 bits, or near fingerprints need not share any byte"
        )
    distribute_library(fingerprints.sparkSession)
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    if shard_bytes is None:
        count = distinct_fingerprints.count()
        shard_bytes = next(
            width for width in range(2, 9) if 2 * count <= block_size * 256**width
        )
    entries = _assign_shards(distinct_fingerprints, 8 - max_distance, shard_bytes)

    shard_sizes = entries.groupBy("shard").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_shards = materialize(shard_sizes.filter("blocks > 1"))
    entries = lookup_join(entries, skewed_shards, ["shard"], "fingerprint").fillna(
        {"blocks": 1}
    )
    blocks = entries.withColumns(
        {"tile": _block_id("blocks"), "probes": lit(True), "root": col("fingerprint")}
    )
    components = connected_components(
        materialize(_find_neighbor_edges(blocks, max_distance))
    )
    if not skewed_shards.isEmpty():
        tiles = _build_cross_block_tiles(
            entries.filter("blocks > 1"), components, block_size
        )
        cross_block_edges = materialize(_find_neighbor_edges(tiles, max_distance))
        if not cross_block_edges.isEmpty():
            components = connected_components(components.union(cross_block_edges))
    return components.toDF("fingerprint", "root")


def _assign_shards(
    fingerprints: DataFrame, min_matches: int, shard_bytes: int
) -> DataFrame:
    """Assign each fingerprint to one shard per combination of positions that could be a pair's first matching bytes.

    Within a ``shard``, a candidate pair must match in ``needed`` more bytes at or after position ``tally_from``.
    """
    width = min(shard_bytes, min_matches)
    implied_matches = min(width, min_matches - 1)
    shard_specs = []
    for positions in combinations(range(8 - min_matches + width), width):
        mask = int.from_bytes(
            bytes(255 * (position in positions) for position in range(8)),
            "little",
            signed=True,
        )
        scan_start = positions[implied_matches - 1] + 1 if implied_matches else 0
        shard_specs.append(
            struct(
                lit(mask).cast("bigint").alias("mask"),
                lit(scan_start).alias("tally_from"),
            )
        )
    shard = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = fingerprints.select("fingerprint", inline(array(*shard_specs)))
    return entries.withColumns(
        {"shard": shard, "needed": lit(min_matches - implied_matches)}
    ).drop("mask")


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("shard", "fingerprint"), col(block_count_col))


def _build_cross_block_tiles(
    entries: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that pair each block of entries outside a shard's largest component with each block of the shard."""
    members = entries.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    shard_stats = (
        members.groupBy("shard", "root")
        .count()
        .groupBy("shard")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("stray_blocks"),
        )
    )
    members = lookup_join(
        members,
        shard_stats.filter("stray_blocks > 0"),
        ["shard"],
        "fingerprint",
        "inner",
    )

    def explode_block_ids(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    probes = members.filter("root != largest").withColumn(
        "across", explode_block_ids("blocks")
    )
    probes = probes.withColumns(
        {"down": _block_id("stray_blocks"), "probes": lit(True)}
    )
    targets = members.withColumn("down", explode_block_ids("stray_blocks"))
    targets = targets.withColumns({"across": _block_id("blocks"), "probes": lit(False)})
    return probes.unionByName(targets).withColumn(
        "tile", col("down") * col("blocks") + col("across")
    )


def _find_neighbor_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting each probe's ``root`` to the roots of entries within ``max_distance`` in its tile."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_tiles(batches):
            fingerprints = rows["fingerprint"]
            left, right = _find_candidate_pairs(rows)
            is_neighbor = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield _spanning_forest(rows["root"], left[is_neighbor], right[is_neighbor])

    tiles = tiles.select(
        "shard", "tile", "probes", "fingerprint", "root", "tally_from", "needed"
    )
    sorted_tiles = tiles.repartition("shard", "tile").sortWithinPartitions(
        "shard", "tile", desc("probes")
    )
    return sorted_tiles.mapInArrow(search_partition, "node bigint, root bigint")


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = np.rec.fromarrays(
            [c.to_numpy(zero_copy_only=False) for c in batch.columns],
            names=batch.schema.names,
        )
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            buffer = np.concatenate([*pending, rows[start : start + _ROWS_PER_BATCH]])
            last_tile_start = np.flatnonzero(
                key_change_mask(buffer["shard"], buffer["tile"])
            )[-1]
            pending = [buffer[last_tile_start:]]
            yield buffer[:last_tile_start]
    yield from pending


def _find_candidate_pairs(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of rows in the same tile that share enough posting lists. The left row is always a probe."""
    tile_ids = np.cumsum(key_change_mask(rows["shard"], rows["tile"]))
    pair_keys = []
    for position in range(8):
        postings = np.flatnonzero(rows["tally_from"] <= position)
        keys = (
            tile_ids[postings] << 8
            | rows["fingerprint"][postings] >> 8 * position & 255
        )
        order = np.argsort(keys, kind="stable")
        postings, keys, next_pos = (
            postings[order],
            keys[order],
            np.arange(1, len(postings) + 1),
        )
        pair_counts = (np.searchsorted(keys, keys, "right") - next_pos) * rows[
            "probes"
        ][postings]
        pair_keys.append(
            np.repeat(postings, pair_counts) * len(rows)
            + postings[ranges(next_pos, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    left, right = np.divmod(pairs, len(rows))
    is_candidate = match_counts >= rows["needed"][left]
    return left[is_candidate], right[is_candidate]


def _spanning_forest(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Run union-find on the row pairs and return an edge from each non-root label to its component's smallest label."""
    nodes, row_to_node = np.unique(labels, return_inverse=True)
    roots = np.arange(len(nodes))
    left = row_to_node[left]
    right = row_to_node[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
