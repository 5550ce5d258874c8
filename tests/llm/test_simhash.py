"""Test SimHash fingerprints, the byte index and connected components against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from holdfast.errors import InputError
from holdfast.llm.byte_index import hamming_components
from holdfast.llm.components import connected_components
from holdfast.llm.queries import simhash_groups
from holdfast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import corpus


def fingerprint(text):
    words = corpus.split_words(corpus.lowercase_ascii(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_by_hamming_distance(fingerprints, max_distance=4):
    """Map each key to the smallest key in its connected component, linking fingerprints within `max_distance` bits."""
    pairs = combinations(fingerprints.items(), 2)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if ((x ^ y) % 2**64).bit_count() <= max_distance
        ),
    )


def generate_clustered_fingerprints():
    rng, fingerprints = random.Random(5), set()
    for size, bits in [
        (250, range(0, 64, 5)),
        (150, range(24, 64)),
        *[(4, range(64))] * 60,
    ]:
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
            for _ in range(size)
        }
    # Add one pair per combination of four differing bytes, so that every shard layout is needed.
    for positions in combinations(range(8), 4):
        center = rng.getrandbits(64)
        fingerprints |= {
            center,
            center
            ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
        }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("distance", "block_size", "shard_bytes"),
    [(4, 256, None), (4, 8, 2), (4, 16, 4), (2, 64, 3), (7, 256, None)],
)
def test_hamming_components_match_brute_force(spark, distance, block_size, shard_bytes):
    values = generate_clustered_fingerprints()
    fingerprints_df = corpus.table(
        spark, [(value,) for value in values * 2], "fingerprint bigint"
    )
    expected = cluster_by_hamming_distance({value: value for value in values}, distance)
    actual = hamming_components(
        fingerprints_df, distance, block_size, shard_bytes
    ).collect()
    assert sorted(actual) == sorted(
        (value, root) for value, root in expected.items() if value != root
    )


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(InputError, match="0 to 7"):
        hamming_components(spark.range(1).toDF("fingerprint"), 8)


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1_000, 1_040), 40)
    edges = [(n, n + 1) for n in range(40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5_000, n) for n in range(2_000, 2_300)]
    edges += [
        (rng.randrange(3_000, 3_100), rng.randrange(3_000, 3_100)) for _ in range(70)
    ] + [(7, 7), (1, 0)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        corpus.table(spark, edges, "node bigint, root bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(spark):
    long_text = corpus.generate_text(1, 70_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        "a b c d e",
        "two words",
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.create_docs_with_ids(spark, texts), "fingerprint", "root"
    )
    actual = corpus.by_id(near_duplicate_groups(docs_df))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts)}
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == cluster_by_hamming_distance(fingerprints)
    assert [actual[doc_id].component_id for doc_id in (0, 1, 2, 11, 13)] == [
        0,
        0,
        0,
        10,
        4,
    ]
    assert near_duplicate_groups(corpus.create_docs_with_ids(spark, [])).count() == 0


def test_keeps_one_row_per_near_duplicate_group(spark):
    a, b, c = (corpus.generate_text(seed, 100) for seed in range(3))
    rows = [(1, a), (1, a), (None, a), (1, b), (None, c), (None, c), (8, None), (9, "")]
    rows += [(n, a) for n in range(10, 300)]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "leader", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([(1, a), (1, b), (None, c), (8, None)])


def test_query_groups_match_reference(spark, medium_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in corpus.read_parquet_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in cluster_by_hamming_distance(fingerprints).items()
    ]
    assert sorted(simhash_groups(spark, medium_dir).collect()) == sorted(expected)
