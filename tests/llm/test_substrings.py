"""Test substring deduplication against a brute-force n-gram index."""

from itertools import product

import numpy as np
import pytest

from holdfast.llm.occurrences import Exchange
from holdfast.llm.queries import repeated_passages
from holdfast.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm import corpus


def make_reference_deduplicator(rows, window=13):
    """Return a function that maps a document's ID and text to the words remaining after deduplication."""

    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(corpus.split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)

    def deduplicate(doc_id, text):
        words = corpus.split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        return [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]

    return deduplicate


def assert_dedup_matches_reference(docs_df, rows, window=13, **options):
    actual = remove_repeated_passages(docs_df, window=window, **options).collect()
    deduplicate = make_reference_deduplicator(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        words = corpus.split_words(row.text)
        expected = deduplicate(row.doc_id, row.text)
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(expected))
        assert corpus.split_words(row.kept_text) == expected
        assert row.kept_text == corpus.remove_spans(row.text or "", row.removed_spans)
    return actual


@pytest.mark.parametrize("window", [1, 4, 13, 25, 50, 200])
def test_difference_cover_has_common_shift_for_every_position_pair(window):
    cover = DifferenceCover.for_window(window)
    assert 2 * (window - cover.period + 1) >= window
    for i, j in product(range(cover.period), repeat=2):
        shifted_pairs = (
            {(i + shift) % cover.period, (j + shift) % cover.period}
            for shift in range(cover.period)
        )
        assert any(pair <= set(cover.residues) for pair in shifted_pairs)


def test_removes_13_word_but_not_12_word_duplicates_at_every_alignment(spark):
    rows = []
    for case, (length, i, j) in enumerate(product((12, 13), range(7), range(7))):
        passage = [f"p{case}_{n}" for n in range(length)]
        for offset in (i, j):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [f"own{len(rows)}"] * offset
                        + passage
                        + [f"own{len(rows)}"] * (case % 2)
                    ),
                )
            )
    actual = assert_dedup_matches_reference(corpus.table(spark, rows), rows)
    assert sum(row.n_removed for row in actual) == 49 * 13


@pytest.mark.parametrize("window", [3, 13])
def test_handles_small_vocabulary_with_many_false_positive_anchors(spark, window):
    rows = [
        (
            n * 10**12 - 10**14,
            corpus.generate_text(n, n % 50, 2 if window == 13 else 20),
        )
        for n in range(400)
    ]
    actual = assert_dedup_matches_reference(
        corpus.table(spark, rows, partitions=5), rows, window, bucket_bytes=1_000
    )
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)


def test_handles_edge_case_rows(spark):
    a, b, c = (
        corpus.generate_text(seed, 40).replace("w1", "é😀\n") for seed in range(3)
    )
    long_text = corpus.generate_text(9, 150_000)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (20, f"{a} {a}"),
        (21, a.upper()),
        (22, f"\t{a} x {b} "),
        (22, c),
        (22, c),
    ]
    rows += [
        (23, c),
        (23, c),
        (None, a),
        (None, long_text),
        (30, long_text),
        (31, f"x {long_text}"),
    ]
    rows += [(40, "s " * 9_000), (41, "s " * 14)]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "n_words", "ranges", "key", "kept_text"
    )
    assert {row.ranges for row in assert_dedup_matches_reference(docs_df, rows)} == {
        "clash"
    }
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_exchange_sends_hot_key_to_its_bucket_once():
    hot_keys = np.full(10_000, 7, np.uint64)
    zeros = np.zeros(10_000, int)
    unresolved, resolved = Exchange(16, 8).send(
        hot_keys, hot_keys, np.arange(10_000), zeros, zeros
    )
    sizes = [len(records) for records in resolved["records"].to_pylist()]
    assert [len(records) for records in unresolved["records"].to_pylist()] == [
        sum(sizes) // 9_999
    ]
    assert max(sizes) < 1.1 * sum(sizes) / 16


def test_query_matches_reference_and_reuses_text_shuffle(
    spark, medium_dir, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in corpus.read_parquet_rows(medium_dir, "documents")
    ]
    result_df = repeated_passages(spark, medium_dir)
    deduplicate = make_reference_deduplicator(rows)
    actual = corpus.by_id(result_df)
    assert "ReusedExchange" in corpus.get_query_plan(result_df, capsys)
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        n_words = len(corpus.split_words(text))
        expected_words = deduplicate(doc_id, text)
        assert actual[doc_id][1:] == (
            n_words,
            n_words - len(expected_words),
            corpus.sha256(" ".join(expected_words)),
        )
