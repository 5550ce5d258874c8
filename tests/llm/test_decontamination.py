"""Test the suffix automaton and decontamination against brute-force n-gram matching. Benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from holdfast.llm.automaton import SuffixAutomaton, WindowMatcher
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.queries import benchmark_overlap
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lowercase_ascii(text))


def make_contamination_checker(items, window=13):
    """Return a function that maps a text to its word count, matched word positions and sorted matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    widths = set(map(len, item_ids_by_ngram))

    def check_contamination(text):
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids
        return len(words), hit_positions, sorted(map(str, matched_ids - {None}))

    return check_contamination


def test_automaton_finds_longest_match_at_each_position():
    rng = random.Random(0)
    for _ in range(200):
        items = ["".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(4)]
        text = "".join(rng.choices("aabbcd", k=30))
        automaton = SuffixAutomaton(map(str.encode, items))
        expected = [
            max(n for n in range(end + 1) if text[end - n : end] in " ".join(items))
            for end in range(1, 31)
        ]
        assert [length for _, length in automaton.match(text.encode())] == expected
        assert len(automaton.depth) <= 2 * sum(map(len, items)) + 1


def test_matcher_maps_every_matching_window_to_its_items():
    rng = random.Random(1)
    for _ in range(300):
        items = [
            bytes(rng.choices(range(3), k=rng.randrange(10)))
            for _ in range(rng.randrange(6))
        ]
        text, matcher = bytes(rng.choices(range(4), k=40)), WindowMatcher(items, 4)
        expected = defaultdict(list)
        for item_index, item in enumerate(items):
            width = min(4, len(item))
            for start in range(len(text) - width + 1):
                if width and text[start : start + width] in item:
                    expected[start, start + width].append(item_index)
        assert {
            (start, end): matcher.items_of([window])
            for window, start, end, _ in matcher.find(text)
        } == expected


@pytest.mark.parametrize("automaton_bytes", [2**20, 300])
def test_handles_overlapping_items_and_edge_case_rows(spark, automaton_bytes):
    fragments = ["a ", "B, ", "c-", "é\n", "É "]
    items = [
        (n, text)
        for n, text in enumerate(corpus.generate_random_strings(1, fragments, 60, 12))
        if len(text) > 6
    ]
    items += [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (102, "two words"),
        (None, "emoji"),
        (9, "One."),
        items[0],
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.generate_random_strings(2, [*fragments, "z "], 300, 60),
        corpus.generate_text(1, 200_000) + " one",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "n_hit", "digest", "item_id"
    )
    actual = decontaminate(
        docs_df,
        corpus.table(spark, items, ITEMS_SCHEMA),
        window=5,
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(actual) == len(rows)
    check_contamination = make_contamination_checker(items, 5)
    for row in actual:
        n_words, hit_positions, item_ids = check_contamination(row.text)
        assert (row.n_words, row.n_hit, row.item_ids, row.digest) == (
            n_words,
            len(hit_positions),
            item_ids,
            "clash",
        )
        assert row.clean_text == corpus.remove_spans(row.text or "", row.hit_spans)
        assert split_normalized_words(row.clean_text) == [
            word
            for i, word in enumerate(split_normalized_words(row.text))
            if i not in hit_positions
        ]


def test_applies_match_length_and_coverage_thresholds(spark):
    item = [f"i{n}" for n in range(30)]
    texts = [
        item[3:15],
        item[3:16] + ["x"] * 247,
        item[3:16] + ["x"] * 248,
        ["x", *item],
    ]
    docs_df = corpus.create_docs_with_ids(spark, map(" ".join, texts))
    items_df = corpus.table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    actual = (
        decontaminate(docs_df, items_df)
        .orderBy("doc_id")
        .select("n_hit", "longest_match", "contaminated")
        .collect()
    )
    assert actual == [(0, 0, False), (13, 13, True), (13, 13, False), (30, 30, True)]
    assert decontaminate(docs_df.limit(0), items_df).count() == 0
    assert (
        decontaminate(docs_df, items_df.limit(0))
        .filter("clean_text = text AND NOT contaminated")
        .count()
        == 4
    )


def test_removes_short_spans_only_above_coverage_threshold(spark):
    items_df = corpus.table(
        spark, [(1, "Yes."), (2, "p q"), (3, "a b c")], ITEMS_SCHEMA
    )
    filler = "x " * 200
    docs_df = corpus.create_docs_with_ids(
        spark, [f"{filler}yes", f"{filler}p q, x a b c!", "x yes x", f"{filler}yes p q"]
    )
    actual = (
        decontaminate(docs_df, items_df, min_cut_words=3)
        .orderBy("doc_id")
        .select("n_hit", "clean_text")
        .collect()
    )
    assert actual == [
        (1, f"{filler}yes"),
        (5, f"{filler}p q, x !"),
        (1, "x  x"),
        (3, filler),
    ]


def test_query_overlap_matches_reference(spark, medium_dir):
    check_contamination = make_contamination_checker(
        [
            tuple(item.values())
            for item in corpus.read_parquet_rows(medium_dir, "benchmark")
        ]
    )
    actual = corpus.by_id(benchmark_overlap(spark, medium_dir))
    docs = corpus.read_parquet_rows(medium_dir, "documents")
    assert len(actual) == len(docs) and any(row.contaminated for row in actual.values())
    for doc in docs:
        n_words, hit_positions, item_ids = check_contamination(doc["text"])
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        digest = corpus.sha256(",".join(item_ids))
        assert actual[doc["doc_id"]][1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            contaminated,
        )
