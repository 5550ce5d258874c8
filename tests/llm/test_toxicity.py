"""Test the CRF against brute-force enumeration and the classifier on held-out documents. The insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm.crf import forward_backward
from holdfast.llm.queries import toxicity_scores
from holdfast.llm.toxicity import (
    fit_toxicity,
    label_spans,
    sample_labelled,
    score_toxicity,
)
from tests.llm import corpus

INSULTS = ["grobnik", "snérk", "vuzzle"]
EXAMPLES_SCHEMA = (
    "text string, spans array<struct<start:bigint,end:bigint>>, toxic boolean"
)


def generate_toxic_text(seed, n_words=80, n_insults=3):
    rng = random.Random(seed)
    words = corpus.generate_text(seed, n_words, 300).split()
    for position in rng.sample(range(0, n_words, 2), n_insults):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else corpus.generate_text(n, 80, 300)
        for n in range(240)
    ]
    docs = corpus.table(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1]), (300, None)]
    )
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    labels = corpus.table(spark, labels, "doc_id bigint, toxic int")
    return fit_toxicity(
        label_spans(
            sample_labelled(corpus.add_conflicting_columns(docs, "toxic", "id"), labels)
        )
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 5], [8, 2]])
def test_marginals_match_brute_force_enumeration(lengths):
    scores = np.random.default_rng(len(lengths)).normal(0, 2, sum(lengths))
    coupling = 1.3
    has_previous = np.concatenate([np.arange(length) > 0 for length in lengths])
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        scores, has_previous, coupling
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_sequence_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-500.0, 0.0, 500.0], 300_001)
    marginals, _ = forward_backward(scores, np.arange(len(scores)) > 0, 4.0)
    assert marginals[scores > 0].min() > 0.999 and marginals[scores < 0].max() < 0.001


def test_span_offsets_match_insults(spark, model):
    text = "😀 w1 w2 Grobnik, w3 w4 w5 snérk w6 w7 w8 vuzzle"
    [row] = score_toxicity(corpus.create_docs_with_ids(spark, [text]), model).collect()
    assert [text[start:end] for start, end in row.toxic_spans] == [
        "Grobnik",
        "snérk",
        "vuzzle",
    ]
    assert row.predicted == 1


def test_model_learns_context_from_labelled_spans(spark):
    def make_example(seed, phrase, toxic):
        prefix = corpus.generate_text(seed, 10, 50)
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}
        return (
            f"{prefix} {phrase} {corpus.generate_text(-seed, 10, 50)}",
            [span] if toxic else None,
            toxic,
        )

    phrases = [("rotten turnip", True), ("fresh turnip", False), ("rotten wood", False)]
    rows = [make_example(seed, *phrases[seed % 3]) for seed in range(1, 301)]
    fitted = fit_toxicity(
        corpus.table(
            spark, [*rows, (None, None, False), ("x", None, None)], EXAMPLES_SCHEMA
        )
    )
    _, spans = fitted.apply(
        pa.array(["w1 rotten wood w2 fresh turnip w3 rotten turnip w4"])
    )
    assert spans.to_pylist() == [[{"start": 34, "end": 47}]]


def test_long_and_duplicate_texts_do_not_dominate_training_sample(spark):
    def make_example(seed):
        if seed % 2:
            return corpus.generate_text(seed, 20, 50), None, False
        return (
            f"{corpus.generate_text(seed, 10, 9)} grobnik {corpus.generate_text(-seed, 10, 50)}",
            [{"start": 30, "end": 37}],
            True,
        )

    long_examples = [
        (corpus.generate_text(seed, 4_000, 50), None, False) for seed in range(200)
    ]
    examples = corpus.table(
        spark,
        [*map(make_example, range(100)), *long_examples, *[make_example(1)] * 2_000],
        EXAMPLES_SCHEMA,
    )
    fitted = fit_toxicity(examples, max_documents=300, max_bytes=20_000)
    scores, spans = fitted.apply(pa.array(["w1 w2 grobnik w3", long_examples[0][0]]))
    assert spans.to_pylist() == [[{"start": 6, "end": 13}], []]
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_scoring_handles_edge_case_rows(spark, model):
    long_clean_text = corpus.generate_text(7, 300_000, 300)
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, long_clean_text]),
        (3, "one"),
        (None, "w1"),
    ]
    rows.append((-1, f"{long_clean_text} {generate_toxic_text(1, 900, 400)}"))
    docs = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "score", "predicted"
    )
    scored_rows = score_toxicity(docs, model).drop("text").collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [
        (row.doc_id, len(row.toxic_spans))
        for row in scored_rows
        if row.predicted or row.toxic_spans
    ] == [(-1, 400)]
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs = corpus.create_docs_with_ids(
        spark, ["w1 w2", "w3", corpus.generate_text(1, 50_000), None]
    )
    fitted = fit_toxicity(
        label_spans(
            sample_labelled(
                docs, corpus.table(spark, labels, "doc_id bigint, toxic int")
            )
        )
    )
    assert [row.predicted for row in score_toxicity(docs, fitted).collect()] == [0] * 4


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    scored_by_id = corpus.by_id(toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in scored_by_id.items()
    )
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_parquet_rows(large_dir, "labels")
        if is_held_out(row["doc_id"])
    }
    predictions_on_toxic = [
        scored_by_id[doc_id].predicted for doc_id, toxic in held_out.items() if toxic
    ]
    predictions_on_clean = [
        scored_by_id[doc_id].predicted
        for doc_id, toxic in held_out.items()
        if not toxic
    ]
    assert (
        np.mean(predictions_on_toxic) >= 0.9 and np.mean(predictions_on_clean) <= 0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    labels = corpus.read_parquet_rows(medium_dir, "labels")
    flipped = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert corpus.by_id(toxicity_scores(spark, str(tmp_path))) == corpus.by_id(
        toxicity_scores(spark, medium_dir)
    )
