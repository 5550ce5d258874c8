"""Test text quality metrics against a pure Python reference, and host filtering on synthetic hosts."""

import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm.quality import (
    BetaPrior,
    QualityRules,
    evaluate_hosts,
    evaluate_quality,
    compute_document_metrics,
)
from holdfast.llm.queries import host_quality
from tests.llm import corpus

DOCS_SCHEMA = "doc_id bigint, text string, source string"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GOOD = corpus.generate_text(1, 60)
BAD = "too short"


def compute_quality_metrics(text):
    text = text or ""
    words = corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_computes_metrics_for_edge_case_rows(spark):
    unique_words = [f"u{n}" for n in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        [*unique_words, *["x"] * 50],
        [*unique_words, *["x"] * 51],
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "a a a",
        "a a a a",
        "#*$%&|<> é",
    ]
    texts.append(corpus.generate_text(2, 100_000, 40))
    texts += corpus.generate_random_strings(
        1, ["a ", "a\x01 ", "a! ", "1 ", "b\n", "\n"], 200, 40
    )
    rows = [
        *((n, text, "s") for n, text in enumerate(texts)),
        (3, "one", "s"),
        (None, None, None),
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows, DOCS_SCHEMA), "host", "kept", "n_words"
    )
    actual = evaluate_quality(docs_df).select("doc_id", *METRIC_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_prior_recovers_host_failure_rate_distribution():
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 60, 20_000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, len(n_docs)))
    prior = BetaPrior.from_moments(
        len(n_docs),
        n_docs.sum(),
        (n_docs**2).sum(),
        n_failed.sum(),
        (n_failed**2 / n_docs).sum(),
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.05)


def test_prior_is_strong_without_overdispersion():
    assert BetaPrior.from_moments(2, 20, 200, 4, 0.8) == BetaPrior(0.2, 20)
    assert BetaPrior.from_moments(1, 10, 100, 10, 10) == BetaPrior(1, 10)


def test_rejects_passing_documents_from_low_quality_host_but_not_small_sample_host(
    spark,
):
    host_counts = {
        "https://www.Spam.example/a": (30, 70),
        "unlucky.example": (1, 2),
        None: (2, 30),
        "": (1, 0),
    }
    host_counts |= {f"fine{n}.example": (18 - n % 3, 2 + n % 3) for n in range(60)} | {
        "user@spam.example:8080": (5, 5)
    }
    rows = [
        (text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    docs_df = corpus.table(
        spark, [(n, *row) for n, row in enumerate(rows)], DOCS_SCHEMA
    )
    actual = evaluate_quality(docs_df).collect()
    assert not any(row.kept for row in actual if row.base_failed)
    assert Counter(
        row.host for row in actual if not row.base_failed and not row.kept
    ) == {"spam.example": 35}

    host_stats = corpus.by_id(evaluate_hosts(compute_document_metrics(docs_df)), "host")
    assert host_stats["spam.example"].host_documents == 110
    assert 0.2 < host_stats["unlucky.example"].host_failure_rate < 0.5
    assert 0.5 < host_stats["spam.example"].host_failure_rate < 75 / 110
    assert (
        host_stats["spam.example"].rule_rates.too_short
        == host_stats["spam.example"].host_failure_rate
    )
    assert host_stats["spam.example"].rule_rates.repetitive == 0


def test_host_failure_rate_at_threshold_passes(spark):
    docs_df = corpus.table(spark, [(0, GOOD, "s"), (1, BAD, "s")], DOCS_SCHEMA)
    assert corpus.by_id(evaluate_quality(docs_df))[0].kept
    assert not corpus.by_id(
        evaluate_quality(docs_df, QualityRules(max_host_failure_rate=0.49))
    )[0].kept


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    plan = corpus.get_query_plan(
        compute_document_metrics(spark.read.parquet(f"{small_dir}/documents.parquet")),
        capsys,
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert (
        plan.count("array_distinct") == 1
    ), "the measures are computed once, not once per use"


def test_query_metrics_match_reference(spark, medium_dir):
    expected = [
        (doc["doc_id"], *compute_quality_metrics(doc["text"]))
        for doc in corpus.read_parquet_rows(medium_dir, "documents")
    ]
    assert sorted(
        host_quality(spark, medium_dir).select("doc_id", *METRIC_COLUMNS).collect()
    ) == sorted(expected)
