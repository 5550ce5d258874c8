"""Test prefix token counts against encoding each prefix with the Hugging Face tokenizers library."""

from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.llm.queries import token_counts
from holdfast.llm.texts import Texts
from holdfast.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from tests.llm import corpus


def count(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False))


def count_prefix_tokens(tokenizer, text):
    return [count(tokenizer, text[:end]) for end in range(1, len(text) + 1)]


def assert_counts_match_reference(vocabulary, tokenizer, texts):
    counts, offsets = PrefixCounter(vocabulary).by_character(Texts.of(pa.array(texts)))
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert counts[start:end].tolist() == count_prefix_tokens(tokenizer, text), repr(
            text
        )


def test_prefix_counts_match_reference_for_edge_case_texts(
    vocabulary, tokenizer, small_dir
):
    runs = [char * 140 for char in "a0=. \n"]
    documents = [
        doc["text"]
        for doc in corpus.read_parquet_rows(small_dir, "documents")
        if len(doc["text"]) < 500
    ]
    assert_counts_match_reference(
        vocabulary,
        tokenizer,
        corpus.generate_random_strings(1, corpus.FRAGMENTS, 2_500) + runs + documents,
    )


@pytest.mark.parametrize("seed", range(5))
def test_prefix_counts_match_reference_for_random_vocabularies(seed):
    texts = corpus.generate_random_strings(
        seed, corpus.SMALL_FRAGMENTS, 400, 30
    ) + corpus.generate_random_strings(seed, "aabl", 200, 30)
    assert_counts_match_reference(*corpus.build_random_tokenizers(seed), texts)


def test_computes_token_budget_columns_for_edge_case_rows(spark, vocabulary, tokenizer):
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, "an international telecommunications"]),
        (3, "one"),
        (None, "😀"),
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "n_tokens", "prefix_tokens"
    )
    prefix_tokens_col = col("prefix_tokens")
    derived_cols = {
        "in_five": tokens_in_prefix(prefix_tokens_col, 5),
        "within_one": longest_prefix(prefix_tokens_col, 1),
    }
    actual = (
        count_tokens(docs_df, vocabulary, budget=3, keep_prefixes=True)
        .withColumns(derived_cols)
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row.text or ""
        counts = [0, *count_prefix_tokens(tokenizer, text)]
        assert row.prefix_tokens == counts[1:]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            counts[-1],
            counts[-1] > 3,
        )
        assert row.fit_chars == max(
            length for length, n_tokens in enumerate(counts) if n_tokens <= 3
        )
        assert row.within_one == max(
            length for length, n_tokens in enumerate(counts) if n_tokens <= 1
        )
        assert row.in_five == count(tokenizer, text[:5])
    assert any(
        max(row.prefix_tokens, default=0) > row.n_tokens for row in actual
    ), "a longer prefix can cost less"
    assert count_tokens(docs_df.limit(0), vocabulary, 3).count() == 0


def test_handles_very_long_texts(spark, vocabulary, tokenizer):
    texts = [corpus.generate_text(1, 100_000), "ab" * 50_000, " " * 20_000 + "x"]
    for row in count_tokens(
        corpus.create_docs_with_ids(spark, texts), vocabulary, 1_024
    ).collect():
        assert row.n_tokens == count(tokenizer, row.text)
        assert (
            count(tokenizer, row.text[: row.fit_chars])
            <= 1_024
            < count(tokenizer, row.text[: row.fit_chars + 1])
        )


def test_query_counts_match_reference(spark, medium_dir, tokenizer):
    actual = corpus.by_id(token_counts(spark, medium_dir))
    docs = corpus.read_parquet_rows(medium_dir, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        n_tokens = count(tokenizer, doc["text"])
        assert actual[doc["doc_id"]][1:4] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 1_024,
        )
