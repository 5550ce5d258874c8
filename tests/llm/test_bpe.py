"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import InputError
from holdfast.llm.bpe import Codec, MinSegmentTrees, decode, encode
from holdfast.llm.queries import bpe_round_trip
from holdfast.llm.vocabulary import Vocabulary
from tests.llm import corpus


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


def assert_encoding_matches_reference(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids) == texts


def test_segment_tree_roots_hold_minimum_after_batch_updates():
    rng = np.random.default_rng(0)
    leaves = rng.integers(1_000, size=5 * 16)
    trees = MinSegmentTrees(leaves, height=4)
    for _ in range(200):
        indices = np.arange(5) * 16 + rng.integers(16, size=5)
        values = rng.integers(1_000, size=5)
        leaves[indices] = values
        trees.update(indices, values)
        assert trees.roots.tolist() == leaves.reshape(5, 16).min(axis=1).tolist()


def test_segment_tree_roots_hold_minimum_after_single_updates():
    rng = np.random.default_rng(1)
    leaves = rng.integers(20, size=3 * 8)
    trees = MinSegmentTrees(leaves, height=3)
    for index, value in rng.integers([len(leaves), 20], size=(500, 2)).tolist():
        leaves[index] = value
        trees.update_one(index, value)
        assert trees.roots.tolist() == leaves.reshape(3, 8).min(axis=1).tolist()


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "=", "0123456789", "abcdeht", "的一是不了人我在"]
)
def test_encodes_very_long_pretoken(codec, tokenizer, alphabet):
    assert_encoding_matches_reference(
        codec, tokenizer, ["".join(random.Random(4).choices(alphabet, k=100_001))]
    )


def test_batch_encoding_matches_individual_encoding(codec):
    texts = corpus.generate_random_strings(2, [*"etaoinshr", "the", "ing"], 300, 20)
    individual_ids = [codec.encode(pa.array([text])).to_pylist()[0] for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == individual_ids


def test_handles_token_boundary_edge_cases_and_tied_ranks(codec, tokenizer):
    runs = [char * n for char in "a0=. \n" for n in (2, 3, 4, 5, 7, 8, 63, 64, 65, 129)]
    assert_encoding_matches_reference(
        codec,
        tokenizer,
        corpus.generate_random_strings(1, corpus.FRAGMENTS, 5_000) + runs,
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_encodes_arbitrary_unicode(codec, tokenizer, texts):
    assert_encoding_matches_reference(codec, tokenizer, texts)


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_reference_for_random_vocabularies(seed):
    vocabulary, tokenizer = corpus.build_random_tokenizers(seed)
    assert_encoding_matches_reference(
        Codec(vocabulary),
        tokenizer,
        corpus.generate_random_strings(seed, corpus.SMALL_FRAGMENTS, 1_000, 40),
    )


def test_invalid_utf8_decoding_matches_reference(codec, tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 50_256, 60_000, 1_000], k=rng.randrange(9))
        for _ in range(3_000)
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))) == expected


def test_edge_case_rows_round_trip_in_spark(spark, vocabulary, tokenizer):
    long_word = "".join(random.Random(3).choices("abcdeht", k=20_000))
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        long_word,
        corpus.generate_text(1, 100_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs_df = corpus.add_conflicting_columns(
        corpus.table(spark, rows), "TOKEN_IDS", "decoded"
    )
    actual = decode(encode(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row["a.b c"]) == (row.text or "", "clash")
    assert encode(docs_df.limit(0), vocabulary).count() == 0


def test_decode_skips_null_and_unknown_token_ids(spark, vocabulary):
    docs_df = corpus.table(
        spark,
        [(0, None), (1, []), (2, [None, 64, -1, 99_999])],
        "doc_id int, token_ids array<int>",
    )
    assert {
        row.doc_id: row.decoded for row in decode(docs_df, vocabulary).collect()
    } == {0: "", 1: "", 2: "a"}


def test_rejects_tokenizer_with_normalizer():
    _, tokenizer = corpus.build_random_tokenizers(0)
    with pytest.raises(InputError, match="changes the text first"):
        Vocabulary.from_json(
            corpus.override_tokenizer_json(tokenizer, normalizer={"type": "Lowercase"})
        )


def test_query_digests_match_reference(spark, medium_dir, tokenizer):
    actual = corpus.by_id(bpe_round_trip(spark, medium_dir))
    docs = corpus.read_parquet_rows(medium_dir, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digests = corpus.sha256(",".join(map(str, ids))), corpus.sha256(doc["text"])
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)
