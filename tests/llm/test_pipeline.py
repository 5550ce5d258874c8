"""Test that each cleaning pipeline stage is applied and that clean documents pass through unchanged."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SECRET_PATTERN = re.compile(r"AKIA\w{16}|[0-9a-f]{24}|password=\w{6}")
STAGES = dict(corpus_pipeline.STAGES)


def create_documents(spark, rows):
    rows = [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in rows
    ]
    return corpus.add_conflicting_columns(
        corpus.table(spark, rows, DOCS_SCHEMA), "score", "secrets", "n_hit", "decoded"
    )


def test_each_stage_processes_previous_stage_output(
    spark, medium_dir, tmp_path, tokenizer
):
    final = corpus.by_id(corpus_pipeline.run(spark, medium_dir, str(tmp_path)))
    stage_dfs = [spark.read.parquet(f"{medium_dir}/documents.parquet")]
    stage_dfs += [
        spark.read.parquet(str(stage_dir)) for stage_dir in sorted(tmp_path.iterdir())
    ]
    assert [df.dtypes for df in stage_dfs[1:5]] == [stage_dfs[0].dtypes] * 4
    raw, non_toxic, deduplicated, decontaminated, redacted = map(
        corpus.by_id, stage_dfs[:5]
    )
    assert (
        raw.keys()
        > non_toxic.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        == redacted.keys()
        == final.keys()
    )

    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_parquet_rows(medium_dir, "labels")
    }
    assert sum(
        (doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()
    ) >= 0.97 * len(labels)
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert any(SECRET_PATTERN.search(row.text) for row in decontaminated.values())
    for doc_id, row in final.items():
        assert (
            not SECRET_PATTERN.search(row.text)
            and row.n_chars == len(row.text)
            and row.lossless
        )
        assert row.text == decontaminated[doc_id].text or "[REDACTED]" in row.text
        assert (
            row.token_ids
            == tokenizer.encode(redacted[doc_id].text, add_special_tokens=False).ids
        )


def test_drops_contaminated_documents_and_removes_small_overlaps(spark, medium_dir):
    item = max(
        (item["text"] for item in corpus.read_parquet_rows(medium_dir, "benchmark")),
        key=len,
    ).rstrip(".")
    filler = corpus.generate_text(1, 5_000)
    docs_df = create_documents(spark, [(1, item), (2, f"{filler} {item}"), (3, filler)])
    result_df = STAGES["benchmark_decontamination"](spark, docs_df, medium_dir).select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(result_df.collect()) == [
        (2, f"{filler} ", len(filler) + 1),
        (3, filler, len(filler)),
    ]


def test_preserves_single_word_matches_in_clean_documents(spark, tmp_path):
    # Synthetic benchmark item.
    corpus.table(spark, [(1, "Yes.")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [(1, f"yes, {corpus.generate_text(1, 100)}"), (2, "Yes!")]
    result_df = STAGES["benchmark_decontamination"](
        spark, create_documents(spark, rows), str(tmp_path)
    )
    assert result_df.select("doc_id", "text").collect() == rows[:1]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, medium_dir, name):
    rows = [
        (1, None),
        (2, ""),
        (3, "w1 w2 w3"),
        (3, "w1 w2 w3"),
        (None, "w4 w5"),
        (4, corpus.generate_text(1, 100_000)),
    ]
    docs_df = create_documents(spark, rows)
    result_df = STAGES[name](spark, docs_df, medium_dir)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert (len(result_df.columns) > len(docs_df.columns)) == (name == "bpe_encoding")
    expected = [rows[0], *rows[3:]] if name == "simhash_near_dedup" else rows
    actual = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {
        (row.score, row.secrets, row.n_hit, row.decoded, row.row) for row in actual
    } == {("clash",) * 5}
    assert STAGES[name](spark, docs_df.limit(0), medium_dir).count() == 0
