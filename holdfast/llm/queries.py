"""Queries that run each operator on a full table in a data directory, replacing long texts and arrays with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from holdfast.errors import InputError
from holdfast.llm.bpe import round_trip
from holdfast.llm.capture_index import CaptureIndex
from holdfast.llm.chat import render_perspectives
from holdfast.llm.decontamination import decontaminate
from holdfast.llm.quality import evaluate_quality
from holdfast.llm.secrets import ENTROPY_KIND, RULES, find_secrets
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.substrings import remove_repeated_passages
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    label_spans,
    sample_labelled,
    score_toxicity,
)
from holdfast.llm.vocabulary import Vocabulary
from holdfast.llm.warc import write_warc
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_BUDGET = 1_024


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.from_file(os.path.join(directory, TOKENIZER_FILE))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the held-out split."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(
        label_spans(sample_labelled(load_table(spark, data_dir, "documents"), labels))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    scored_df = score_toxicity(
        load_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "toxic_spans"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its host pass the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(load_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every speaker's perspective, with the spans to train on."""
    return render_perspectives(load_table(spark, data_dir, "conversations"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new directory, index them, then fetch each page's record by URL."""
    pages = load_table(spark, data_dir, "pages")
    output_dir = output or new_scratch_path(spark)
    records = CaptureIndex.build(write_warc(pages, output_dir), output_dir).fetch(pages)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the rule matches.

    An assignment's span runs from its keyword to the end of its value.
    """

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
            ),
            ",",
        )

    rule_spans = F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)
    return find_secrets(
        load_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(
        load_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit in ``TOKEN_BUDGET`` tokens."""
    counts_df = count_tokens(
        load_table(spark, data_dir, "documents"),
        load_vocabulary(tokenizer_dir),
        TOKEN_BUDGET,
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics, matching spans and a digest of the matched item ids."""
    return decontaminate(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "hit_spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest, joined by spaces."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeated_passages(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
