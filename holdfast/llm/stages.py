"""Data cleaning pipeline stages built on the operators.

Each stage takes the Spark session, the remaining documents and the data directory containing ``labels`` and
``benchmark``. All stages except ``tokenize`` return their input columns, even those whose names collide with operator
outputs, and update ``n_chars`` when they modify the text. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from holdfast.llm.bpe import round_trip
from holdfast.llm.columns import sanitized_text
from holdfast.llm.decontamination import WINDOW, decontaminate
from holdfast.llm.queries import train_toxicity_model, load_vocabulary
from holdfast.llm.secrets import find_secrets, redact_secrets
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.toxicity import score_toxicity
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new directory under ``output`` and reading it back."""
    docs = load_table(spark, data_dir, "documents")
    output = output or new_scratch_path(spark)
    for stage_number, (name, stage) in enumerate(stages, 1):
        docs = write_table(
            stage(spark, docs, data_dir), f"{output}/{stage_number}_{name}"
        )
    return docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``data_dir``.

    Duplicate rows get the same prediction. Null text is treated as empty.
    """
    scored_df = score_toxicity(_wrap_rows(docs), train_toxicity_model(spark, data_dir))
    return scored_df.filter("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts are in the same group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages of at least ``WINDOW`` words from the rest.

    Documents that only incidentally match a short benchmark item are left unchanged, as are null and empty texts.
    """
    overlap_df = decontaminate(
        _wrap_rows(docs), load_table(spark, data_dir, "benchmark"), min_cut_words=WINDOW
    )
    return _unwrap_with_text(
        overlap_df.filter("NOT contaminated"), col("n_hit") > 0, col("clean_text")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Null and empty texts are left unchanged."""
    return _unwrap_with_text(
        redact_secrets(find_secrets(_wrap_rows(docs))), size("secrets") > 0, col("text")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text) to every row.

    Existing columns with these names are replaced. Null or empty text has no tokens and is lossless.
    """
    encoded_df = round_trip(
        _wrap_rows(docs.drop("token_ids", "n_tokens", "lossless")), load_vocabulary()
    )
    n_tokens = size("token_ids").cast("bigint")
    lossless = col("decoded") == sanitized_text("text")
    return encoded_df.select(
        "row.*", "token_ids", n_tokens.alias("n_tokens"), lossless.alias("lossless")
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select(struct("*").alias("row"), "text")


def _unwrap_with_text(
    wrapped_df: DataFrame, is_changed: Column, text: Column
) -> DataFrame:
    column_names = wrapped_df.schema["row"].dataType.names
    updates = {"text": text, "n_chars": length(text)}

    def resolve_column(name: str) -> Column:
        original = col("row")[name]
        return (
            when(is_changed, updates[name]).otherwise(original)
            if name in updates
            else original
        ).alias(name)

    return wrapped_df.select(*map(resolve_column, column_names))
