"""Pipeline that converts raw documents to training tokens. See ``holdfast.llm.stages`` for the stages."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.stages import (
    drop_contaminated,
    drop_copies,
    drop_toxic,
    mask_secrets,
    run_stages,
    tokenize,
)

STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Clean and tokenize the documents in ``sf_dir``, saving each stage's result to ``output`` if given."""
    return run_stages(spark, STAGES, sf_dir, output)
