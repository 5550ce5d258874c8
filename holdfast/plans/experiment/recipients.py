"""Experiment arms, model features and validation rules for recipient rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.columns import first_match
from holdfast.functions.labels import treatment_flag
from holdfast.operators.encoding import Features
from holdfast.operators.uplift import UNIT_ID_COL
from holdfast.sources.tables import load_table

# Arm names as they appear in the segment column.
ARM_NAMES = CONTROL, MENS_MAIL, WOMENS_MAIL = (
    "No E-Mail",
    "Mens E-Mail",
    "Womens E-Mail",
)

# Use only pre-treatment features to avoid leakage.
FEATURES = Features(
    numeric=("recency", "history", "mens", "womens", "newbie"),
    categorical=("channel", "zip_code"),
)


def with_treatment(recipients: DataFrame) -> DataFrame:
    """Add a binary ``treatment`` flag that pools all email arms against the control."""
    return recipients.withColumn("treatment", treatment_flag("segment", CONTROL))


def load_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recipients from ``data_dir`` and add the ``treatment`` flag."""
    return with_treatment(load_table(spark, data_dir, "campaign_recipients"))


def has_outcome() -> Column:
    """Return a predicate that is true when ``conversion`` is 0 or 1. It never evaluates to null."""
    return col("conversion").isNotNull() & col("conversion").isin(0, 1)


def is_complete() -> Column:
    """Return a predicate for rows usable in a model: valid outcome, complete features and non-null unit ID."""
    return has_outcome() & FEATURES.are_complete() & col(UNIT_ID_COL).isNotNull()


def incomplete_recipients(recipients: DataFrame) -> DataFrame:
    """Return the recipients that fail ``is_complete``, each with a rejection ``reason``."""
    rejection_rules = {
        "bad_conversion": ~has_outcome(),
        "missing_feature": ~FEATURES.are_complete(),
    }
    return recipients.filter(~is_complete()).withColumn(
        "reason", first_match(rejection_rules, f"missing_{UNIT_ID_COL}")
    )
