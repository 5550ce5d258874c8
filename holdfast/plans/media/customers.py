"""Viewer data cleaning and descriptive analyses that do not require a churn model."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.errors import InputError
from holdfast.functions.columns import first_match
from holdfast.functions.labels import is_blank, normalize_label
from holdfast.functions.numbers import round_rate
from holdfast.operators.encoding import Features, encoded_entries
from holdfast.operators.groups import rank_groups, rate_by_group
from holdfast.operators.summaries import collect_as_map
from holdfast.plans.churn import BusinessConfig
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table, write_table

PLAN_COL = "subscription_type"
# The other model features are optional.
REQUIRED_COLUMNS = (
    "customer_id",
    "churned",
    "last_login_days",
    "watch_hours",
    "monthly_fee",
)


def _plan_metrics(customers: DataFrame) -> dict[str, Column]:
    return {
        "churn_by_plan": collect_as_map(
            rate_by_group(customers, PLAN_COL), PLAN_COL, round_rate("churn_rate")
        )
    }


MEDIA = BusinessConfig(
    name="media",
    title="Media customers",
    features=Features(
        numeric=(
            "age",
            "last_login_days",
            "watch_hours",
            "monthly_fee",
            "number_of_profiles",
        ),
        categorical=(
            "gender",
            PLAN_COL,
            "region",
            "device",
            "payment_method",
            "favorite_genre",
        ),
    ),
    segment_averages={
        "avg_recency_days": "last_login_days",
        "avg_frequency": "watch_hours",
        "avg_monetary": "monthly_fee",
    },
    segment_value="monthly_fee",
    monthly_value=partial(col, "monthly_fee"),
    extra_figures=_plan_metrics,
)


def with_label(viewers: DataFrame) -> DataFrame:
    """Add a 0/1 ``label`` column, which is null where ``churned`` cannot be parsed."""
    return viewers.withColumn("label", normalize_label("churned"))


def labelled_viewers(viewers: DataFrame) -> DataFrame:
    """Return the viewers with a valid ``label``."""
    return with_label(viewers).filter(col("label").isNotNull())


def with_status(viewers: DataFrame) -> DataFrame:
    """Add ``label`` and a validation ``status``: ``ok`` or the first matching rejection reason."""
    rejection_rules = {
        "missing_label": is_blank("churned"),
        "bad_label": col("label").isNull(),
        "missing_feature": ~MEDIA.features.present_in(viewers).are_complete(),
        "missing_customer_id": col("customer_id").isNull(),
    }
    return with_label(viewers).withColumn(
        "status", first_match(rejection_rules, otherwise="ok")
    )


def complete_viewers(viewers: DataFrame) -> DataFrame:
    """Return the viewers usable in a model: valid label, complete features and non-null customer ID."""
    is_complete = (
        col("customer_id").isNotNull()
        & MEDIA.features.present_in(viewers).are_complete()
    )
    return labelled_viewers(viewers.filter(is_complete))


def incomplete_viewers(viewers: DataFrame) -> DataFrame:
    """Return the viewers that fail validation, with their raw label and a rejection ``reason``."""
    return (
        with_status(viewers)
        .filter("status != 'ok'")
        .withColumnRenamed("status", "reason")
    )


def media_clean_labels(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return each viewer's 0/1 label and status, and quarantine the rows that are not ``ok``.

    With ``strict``, any missing or unparseable label fails the run and nothing is published.
    """
    viewers = load_table(spark, data_dir, "viewers")
    with Output(spark, output).publish() as version:
        quarantined = write_table(
            incomplete_viewers(viewers), version.path("quarantine")
        )
        if strict and (
            n_invalid_labels := quarantined.filter(col("label").isNull()).count()
        ):
            raise InputError(
                f"{n_invalid_labels} viewer(s) have a missing or unreadable churn label"
            )
    return with_status(viewers).select("customer_id", "label", "status")


def media_churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plans by churn rate, highest first. Returns no rows if the table has no plan column."""
    plan_rates = rate_by_group(
        labelled_viewers(load_table(spark, data_dir, "viewers")), PLAN_COL
    )
    return rank_groups(plan_rates, "churn_rate", PLAN_COL, "rate_rank")


def media_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded feature matrix in long format, by feature name, for viewers with finite numeric features."""
    viewers = load_table(spark, data_dir, "viewers")
    features = MEDIA.features.present_in(viewers)
    return encoded_entries(
        viewers.filter(features.are_complete()), features, "customer_id"
    )


def media_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into four segments by login recency, watch hours and fee. Segment 0 has the highest fees."""
    return MEDIA.segment_table(complete_viewers(load_table(spark, data_dir, "viewers")))
