"""Behavioural segmentation of subscribers by tenure, service count and charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from holdfast.operators.lookups import attach_scores
from holdfast.operators.scaling import fit_scaling
from holdfast.operators.segmentation import (
    Segmentation,
    fit_segmentations,
    segment_profile,
)
from holdfast.plans.subscription.customers import SUBSCRIPTION, complete_subscribers
from holdfast.plans.subscription.updates import latest_updates
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table

SEGMENT_COUNTS = range(2, 9)


def _load_segmentation_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_subscribers(load_table(spark, data_dir, "subscribers"))


def subscription_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four clustering features to z-scores so that charges do not outweigh counts."""
    customers = _load_segmentation_input(spark, data_dir)
    scaler = fit_scaling(customers, SUBSCRIPTION.segment_features)
    return scaler.standardize(customers).select("customer_id", *scaler.columns)


def subscription_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber to one of four segments; segment 0 has the highest total charges."""
    return SUBSCRIPTION.segment_table(_load_segmentation_input(spark, data_dir))


def subscription_segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's profile and clustering cost for k from 2 to 8, to help choose k."""
    customers = _load_segmentation_input(spark, data_dir)
    models_by_k = fit_segmentations(
        customers,
        SUBSCRIPTION.segment_features,
        SUBSCRIPTION.segment_value,
        SEGMENT_COUNTS,
    )
    assignment_structs = [
        struct(
            lit(k).alias("k"),
            *(column.alias(name) for name, column in model.placement().items())
        )
        for k, model in models_by_k.items()
    ]
    assignments = (
        models_by_k[SEGMENT_COUNTS[0]]
        .scaling.standardize(customers)
        .select("*", inline(array(*assignment_structs)))
    )
    return segment_profile(assignments, SUBSCRIPTION.segment_averages, "k")


def subscription_segment_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment each customer's latest update with the saved model and return their old and new segments."""
    customers = _load_segmentation_input(spark, data_dir)
    with Output(spark, output).publish() as version:
        SUBSCRIPTION.fit_segments(customers).save(spark, version.path("segments.json"))
    loaded_model = Segmentation.load(spark, version.path("segments.json"))

    updated_subscribers = complete_subscribers(
        latest_updates(load_table(spark, data_dir, "subscriber_updates"))
    )
    previous_segments = loaded_model.assign(customers).selectExpr(
        "customer_id", "segment AS old_segment"
    )
    return attach_scores(
        loaded_model.assign(updated_subscribers), previous_segments
    ).selectExpr(
        "customer_id",
        "update_id",
        "old_segment IS NULL AS is_new",
        "old_segment",
        "segment AS new_segment",
    )
