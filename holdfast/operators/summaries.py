"""Builders for the nested summary documents.

A summary is a single-row DataFrame. Its arrays and maps come from scalar subqueries over small tables:
segments, actions, top features and the levels of an encoded categorical column.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from holdfast.functions.numbers import round_amount, round_rate
from holdfast.operators.priority import action_counts
from holdfast.operators.ranking import Ranking
from holdfast.operators.segmentation import segment_profile
from holdfast.operators.uplift import TARGETED_SHARE, compare_targeting
from holdfast.sources.reports import (
    BUSINESSES,
    CHURN_SUMMARY_SCHEMA,
    UPLIFT,
    UPLIFT_SUMMARY_SCHEMA,
)

N_TOP_DRIVERS = 8


def collect_as_array(df: DataFrame, order_by: str, entry: Column) -> Column:
    """Aggregate a small DataFrame into an array of ``entry``, sorted by ``order_by``."""
    entries = sort_array(collect_list(struct(order_by, entry.alias("entry"))))
    return df.agg(entries["entry"]).scalar()


def collect_as_map(
    df: DataFrame, key: str, value: Column, order_by: str | None = None
) -> Column:
    """Aggregate a small DataFrame into a map, with entries sorted by ``order_by`` (default: ``key``)."""
    return map_from_entries(collect_as_array(df, order_by or key, struct(key, value)))


def top_drivers(importances: DataFrame, n: int = N_TOP_DRIVERS) -> DataFrame:
    """Return the ``n`` most important features."""
    return importances.filter(col("driver_rank") <= n)


def clv_summary(clv_ranking: Ranking) -> Column:
    """Return an aggregate of the mean, exact median and total ``clv`` over customers ranked by it."""
    return struct(
        round_amount(avg("clv")).alias("mean"),
        round_amount(avg(when(clv_ranking.middle(), col("clv")))).alias("median"),
        round_amount(F.sum("clv")).alias("total"),
    )


def build_domain_summary(
    title: str,
    clv_ranking: Ranking,
    segment_averages: dict[str, str],
    importances: DataFrame,
    auc_by_model: Mapping[str, float | None],
) -> DataFrame:
    """Build the summary for one business from its scored customers, ranked by lifetime value."""
    customers = clv_ranking.rows
    model_auc = [
        round_rate(lit(auc).cast("double")).alias(model)
        for model, auc in auc_by_model.items()
    ]
    feature = struct("feature", round_rate("importance").alias("importance"))
    segment = struct(
        "segment",
        col("n_customers").alias("count"),
        round_rate("churn_rate").alias("churn_rate"),
        *(round_amount(average).alias(average) for average in segment_averages),
    )
    actions = action_counts(customers).withColumn("largest_first", -col("n_customers"))
    totals = customers.agg(
        count("*").alias("n_customers"),
        round_rate(avg("label")).alias("churn_rate"),
        clv_summary(clv_ranking).alias("clv_summary"),
    )
    return totals.select(
        lit(title).alias("domain"),
        "n_customers",
        "churn_rate",
        struct(*model_auc).alias("model_auc"),
        collect_as_array(top_drivers(importances), "driver_rank", feature).alias(
            "top_drivers"
        ),
        collect_as_array(
            segment_profile(customers, segment_averages), "segment", segment
        ).alias("segments"),
        collect_as_map(actions, "action", col("n_customers"), "largest_first").alias(
            "priority_matrix"
        ),
        "clv_summary",
    )


def build_uplift_summary(
    title: str, scored: DataFrame, top_share: float = TARGETED_SHARE
) -> DataFrame:
    """Build the summary for an experiment from its scored holdout set."""
    overlap = struct(
        col("top_share").alias("top_pct_compared"),
        col("n_top").alias("n_customers_in_top_group"),
        "overlap_count",
        round_rate("overlap_share").alias("overlap_pct_of_top_group"),
        round_rate("lift_top_decile").alias("actual_uplift_top_decile"),
        round_rate("lift_bottom_decile").alias("actual_uplift_bottom_decile"),
    )
    totals = scored.agg(
        lit(title).alias("domain"),
        count("*").alias("n_customers_scored"),
        round_rate(avg("conversion")).alias("overall_conversion_rate"),
    )
    return totals.withColumn(
        "targeting_overlap",
        compare_targeting(scored, [top_share]).select(overlap).scalar(),
    )


def stack_summaries(domains: Column) -> Column:
    """Return an array of structs with the key metrics of each business that has a summary."""

    def extract_metrics(business: str) -> Column:
        summary = domains[business]
        metrics = struct(
            lit(business).alias("business"),
            summary["domain"].alias("title"),
            summary["churn_rate"].alias("churn_rate"),
            summary["model_auc"].alias("model_auc"),
            get(summary["top_drivers"], 0)["feature"].alias("top_driver"),
        )
        return when(summary.isNotNull(), metrics)

    return array_compact(array(*map(extract_metrics, BUSINESSES)))


def cross_domain_comparison(summaries: Column) -> Column:
    """Return the churn rates, ROC AUCs and top features from ``stack_summaries``, each keyed by title.

    Falls back to the business name if a title is missing, duplicated or itself a business name.
    """

    def resolve_key(summary: Column) -> Column:
        title_matches = F.filter(
            summaries, lambda other: other["title"] == summary["title"]
        )
        is_unambiguous = (array_size(title_matches) == 1) & ~summary["title"].isin(
            *BUSINESSES
        )
        return when(is_unambiguous, summary["title"]).otherwise(summary["business"])

    by_title = map_from_arrays(transform(summaries, resolve_key), summaries)

    def extract_metric(name: str) -> Column:
        return transform_values(by_title, lambda _, summary: summary[name])

    return struct(
        extract_metric("churn_rate").alias("churn_rate_by_domain"),
        extract_metric("model_auc").alias("auc_by_domain"),
        map_filter(
            extract_metric("top_driver"), lambda _, name: name.isNotNull()
        ).alias("top_driver_by_domain"),
    )


def build_combined_report(
    spark: SparkSession,
    summaries: Mapping[str, DataFrame],
    errors: Mapping[str, str],
    generated_at: datetime | None = None,
) -> DataFrame:
    """Combine all analyses into one report. Those missing from ``summaries`` are null, with their error message."""

    def get_summary(name: str, schema: str) -> Column:
        if name in summaries:
            return summaries[name].select(struct("*")).scalar().alias(name)
        return lit(None).cast(f"struct<{schema}>").alias(name)

    def get_error(name: str) -> Column:
        return lit(errors.get(name)).cast("string")

    report = spark.range(1, numPartitions=1).select(
        lit((generated_at or datetime.now(UTC)).astimezone(UTC).isoformat()).alias(
            "generated_at"
        ),
        struct(
            *(get_summary(business, CHURN_SUMMARY_SCHEMA) for business in BUSINESSES)
        ).alias("domains"),
        struct(*(get_error(business).alias(business) for business in BUSINESSES)).alias(
            "domain_errors"
        ),
        get_summary(UPLIFT, UPLIFT_SUMMARY_SCHEMA),
        get_error(UPLIFT).alias("uplift_error"),
    )
    return (
        report.withColumn("headlines", stack_summaries(col("domains")))
        .withColumn(
            "cross_domain_comparison", cross_domain_comparison(col("headlines"))
        )
        .drop("headlines")
    )
