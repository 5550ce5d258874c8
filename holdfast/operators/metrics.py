"""Evaluation metrics for scores and predictions against a binary (0/1) label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode_outer,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column, nested_literal, lookup
from holdfast.functions.numbers import ratio_or_zero
from holdfast.operators.lookups import lookup_join
from holdfast.operators.ranking import global_rank
from holdfast.runtime import get_shuffle_partitions

# The error of the approximate ROC AUC is at most 1 / _QUANTILES + 2 / _SKETCH_ACCURACY.
_QUANTILES = 1_000
_SKETCH_ACCURACY = 2_000


def predict_label(probability: ColumnOrName = "churn_prob") -> Column:
    """Return the predicted class. A probability of exactly 0.5 gives 0."""
    return (as_column(probability) > 0.5).cast("int")


def roc_auc(
    df: DataFrame, score_col: str, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group. ``auc`` is null if a class is empty.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. Pairs are counted without a cross join: rows are aggregated by score and range partitioned, each
    partition counts its own pairs, and cross-partition pairs are derived from the partition totals.
    """
    is_scored = col(score_col).isNotNull()
    score_counts = df.groupBy(*by, score_col).agg(
        count_if(is_scored & (col(label) == 1)).alias("n_positive"),
        count_if(is_scored & (col(label) == 0)).alias("n_negative"),
    )
    partitioned_df = score_counts.repartitionByRange(*by, score_col).withColumns(
        {"range": spark_partition_id(), "wins": expr("n_positive / 2 * n_negative")}
    )
    # Partition by range ID directly, since hash partitioning would send several ranges to the same task.
    partitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "range"
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(partitioned_df, [*by, "range"], score_col), by, "range"
    )
    return totals.selectExpr(
        *by,
        "n_positive",
        "n_negative",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
    )


def _merge_auc_partials(
    partials: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC counts per group. Each partial's positives also outrank the negatives of all preceding ones."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn("n_below", F.sum("n_negative").over(window))
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n_positive), 0) AS n_positive"),
            expr("coalesce(sum(n_negative), 0) AS n_negative"),
            expr("sum(wins + double(n_positive) * coalesce(n_below, 0)) AS wins"),
        )
    )


def with_auc(
    df: DataFrame, by: str, output_col: str = "auc", score_col: str = "churn_prob"
) -> DataFrame:
    """Add each group's ROC AUC to its rows. Assumes a small number of groups and scans ``df`` twice."""
    auc_by_group = {row[by]: row.auc for row in roc_auc(df, score_col, [by]).collect()}
    return df.withColumn(output_col, lookup(by, auc_by_group, "double"))


def approx_roc_auc(
    df: DataFrame, score_col: str, by: Sequence[str], label: str = "label"
) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.002 as ``auc_estimate``, in one pass that shuffles only quantile sketches.

    Each class is summarized by evenly spaced quantiles of its scores, and the exact AUC is computed on those.
    """
    percentiles = nested_literal(
        [(i + 0.5) / _QUANTILES for i in range(_QUANTILES)], "array<double>"
    )
    positive, negative = (when(col(label) == value, col(score_col)) for value in (1, 0))
    sketches = df.groupBy(*by).agg(
        struct(
            count(positive).alias("n_positive"), count(negative).alias("n_negative")
        ).alias("sizes"),
        array(
            *(
                percentile_approx(s, percentiles, _SKETCH_ACCURACY)
                for s in (negative, positive)
            )
        ).alias("both"),
    )
    quantiles = sketches.select(
        *by, "sizes", posexplode("both").alias(label, "scores")
    ).withColumn(score_col, explode_outer("scores"))
    auc_df = roc_auc(quantiles, score_col, [*by, "sizes"], label)
    return auc_df.select(*by, "sizes.*", col("auc").alias("auc_estimate"))


def classification_report(
    df: DataFrame, predicted: ColumnOrName, by: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Return four rows per group, with ``entry`` set to ``0``, ``1``, ``macro avg`` or ``weighted avg``.

    Each row has ``precision``, ``recall``, ``f1``, ``support`` and the group's ``accuracy``. Undefined metrics are 0.
    """
    predicted, actual = as_column(predicted), col(label)

    def build_class_metrics(class_label: int) -> Column:
        true_positives = count_if((predicted == class_label) & (actual == class_label))
        n_predicted = count_if(predicted == class_label)
        support = count_if(actual == class_label)
        return struct(
            lit(str(class_label)).alias("class"),
            ratio_or_zero(true_positives, n_predicted).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(true_positives * 2, n_predicted + support).alias("f1"),
            support.alias("support"),
        )

    accuracy = ratio_or_zero(count_if(predicted == actual), count(actual))
    class_metrics = (
        df.groupBy(*by)
        .agg(
            accuracy.alias("accuracy"),
            array(build_class_metrics(0), build_class_metrics(1)).alias("classes"),
        )
        .select(*by, "accuracy", inline("classes"))
    )
    # Every report entry is a weighted mean of the per-class metrics.
    weighted_df = class_metrics.selectExpr(
        "*",
        "stack(3, class, 1L, 'macro avg', 1L, 'weighted avg', support) AS (entry, weight)",
    )
    weighted_means = [
        ratio_or_zero(F.sum(col(metric) * col("weight")), F.sum("weight")).alias(metric)
        for metric in ("precision", "recall", "f1")
    ]
    return weighted_df.groupBy(*by, "entry").agg(
        *weighted_means,
        F.sum("support").alias("support"),
        F.max("accuracy").alias("accuracy"),
    )


def rank_correlation(
    materialized_df: DataFrame, x_col: str, y_col: str, key: str
) -> float | None:
    """Return the Spearman correlation of two non-null columns, averaging tied ranks, or None if either is constant."""
    ranked = materialized_df.select(key, x_col, y_col)
    for column in (x_col, y_col):
        ranks_by_value = global_rank(
            materialized_df.select(key, column), [column, key]
        ).rows.groupBy(column)
        mean_ranks = ranks_by_value.agg(
            ((F.min("rank") + F.max("rank")) / 2).alias(f"{column}_rank")
        )
        ranked = lookup_join(ranked, mean_ranks, [column], key)
    x, y = f"{x_col}_rank", f"{y_col}_rank"
    return ranked.agg(
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    ).first()[0]


def calibration(
    df: DataFrame, by: ColumnOrName, score_col: str = "churn_prob"
) -> DataFrame:
    """Compute the predicted and observed churn rates and the Brier score per group."""
    error = col(score_col) - col("label")
    return df.groupBy(by).agg(
        count("*").alias("n_customers"),
        F.sum("label").alias("n_churned"),
        avg("label").alias("observed_rate"),
        avg(score_col).alias("mean_prob"),
        avg(error * error).alias("brier"),
    )
