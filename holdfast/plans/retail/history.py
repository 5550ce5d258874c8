"""Retail customer history: monthly snapshots, cohort retention and inactivity gaps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
)

from holdfast.functions.dates import elapsed_days, month_number, month_start
from holdfast.operators.activity import activity_spans, with_inactivity_gap
from holdfast.operators.groups import churn_aggregates, ensure_groups
from holdfast.operators.rfm import (
    DISTINCT_COUNTS,
    compute_customer_totals,
    inactivity_label,
    with_features_as_of,
    snapshot_date,
    totals_before_each_period,
)
from holdfast.plans.retail.lines import load_purchases
from holdfast.runtime import materialize
from holdfast.sources.incremental import PartitionedTable
from holdfast.sources.outputs import Output

INACTIVITY_THRESHOLDS = (30, 60, 90, 120, 180)


def _last_month(purchases: DataFrame) -> int:
    return purchases.agg(month_number(F.max("invoice_date"))).first()[0] or 0


class MonthlyHistory:
    """Persisted snapshots of the customer table at the start of each month, partitioned by ``as_of``."""

    SCHEMA = """customer_id bigint, as_of date, recency bigint, tenure_days bigint, frequency bigint,
        product_diversity bigint, monetary double, label int"""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.output = Output(spark, location)
        self.table = PartitionedTable(
            self.output, "customer_history", self.SCHEMA, "as_of"
        )

    def backfill(self, purchases: DataFrame) -> None:
        """Rebuild all monthly snapshots, up to and including the month after the latest purchase."""
        end_month = lit(_last_month(purchases) + 1)
        monthly_totals = totals_before_each_period(purchases, month_number, end_month)
        with self.output.publish("backfill") as version:
            self.table.replace(
                version,
                self._rows(monthly_totals.withColumn("as_of", month_start("period"))),
            )

    def redo_month(self, purchases: DataFrame, as_of: date) -> None:
        """Rebuild one month's partition, e.g. after late-arriving data, leaving other partitions unchanged."""
        as_of = as_of.replace(day=1)
        prior_purchases = purchases.filter(
            col("invoice_date") < lit(as_of).cast("timestamp_ntz")
        )
        totals = compute_customer_totals(
            prior_purchases, list(DISTINCT_COUNTS)
        ).withColumn("as_of", lit(as_of))
        with self.output.publish(f"redo-{as_of}") as version:
            self.table.replace_partitions(version, self._rows(totals))

    def _rows(self, totals: DataFrame) -> DataFrame:
        return with_features_as_of(totals, col("as_of").cast("timestamp_ntz")).select(
            self.table.columns
        )


def retail_monthly_rfm_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return start-of-month customer snapshots for trend analysis and model training."""
    history = MonthlyHistory(spark, output)
    history.backfill(load_purchases(spark, data_dir))
    return history.table.read()


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer for each first-purchase-month cohort."""
    active_months = (
        load_purchases(spark, data_dir)
        .groupBy("customer_id", month_number("invoice_date").alias("month"))
        .agg(F.sum("total_price").alias("spend"))
    )
    cohort_activity = materialize(
        active_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("n_active"), F.sum("spend").alias("spend"))
    )
    last_month = lit(cohort_activity.agg(F.max("month")).first()[0] or 0)
    calendar = cohort_activity.filter("month = first_month").select(
        "first_month",
        col("n_active").alias("cohort_size"),
        explode(sequence("first_month", last_month)).alias("month"),
    )
    cumulative_spend = F.sum("spend").over(
        Window.partitionBy("first_month").orderBy("month")
    )
    return (
        calendar.join(cohort_activity, ["first_month", "month"], "left")
        .fillna(0)
        .select(
            month_start("first_month").alias("cohort"),
            (col("month") - col("first_month")).alias("months_since"),
            "cohort_size",
            "n_active",
            (col("n_active") / col("cohort_size")).alias("retention"),
            col("spend").cast("double").alias("revenue"),
            (cumulative_spend.cast("double") / col("cohort_size")).alias(
                "value_per_customer"
            ),
        )
    )


def retail_inactivity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn metrics for each inactivity threshold, with the number of reactivations after a longer gap."""
    spans = with_inactivity_gap(
        activity_spans(load_purchases(spark, data_dir), min(INACTIVITY_THRESHOLDS) + 1)
    )
    reactivation_counts = [
        expr(
            f"({threshold} AS threshold_days, count_if(silent_days > {threshold}) AS comebacks)"
        )
        for threshold in INACTIVITY_THRESHOLDS
    ]
    customers = materialize(
        spans.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"),
            array(*reactivation_counts).alias("thresholds"),
        )
    )
    recency = elapsed_days("last_purchase", snapshot_date(customers, "last_purchase"))
    labelled = customers.select("last_purchase", inline("thresholds")).withColumn(
        "label", inactivity_label(recency, col("threshold_days"))
    )
    return (
        ensure_groups(labelled, "threshold_days", INACTIVITY_THRESHOLDS)
        .groupBy("threshold_days")
        .agg(
            *churn_aggregates(),
            expr("coalesce(sum(comebacks), 0) AS n_comebacks"),
            expr("count_if(comebacks > 0) AS n_comeback_customers"),
        )
    )
