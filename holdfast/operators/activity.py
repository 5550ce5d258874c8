"""Sessionize customer purchases into activity spans separated by inactivity gaps.

A *span* is one row of ``purchase_measures`` over a subset of a customer's line items. Line items are pre-aggregated
to one span per date bucket, so the window functions process few rows per customer regardless of purchase volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, to_date, unix_date

from holdfast.functions.dates import elapsed_days
from holdfast.operators.rfm import merged_measures, purchase_measures


def activity_spans(purchases: DataFrame, bucket_days: int) -> DataFrame:
    """Aggregate to one span per customer and date bucket. Gaps within a span are shorter than ``bucket_days``."""
    bucket = floor(unix_date(to_date("invoice_date")) / bucket_days)
    return (
        purchases.groupBy("customer_id", bucket.alias("block"))
        .agg(*purchase_measures())
        .drop("block")
    )


def _customer_time_window():
    return Window.partitionBy("customer_id").orderBy("first_purchase")


def with_inactivity_gap(spans: DataFrame) -> DataFrame:
    """Add ``silent_days``: whole days since the latest end of any preceding span, or null for a customer's first."""
    preceding_window = _customer_time_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap_days = elapsed_days(
        F.max("last_purchase").over(preceding_window), "first_purchase"
    )
    return spans.withColumn("silent_days", gap_days)


def merge_activity_spans(spans: DataFrame, lapse_days: int) -> DataFrame:
    """Merge spans that overlap or are less than ``lapse_days`` apart."""
    session_id = count_if(col("silent_days") >= lapse_days).over(
        _customer_time_window()
    )
    sessionized_df = with_inactivity_gap(spans).withColumn("spell", session_id)
    return (
        sessionized_df.groupBy("customer_id", "spell")
        .agg(*merged_measures())
        .drop("spell")
    )
