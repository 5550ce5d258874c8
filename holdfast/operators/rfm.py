"""Recency, frequency and monetary (RFM) metrics per customer, computed from cleaned invoice lines.

The data can be heavily skewed: one wholesale customer may account for a large share of all lines. To avoid
sending a customer's lines to one task, distinct values are shuffled by customer *and* value, and windows only
run over data already aggregated to one row per customer and period.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column
from holdfast.functions.dates import days_interval, elapsed_days
from holdfast.operators.groups import union_all
from holdfast.runtime import materialize

INACTIVE_AFTER_DAYS = 90

# Maps each distinct-count measure to its source column.
DISTINCT_COUNTS = {"frequency": "invoice_no", "product_diversity": "stock_code"}
# Measures that require an extra shuffle. Callers can omit them.
EXPENSIVE_MEASURES = (*DISTINCT_COUNTS, "country")
TOTALS_KIND = "totals"
# Output schema of purchase_measures(), for tables that store these columns.
PURCHASE_MEASURES_SCHEMA = "first_purchase timestamp_ntz, last_purchase timestamp_ntz, n_lines bigint, spend decimal(38,3)"


def purchase_measures() -> list[Column]:
    """Return line aggregates: ``first_purchase``, ``last_purchase``, ``n_lines`` and the exact ``spend``."""
    return [
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count("invoice_date").alias("n_lines"),
        F.sum("total_price").alias("spend"),
    ]


def merged_measures() -> list[Column]:
    """Return aggregates that merge partial ``purchase_measures`` results."""
    return [
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("spend").alias("spend"),
    ]


def snapshot_date(df: DataFrame, timestamp_col: str = "invoice_date") -> Column:
    """Return the as-of timestamp as a constant: one day after the latest ``timestamp_col`` value."""
    latest = df.agg(F.max(timestamp_col).cast("string")).first()[0]
    return lit(latest).cast("timestamp_ntz") + days_interval(1)


def inactivity_label(
    recency: ColumnOrName = "recency",
    threshold_days: Column | int = INACTIVE_AFTER_DAYS,
) -> Column:
    """Return 1 if a customer has been inactive for strictly more than ``threshold_days``, otherwise 0."""
    return (as_column(recency) > threshold_days).cast("int")


def pre_aggregate_purchases(
    purchases: DataFrame, count_names: Sequence[str], split_by: Column
) -> DataFrame:
    """Aggregate lines to one row per ``customer_id``, ``kind`` and ``value`` in one scan and one shuffle.

    Each distinct count in ``count_names`` is a kind, with one row per distinct value and its
    ``first_purchase``. ``TOTALS_KIND`` rows hold the ``purchase_measures`` for each value of ``split_by``.
    """
    kinds = [
        split_by.cast("string").alias(TOTALS_KIND),
        *(col(DISTINCT_COUNTS[n]).alias(n) for n in count_names),
    ]
    is_totals = col("kind") == TOTALS_KIND
    return (
        purchases.unpivot(
            ["customer_id", "invoice_date", "total_price"], kinds, "kind", "value"
        )
        .filter(is_totals | col("value").isNotNull())
        .groupBy("customer_id", "kind", "value")
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max(when(is_totals, col("invoice_date"))).alias("last_purchase"),
            count_if(is_totals).alias("n_lines"),
            F.sum(when(is_totals, col("total_price"))).alias("spend"),
        )
    )


def distinct_counts(count_names: Sequence[str]) -> list[Column]:
    """Return aggregates that count each kind's distinct values in ``pre_aggregate_purchases`` output."""
    return [count_if(col("kind") == name).alias(name) for name in count_names]


def modal_value(column: str) -> Column:
    """Aggregate per-value totals to the non-null mode of ``column`` by line count. Ties use the smallest value."""
    return F.min(when(col(column).isNotNull(), struct(-col("n_lines"), column)))[column]


def _group_by_distinct_value(purchases: DataFrame, name: str) -> GroupedData:
    """Group lines by customer and by the non-null values of a distinct count's source column.

    These columns have nearly as many values as there are lines. Counting them separately from the totals costs
    an extra scan, but avoids the decimal sum, wide row and sort that the totals would need for every value.
    """
    return purchases.filter(col(DISTINCT_COUNTS[name]).isNotNull()).groupBy(
        "customer_id", DISTINCT_COUNTS[name]
    )


def _sum_counts(count_names: Sequence[str]) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in count_names]


def compute_customer_totals(
    purchases: DataFrame, measures: Sequence[str] = EXPENSIVE_MEASURES
) -> DataFrame:
    """Return one row per customer with ``purchase_measures`` and the selected ``EXPENSIVE_MEASURES``."""
    count_names = [name for name in DISTINCT_COUNTS if name in measures]
    if "country" not in measures:
        counts = [
            count_distinct(DISTINCT_COUNTS[name]).alias(name) for name in count_names
        ]
        return purchases.groupBy("customer_id").agg(*purchase_measures(), *counts)
    # Spark's built-in mode() would hold all of a customer's values in one buffer.
    partials = [
        purchases.groupBy("customer_id", col("country").cast("string")).agg(
            *purchase_measures()
        )
    ]
    for name in count_names:
        distinct_values = _group_by_distinct_value(purchases, name).count()
        partials.append(
            distinct_values.groupBy("customer_id").agg(count("*").alias(name))
        )
    by_customer = union_all(partials).groupBy("customer_id")
    return by_customer.agg(
        *merged_measures(),
        *_sum_counts(count_names),
        modal_value("country").alias("country")
    )


def with_features_as_of(
    totals: DataFrame, as_of: Column, threshold_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Add ``recency``, ``tenure_days`` and ``label`` relative to ``as_of``, and the spend as ``monetary``."""
    recency = elapsed_days("last_purchase", as_of)
    return totals.withColumns(
        {
            "recency": recency,
            "tenure_days": elapsed_days("first_purchase", as_of),
            "monetary": col("spend").cast("double"),
            "label": inactivity_label(recency, threshold_days),
        }
    )


def build_rfm_table(
    purchases: DataFrame,
    measures: Sequence[str] = EXPENSIVE_MEASURES,
    threshold_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Build RFM features as of the snapshot date, with ``avg_order_value`` if frequency is requested.

    Customer totals are materialized, so the snapshot date and downstream steps do not rescan the lines.
    """
    totals = materialize(compute_customer_totals(purchases, measures))
    customers = with_features_as_of(
        totals, snapshot_date(totals, "last_purchase"), threshold_days
    )
    if "frequency" in measures:
        customers = customers.withColumn(
            "avg_order_value", try_divide("monetary", "frequency")
        )
    return customers


def totals_before_each_period(
    purchases: DataFrame, to_period: Callable[[Column], Column], last_period: Column
) -> DataFrame:
    """Return each customer's totals at the start of every ``period`` after their first, through ``last_period``.

    ``to_period`` maps a timestamp to a consecutive integer period. ``buys_in_period`` indicates whether the
    customer made a purchase in that period. Each invoice or product is counted in the period where it first
    appears, which turns distinct counts into running sums and avoids rescanning the lines for each period.
    """
    count_names = list(DISTINCT_COUNTS)
    period = to_period(col("invoice_date")).alias("period")
    partials = [purchases.groupBy("customer_id", period).agg(*purchase_measures())]
    for name in count_names:
        first_seen = _group_by_distinct_value(purchases, name).agg(
            F.min("invoice_date").alias("invoice_date")
        )
        partials.append(
            first_seen.groupBy("customer_id", period).agg(count("*").alias(name))
        )
    # Each partial aggregate has one row per customer and period, so the merge and the windows share one shuffle.
    by_customer = union_all(partials).repartition("customer_id")
    active_periods = by_customer.groupBy("customer_id", "period").agg(
        *merged_measures(), *_sum_counts(count_names)
    )

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    running_totals = active_periods.withColumns(
        {
            "first_purchase": F.min("first_purchase").over(customer_window),
            **{
                name: F.sum(name).over(customer_window)
                for name in ("n_lines", "spend", *DISTINCT_COUNTS)
            },
            "next_active": lead("period").over(customer_window),
        }
    )
    forward_fill_periods = sequence(
        col("period") + 1, least("next_active", last_period)
    )
    return (
        running_totals.filter(col("period") < last_period)
        .withColumn("period", explode(forward_fill_periods))
        .withColumn("buys_in_period", col("period").eqNullSafe(col("next_active")))
        .drop("next_active")
    )
