"""Approximate queries for very large retail datasets, using mergeable sketches to reduce cost.

Distinct counts use theta sketches, which are exact until they reach capacity. Unlike HyperLogLog, their
estimates depend only on the set of values, not on duplicates or merge order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from holdfast.functions.columns import first_match
from holdfast.operators.groups import fill_missing_level
from holdfast.operators.rfm import compute_customer_totals
from holdfast.plans.retail.lines import load_purchases
from holdfast.plans.retail.value import SPEND_TIERS, compute_customer_clv
from holdfast.runtime import materialize

ACTIVE_DAYS = 90
CLV_PERCENTS = (10, 25, 50, 75, 90, 99)
ALL_COUNTRIES = "(all)"

# A sketch of 2**n entries has a relative standard error of 2**(-n / 2).
_CUSTOMER_SKETCH_LG_K = 12
_DAILY_SKETCH_LG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _estimate_distinct_count(column: str) -> Column:
    # Sketches ignore empty strings, which count as a distinct value here, so hash the values first.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return theta_sketch_estimate(theta_sketch_agg(hashed, _CUSTOMER_SKETCH_LG_K))


def approx_rfm_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by customer in a single shuffle, with approximate distinct invoice and product counts."""
    purchases = load_purchases(spark, data_dir)
    return purchases.groupBy("customer_id").agg(
        count("*").alias("n_lines"),
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").cast("double").alias("monetary"),
        _estimate_distinct_count("invoice_no").alias("frequency_estimate"),
        _estimate_distinct_count("stock_code").alias("diversity_estimate"),
    )


def approx_active_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers in each date's trailing 90-day window by merging daily sketches."""
    daily_sketches = materialize(
        load_purchases(spark, data_dir)
        .groupBy(to_date("invoice_date").alias("as_of"))
        .agg(
            count("*").alias("n_lines"),
            theta_sketch_agg("customer_id", _DAILY_SKETCH_LG_K).alias("buyers"),
        )
    )
    min_date, max_date = (
        lit(day).cast("date")
        for day in daily_sketches.agg(F.min("as_of"), F.max("as_of")).first()
    )
    calendar = spark.range(1, numPartitions=1).select(
        explode(sequence(min_date, max_date)).alias("as_of")
    )
    # A trailing window extends into the previous date block, so replicate each day into its own block and the next.
    date_block = floor(datediff("as_of", min_date) / ACTIVE_DAYS)
    trailing_window = (
        Window.partitionBy("block").orderBy("as_of").rowsBetween(1 - ACTIVE_DAYS, 0)
    )
    buyers_sketch = theta_union_agg("buyers", _DAILY_SKETCH_LG_K).over(trailing_window)
    return (
        calendar.join(daily_sketches, "as_of", "left")
        .withColumn("block", explode(array(date_block, date_block + 1)))
        .withColumns(
            {
                "n_lines": coalesce(F.sum("n_lines").over(trailing_window), lit(0)),
                "active_estimate": theta_sketch_estimate(buyers_sketch),
            }
        )
        .filter(col("block") == date_block)
        .select("as_of", "n_lines", "active_estimate")
    )


def approx_retail_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend tiers from approximate tertiles to avoid a global sort. Customers with equal spend share a tier."""
    totals = compute_customer_totals(load_purchases(spark, data_dir), [])
    customers = materialize(
        totals.selectExpr("customer_id", "double(spend) AS monetary")
    )
    cut_points = customers.agg(
        percentile_approx("monetary", [1 / 3, 2 / 3], _QUANTILE_ACCURACY)
    ).first()[0]
    low_cut, high_cut = (lit(cut).cast("double") for cut in cut_points or (None, None))
    low, mid, high = SPEND_TIERS
    tier = first_match(
        {low: col("monetary") <= low_cut, mid: col("monetary") <= high_cut},
        otherwise=high,
    )
    return customers.withColumns(
        {"low_cut": low_cut, "high_cut": high_cut, "tier": tier}
    )


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate CLV percentiles per country and across all customers."""
    customers = compute_customer_clv(load_purchases(spark, data_dir), ["country"])
    group_keys = array_distinct(
        array(fill_missing_level("country"), lit(ALL_COUNTRIES))
    )
    quantiles = percentile_approx(
        "clv", [percent / 100 for percent in CLV_PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        customers.select(explode(group_keys).alias("country"), "clv")
        .groupBy("country")
        .agg(
            count("*").alias("n_customers"),
            map_from_arrays(lit(list(CLV_PERCENTS)), quantiles).alias("estimates"),
        )
        .select(
            "country",
            "n_customers",
            explode("estimates").alias("percent", "clv_estimate"),
        )
        .select("country", "percent", "n_customers", "clv_estimate")
    )
