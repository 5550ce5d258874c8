"""Clean invoice lines and audit the rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from holdfast.functions.dates import period_start
from holdfast.functions.numbers import total
from holdfast.operators.invoices import (
    clean_lines,
    is_cancellation,
    line_total,
    rejection_reason,
)
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table, write_table

REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines in ``data_dir``."""
    return clean_lines(load_table(spark, data_dir, "invoice_lines"))


def retail_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return the table of valid purchases that have a customer ID."""
    purchases = load_purchases(spark, data_dir).select(*REQUIRED_COLUMNS, "total_price")
    with Output(spark, output).publish() as version:
        return write_table(purchases, version.path("purchases"))


def retail_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, invoice and duplicate counts and the total amount per month and cleaning outcome."""
    lines = load_table(spark, data_dir, "invoice_lines").drop("loaded_at")
    distinct_lines = lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    month = period_start("month", "invoice_date").alias("month")
    outcome = coalesce(rejection_reason(), lit("kept")).alias("outcome")
    return distinct_lines.groupBy(month, outcome).agg(
        F.sum("copies").alias("n_lines"),
        count_distinct("invoice_no").alias("n_invoices"),
        total(line_total() * col("copies")).alias("amount"),
        F.sum(col("copies") - 1).alias("n_repeats"),
    )


def retail_cancellation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each affected customer's spend is overstated because cancellations are not deducted."""
    is_cancelled = is_cancellation() & (col("quantity") != 0)
    is_purchase = ~is_cancellation() & (col("quantity") > 0)
    priced_lines = load_table(spark, data_dir, "invoice_lines").filter(
        "customer_id IS NOT NULL AND unit_price > 0"
    )
    customers = priced_lines.groupBy("customer_id").agg(
        count_distinct(when(is_cancelled, col("invoice_no"))).alias("n_cancellations"),
        F.sum(when(is_cancelled, F.abs(line_total()))).alias("cancelled"),
        F.sum(when(is_purchase, line_total()).otherwise(0)).alias("spend"),
    )
    return customers.filter("n_cancellations > 0").selectExpr(
        "customer_id",
        "n_cancellations",
        "double(cancelled) AS cancelled_amount",
        "double(spend) AS monetary",
        "double(spend - cancelled) AS net_spend",
        "try_divide(double(cancelled), double(spend)) AS cancelled_share",
    )
