"""Incrementally upsert the customer table one load at a time, without reprocessing earlier loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from holdfast.functions.dates import period_start
from holdfast.operators.invoices import clean_lines
from holdfast.operators.rfm import (
    DISTINCT_COUNTS,
    PURCHASE_MEASURES_SCHEMA,
    TOTALS_KIND,
    distinct_counts,
    merged_measures,
    purchase_measures,
    with_features_as_of,
    snapshot_date,
    pre_aggregate_purchases,
)
from holdfast.runtime import materialize
from holdfast.sources.files import scratch_folder
from holdfast.sources.incremental import AppendOnlyTable, KeyedTable
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table, split_table

LEDGER_INPUT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)


class CustomerLedger:
    """Persisted customer totals, plus the distinct invoices and products already counted for each customer.

    Recency and the label change for every customer as the snapshot date advances, so they are computed on read.
    Each load is merged only with the stored rows of the customers it contains.
    """

    CUSTOMERS = f"""customer_id bigint, {PURCHASE_MEASURES_SCHEMA}, frequency bigint, product_diversity bigint,
        last_load date"""
    COUNTED = "customer_id bigint, kind string, value string"

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.output = Output(spark, location)
        self.totals = KeyedTable(
            self.output, "customers", self.CUSTOMERS, "customer_id"
        )
        self.counted = AppendOnlyTable(
            self.output, "counted", self.COUNTED, found_by="customer_id"
        )

    def applied_loads(self) -> list[date]:
        """Return the dates of the loads already applied to the table."""
        return [date.fromisoformat(version.label) for version in self.output.versions()]

    def apply(self, lines: DataFrame, load_date: date) -> None:
        """Merge a load of raw invoice lines. Idempotent: reapplying a load is a no-op."""
        if load_date in self.applied_loads():
            return
        purchases = clean_lines(lines)
        count_cols = list(DISTINCT_COUNTS)
        batch_totals = materialize(
            purchases.groupBy("customer_id").agg(*purchase_measures())
        )
        customer_keys = self.totals.keys_of(batch_totals)
        batch_values = (
            pre_aggregate_purchases(purchases, count_cols, lit(None))
            .filter(col("kind") != TOTALS_KIND)
            .select(self.counted.columns)
        )
        new_values = batch_values.join(
            self.counted.read_matching(customer_keys), self.counted.columns, "anti"
        )
        count_aggs = [
            (zeroifnull(F.sum(name)) + increment).alias(name)
            for name, increment in zip(count_cols, distinct_counts(count_cols))
        ]
        merge_aggs = [
            *merged_measures(),
            *count_aggs,
            greatest(F.max("last_load"), lit(load_date)).alias("last_load"),
        ]
        with self.output.publish(load_date.isoformat()) as version:
            # There is roughly one value per invoice line, so write the values once and count them from the stored table.
            updates = batch_totals.unionByName(
                self.counted.append(version, new_values), allowMissingColumns=True
            )
            self.totals.accumulate(version, updates, *merge_aggs, keys=customer_keys)

    def read(self) -> DataFrame:
        """Return the current customer table, reflecting all applied loads."""
        totals = materialize(self.totals.read())
        return with_features_as_of(
            totals, snapshot_date(totals, "last_purchase")
        ).select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            *DISTINCT_COUNTS,
            "monetary",
            "recency",
            "label",
            "last_load",
        )


def retail_rfm_incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all pending quarterly loads into the customer table and return the table."""
    ledger = CustomerLedger(spark, output)
    lines = load_table(spark, data_dir, "invoice_lines").select(
        *LEDGER_INPUT_COLUMNS, "loaded_at"
    )
    quarter = period_start("quarter", "loaded_at")
    pending_lines = lines.filter(~quarter.isin(ledger.applied_loads()))
    with scratch_folder(spark) as staging_dir:
        for load_date, path in split_table(pending_lines, quarter, staging_dir).items():
            ledger.apply(
                spark.read.schema(lines.schema).parquet(path),
                date.fromisoformat(load_date),
            )
    return ledger.read()
