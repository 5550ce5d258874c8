"""Streaming jobs for retail invoice lines and invoice files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from holdfast.functions.columns import first_match
from holdfast.functions.dates import days_interval, elapsed_days
from holdfast.operators.activity import activity_spans, merge_activity_spans
from holdfast.operators.invoices import (
    clean_lines,
    line_total,
    rejected_lines,
    rejection_reason,
)
from holdfast.operators.rfm import (
    INACTIVE_AFTER_DAYS,
    PURCHASE_MEASURES_SCHEMA,
    merged_measures,
    purchase_measures,
    snapshot_date,
)
from holdfast.runtime import run_in_parallel, materialize
from holdfast.sources.deliveries import (
    content_digest,
    files_of,
    readable_records,
    typed_records,
    unreadable_records,
)
from holdfast.sources.incremental import AppendOnlyTable, KeyedTable
from holdfast.sources.layouts import (
    DELIVERY_STREAM_SCHEMA,
    INVOICE_LINES,
    INVOICE_STREAM_SCHEMA,
)
from holdfast.sources.outputs import Version
from holdfast.sources.tables import load_table
from holdfast.streaming.job import StreamJob

LAPSE_DAYS = INACTIVE_AFTER_DAYS + 1


class CustomerState(StreamJob):
    """Maintains purchase totals per customer.

    An invoice is counted when it is first seen. The deduplication state is keyed by customer and invoice, so no
    state entry grows with a customer's invoice count.
    """

    schema = INVOICE_STREAM_SCHEMA
    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        table_schema = (
            f"customer_id bigint, {PURCHASE_MEASURES_SCHEMA}, frequency bigint"
        )
        self.customers = KeyedTable(
            self.output, "customers", table_schema, "customer_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        purchases = clean_lines(stream)
        new_invoices = (
            purchases.select("customer_id", "invoice_no").dropna().dropDuplicates()
        )
        events = purchases.drop("invoice_no").unionByName(
            new_invoices, allowMissingColumns=True
        )
        return events.groupBy("customer_id").agg(
            *purchase_measures(), count("invoice_no").alias("frequency")
        )

    def apply(self, batch: DataFrame, version: Version) -> None:
        self.customers.upsert(version, batch)

    def result(self) -> DataFrame:
        return self.customers.read().selectExpr(
            "* EXCEPT (spend)", "double(spend) AS monetary"
        )


class ActivitySessions(StreamJob):
    """Sessionizes each customer's purchases, ending a session after more than 90 days of inactivity.

    That gap limits a customer to about four sessions a year, so they are stored in a single row. A late-arriving
    line is merged like any other and may bridge two existing sessions.
    """

    schema = INVOICE_STREAM_SCHEMA

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        table_schema = (
            f"customer_id bigint, spells array<struct<{PURCHASE_MEASURES_SCHEMA}>>"
        )
        self.customers = KeyedTable(self.output, "spells", table_schema, "customer_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_lines(stream).select("customer_id", "invoice_date", "total_price")

    def apply(self, batch: DataFrame, version: Version) -> None:
        new_spans = materialize(activity_spans(batch, LAPSE_DAYS))
        existing_sessions = self.customers.read_matching(new_spans).select(
            "customer_id", inline("spells")
        )
        sessions = merge_activity_spans(
            existing_sessions.unionByName(new_spans), LAPSE_DAYS
        )
        sorted_sessions = sort_array(
            collect_list(struct("first_purchase", "last_purchase", "n_lines", "spend"))
        )
        self.customers.upsert(
            version,
            sessions.groupBy("customer_id").agg(sorted_sessions.alias("spells")),
        )

    def result(self) -> DataFrame:
        customers = self.customers.read().withColumn(
            "latest", array_max("spells.last_purchase")
        )
        days_inactive = elapsed_days(
            "last_purchase", snapshot_date(customers, "latest")
        )
        outcome_rules = {
            "came_back": col("last_purchase") < col("latest"),
            "lapsed": days_inactive >= LAPSE_DAYS,
        }
        return customers.select("customer_id", "latest", inline("spells")).select(
            "customer_id",
            col("first_purchase").alias("spell_start"),
            col("last_purchase").alias("spell_end"),
            "n_lines",
            col("spend").cast("double"),
            first_match(outcome_rules, otherwise="active").alias("outcome"),
        )


class CleanSales(StreamJob):
    """Splits invoice lines into purchases and rejects, and maintains daily totals that include late arrivals."""

    schema = INVOICE_STREAM_SCHEMA
    DAILY_TOTALS = """sale_date date, n_kept bigint, n_rejected bigint, revenue decimal(38,3), n_late bigint,
        late_revenue decimal(38,3)"""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.purchases = AppendOnlyTable(
            self.output, "purchases", f"{self.schema}, total_price decimal(29,3)"
        )
        self.rejects = AppendOnlyTable(
            self.output, "rejects", f"{self.schema}, reason string"
        )
        self.daily = KeyedTable(
            self.output, "daily_totals", self.DAILY_TOTALS, "sale_date"
        )

    def apply(self, batch: DataFrame, version: Version) -> None:
        is_valid = col("is_kept")
        is_late = col("is_late")
        lines = batch.withColumn("is_kept", rejection_reason().isNull()).select(
            to_date("invoice_date").alias("sale_date"),
            is_valid,
            (
                is_valid & (col("loaded_at") > col("invoice_date") + days_interval(1))
            ).alias("is_late"),
            when(is_valid, line_total()).alias("total_price"),
        )
        increments = lines.groupBy("sale_date").agg(
            count_if(is_valid).alias("n_kept"),
            count_if(~is_valid).alias("n_rejected"),
            zeroifnull(F.sum("total_price")).alias("revenue"),
            count_if(is_late).alias("n_late"),
            zeroifnull(F.sum(when(is_late, col("total_price")))).alias("late_revenue"),
        )
        agg_exprs = [F.sum(name).alias(name) for name in increments.columns[1:]]

        def update_totals() -> None:
            daily_increments = materialize(increments)
            self.daily.accumulate(
                version,
                daily_increments,
                *agg_exprs,
                keys=self.daily.keys_of(daily_increments),
            )

        writes = [
            partial(self.purchases.append, version, clean_lines(batch)),
            partial(self.rejects.append, version, rejected_lines(batch)),
            update_totals,
        ]
        run_in_parallel(self.spark, writes)

    def result(self) -> DataFrame:
        revenue_cols = {
            name: col(name).cast("double") for name in ("revenue", "late_revenue")
        }
        return self.daily.read().withColumns(revenue_cols)


class InvoiceFileArrivals(StreamJob):
    """Maintains customer totals from incoming invoice files, with a ledger of loaded files and skipped duplicates.

    The state store holds the digest of every loaded file, so deduplication reads neither earlier files nor the ledger.
    """

    schema = DELIVERY_STREAM_SCHEMA
    LEDGER = "file_id bigint, file_name string, received_at timestamp_ntz, digest string, outcome string"
    QUARANTINE = "file_id bigint, record_no bigint, reason string, record string"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        table_schema = f"customer_id bigint, {PURCHASE_MEASURES_SCHEMA}, n_files bigint"
        self.customers = KeyedTable(
            self.output, "customers", table_schema, "customer_id"
        )
        self.ledger = AppendOnlyTable(self.output, "ledger", self.LEDGER)
        self.quarantine = AppendOnlyTable(self.output, "quarantine", self.QUARANTINE)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit a metadata-only row for every file, plus a row with the body for the first file with each digest."""
        files = files_of(stream, INVOICE_LINES).withColumn("digest", content_digest())
        deduplicated_files = files.dropDuplicates(["digest"]).withColumn(
            "outcome", lit("loaded")
        )
        return deduplicated_files.unionByName(
            files.drop("body"), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, version: Version) -> None:
        files = materialize(batch)
        ledger_entries = files.groupBy(self.ledger.columns[:-1]).agg(
            F.max("outcome").alias("outcome")
        )
        records = materialize(
            typed_records(files.filter("outcome = 'loaded'"), INVOICE_LINES)
        )
        increments = (
            clean_lines(readable_records(records))
            .groupBy("customer_id")
            .agg(*purchase_measures(), count_distinct("file_id").alias("n_files"))
        )
        agg_exprs = [*merged_measures(), F.sum("n_files").alias("n_files")]
        writes = [
            partial(
                self.ledger.append,
                version,
                ledger_entries.fillna({"outcome": "skipped_copy"}),
            ),
            partial(self.quarantine.append, version, unreadable_records(records)),
            partial(self.customers.accumulate, version, increments, *agg_exprs),
        ]
        run_in_parallel(self.spark, writes)

    def result(self) -> DataFrame:
        return self.customers.read().selectExpr(
            "customer_id",
            "n_files",
            "n_lines",
            "double(spend) AS monetary",
            "last_purchase",
        )


def stream_retail_customer_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all invoice lines and return purchase totals per customer."""
    return CustomerState(spark, output).replay(
        load_table(spark, data_dir, "invoice_lines"), "loaded_at"
    )


def stream_retail_lapses_and_comebacks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all invoice lines and return each customer's activity sessions with their outcomes."""
    return ActivitySessions(spark, output).replay(
        load_table(spark, data_dir, "invoice_lines"), "loaded_at"
    )


def stream_retail_clean_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all invoice lines and return daily revenue and counts of valid, rejected and late lines."""
    return CleanSales(spark, output).replay(
        load_table(spark, data_dir, "invoice_lines"), "loaded_at"
    )


def stream_invoice_file_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all delivered files and return purchase totals per customer."""
    return InvoiceFileArrivals(spark, output).replay(
        load_table(spark, data_dir, "csv_drops"), "file_id"
    )
