"""Upserts and feature drift for subscriber updates, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, try_divide, when

from holdfast.operators.groups import ensure_groups, stack_levels, union_all
from holdfast.operators.ranking import latest_by_key
from holdfast.plans.subscription.customers import CATEGORICAL_COLUMNS
from holdfast.runtime import materialize
from holdfast.sources.files import scratch_folder
from holdfast.sources.incremental import AppendOnlyTable, KeyedTable
from holdfast.sources.layouts import SUBSCRIBERS, UPDATE_STREAM_SCHEMA
from holdfast.sources.outputs import Output
from holdfast.sources.tables import content_checksum, load_table, split_table_by_hash

VERSION_ORDER = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each non-null ``customer_id``."""
    return latest_by_key(
        updates.filter(col("customer_id").isNotNull()), "customer_id", VERSION_ORDER
    )


class SubscriberTable:
    """The stored subscriber table. ``origin`` records whether a row was ``kept``, ``updated`` or ``inserted``."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.output = Output(spark, location)
        self.current = KeyedTable(
            self.output,
            "subscribers",
            f"origin string, {UPDATE_STREAM_SCHEMA}",
            "customer_id",
        )
        self.quarantine = AppendOnlyTable(
            self.output, "quarantine", f"{UPDATE_STREAM_SCHEMA}, reason string"
        )

    def start_from(self, subscribers: DataFrame) -> None:
        """Load a base snapshot unless it matches the last one loaded. Existing updates take precedence over it."""
        label = f"start-{content_checksum(subscribers)}"
        snapshot_labels = [
            version.label
            for version in self.output.versions()
            if version.label.startswith("start")
        ]
        if snapshot_labels[-1:] == [label]:
            return
        updated = self.current.read_matching(subscribers).filter(
            col("update_id").isNotNull()
        )
        base_rows = subscribers.join(updated, "customer_id", "anti").withColumn(
            "origin", lit("kept")
        )
        merged = union_all([updated.withColumn("origin", lit("updated")), base_rows])
        with self.output.publish(label) as version:
            self.current.upsert(version, merged.select(self.current.columns))
            self.quarantine.append(version, self.quarantine.read().limit(0))

    def merge(self, updates: DataFrame, batch_label: str) -> None:
        """Upsert a batch of updates unless one with the same label and content was already applied.

        An update replaces the whole row, but only if it is newer, so the merge is idempotent.
        """
        batch_label = f"{batch_label}-{content_checksum(updates)}"
        if self.output.has(batch_label):
            return
        existing = self.current.read_matching(updates).select(
            "customer_id", "origin", struct(*VERSION_ORDER).alias("held")
        )
        is_newer = col("held.update_id").isNull() | (
            struct(*VERSION_ORDER) > col("held")
        )
        origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        upserts = (
            latest_updates(updates)
            .join(existing, "customer_id", "left")
            .filter(is_newer)
        )
        null_key_rows = updates.filter(col("customer_id").isNull()).join(
            self.quarantine.read(), "update_id", "anti"
        )
        with self.output.publish(batch_label) as version:
            self.current.upsert(
                version, upserts.withColumn("origin", origin).drop("held")
            )
            self.quarantine.append(
                version, null_key_rows.withColumn("reason", lit("no_customer"))
            )


def subscriber_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the subscriber snapshot, merge the updates in batches, and return the current rows."""
    table = SubscriberTable(spark, output)
    table.start_from(load_table(spark, data_dir, "subscribers"))
    updates = load_table(spark, data_dir, "subscriber_updates")
    with scratch_folder(spark) as staging_dir:
        for batch_label, path in split_table_by_hash(
            updates, "update_id", staging_dir
        ).items():
            table.merge(spark.read.schema(updates.schema).parquet(path), batch_label)
    return table.current.read().select(
        "customer_id", "origin", "update_id", "changed_at", *SUBSCRIBERS.names[1:]
    )


def subscription_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical feature's drift between the training table and the updated subscribers.

    ``distance`` is the total variation distance. Levels unseen in training are counted separately,
    since a model scores them like nulls.
    """
    baseline = load_table(spark, data_dir, "subscribers").withColumn(
        "is_recent", lit(False)
    )
    recent = latest_updates(load_table(spark, data_dir, "subscriber_updates"))
    combined = union_all([baseline, recent.withColumn("is_recent", lit(True))])
    counts = materialize(
        ensure_groups(
            stack_levels(combined, CATEGORICAL_COLUMNS, ["is_recent"]),
            "feature",
            CATEGORICAL_COLUMNS,
        )
        .groupBy("feature", "level")
        .agg(
            expr("count_if(NOT is_recent) AS n_base"),
            expr("count_if(is_recent) AS n_recent"),
        )
    )
    n_base, n_recent = (
        counts.filter(col("feature") == CATEGORICAL_COLUMNS[0]).groupBy().sum().first()
    )
    share_diff = F.abs(
        try_divide("n_base", lit(n_base)) - try_divide("n_recent", lit(n_recent))
    )
    is_new_level = col("level").isNotNull() & (col("n_base") == 0)
    return counts.groupBy("feature").agg(
        (F.sum(share_diff) / 2).alias("distance"),
        count_if(is_new_level).alias("n_new_levels"),
        F.sum(when(is_new_level, col("n_recent")).otherwise(0)).alias(
            "n_rows_new_level"
        ),
    )
