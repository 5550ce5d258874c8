"""Streaming jobs for subscriber updates, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from holdfast.functions.value import lifetime_value, risk_tier
from holdfast.operators.forest import Forest, ForestSettings
from holdfast.operators.groups import union_all
from holdfast.operators.lookups import lookup_join
from holdfast.operators.ranking import with_previous_row
from holdfast.plans.subscription.customers import (
    clean_subscribers,
    is_complete,
    with_label,
)
from holdfast.plans.subscription.models import fit_churn_forest
from holdfast.plans.subscription.updates import VERSION_ORDER, latest_updates
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.layouts import UPDATE_STREAM_SCHEMA
from holdfast.sources.outputs import Output, Version
from holdfast.sources.tables import load_table, write_table
from holdfast.streaming.job import StreamJob

CUSTOMER_KEY = "customer_id"


class ChurnEvents(StreamJob):
    """Detects churn and win-back events: updates whose churn label differs from the previous version.

    Every version is stored with its event, because a late update can add or retract the next version's event.
    Each batch recomputes the events in its customers' histories and upserts the new or changed rows.
    """

    schema = UPDATE_STREAM_SCHEMA
    VERSIONS = """update_id bigint, customer_id string, changed_at timestamp_ntz, contract string, label int,
        event string"""

    def __init__(self, subscribers: DataFrame, location: str | None = None):
        super().__init__(subscribers.sparkSession, location)
        self.starting_state = with_label(subscribers).select(CUSTOMER_KEY, "label")
        self.versions = KeyedTable(
            self.output, "versions", self.VERSIONS, "update_id", found_by=CUSTOMER_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        keyed_updates = with_label(stream).filter(col(CUSTOMER_KEY).isNotNull())
        return keyed_updates.select(
            CUSTOMER_KEY, *VERSION_ORDER, "contract", "label"
        ).dropDuplicates(["update_id"])

    def apply(self, batch: DataFrame, version: Version) -> None:
        new_updates = write_table(batch, version.path("arrived")).withColumn(
            "is_new", lit(True)
        )
        customer_ids = new_updates.select(CUSTOMER_KEY).distinct()
        existing_updates = self.versions.read_matching(new_updates)
        # The initial state has a null timestamp, so it sorts before all of the customer's updates.
        initial_states = lookup_join(
            self.starting_state, customer_ids, [CUSTOMER_KEY], CUSTOMER_KEY, "inner"
        )
        histories = union_all([initial_states, existing_updates, new_updates])
        event_sql = """CASE WHEN label = coalesce(previous.label, 0) THEN NULL
                        WHEN label = 1 THEN 'churned' ELSE 'won_back' END"""
        changed_rows = (
            with_previous_row(histories, [CUSTOMER_KEY], VERSION_ORDER, ["label"])
            .filter(
                f"update_id IS NOT NULL AND (is_new OR event IS DISTINCT FROM {event_sql})"
            )
            .withColumn("event", expr(event_sql))
        )
        self.versions.upsert(version, changed_rows.select(self.versions.columns))

    def result(self) -> DataFrame:
        events = self.versions.read().filter(col("event").isNotNull())
        return events.select(
            "update_id", CUSTOMER_KEY, "changed_at", "event", "contract"
        )


class SubscriberRescoring(StreamJob):
    """Maintains each customer's churn risk and lifetime value, scored from their latest complete update."""

    schema = UPDATE_STREAM_SCHEMA
    output_mode = "update"
    SCORES = """customer_id string, update_id bigint, monthly_charges double, churn_prob double, clv double,
        risk_tier string"""

    def __init__(
        self,
        subscribers: DataFrame,
        location: str | None = None,
        settings: ForestSettings = ForestSettings(),
    ):
        """Load the random forest saved at ``location``, first fitting it on ``subscribers`` if none exists."""
        super().__init__(subscribers.sparkSession, location)
        self.scores = KeyedTable(self.output, "scores", self.SCORES, CUSTOMER_KEY)
        model_output = Output(self.spark, f"{self.output.location}/model")
        if not model_output.versions():
            forest, _ = fit_churn_forest(subscribers, settings)
            with model_output.publish() as version:
                forest.save(self.spark, version.path("forest"))
        self.forest = Forest.load(self.spark, model_output.current().path("forest"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return latest_updates(stream.filter(is_complete()))

    def apply(self, batch: DataFrame, version: Version) -> None:
        scored = self.forest.score(clean_subscribers(batch))
        enriched = scored.withColumns(
            {"clv": lifetime_value("monthly_charges"), "risk_tier": risk_tier()}
        )
        self.scores.upsert(version, enriched.select(self.scores.columns))

    def result(self) -> DataFrame:
        return self.scores.read()


def stream_subscriber_churn_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all subscriber updates and return the churn and win-back events."""
    job = ChurnEvents(load_table(spark, data_dir, "subscribers"), output)
    return job.replay(load_table(spark, data_dir, "subscriber_updates"), "update_id")


def stream_subscriber_rescoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Stream all subscriber updates and return each updated customer's churn risk and lifetime value."""
    job = SubscriberRescoring(
        load_table(spark, data_dir, "subscribers"), output, settings
    )
    return job.replay(load_table(spark, data_dir, "subscriber_updates"), "update_id")
