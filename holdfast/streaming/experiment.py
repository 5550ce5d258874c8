"""Streaming conversion and lift metrics for a mail experiment."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.groups import fill_missing_level
from holdfast.operators.lift import conversion_counts, lift_from_counts
from holdfast.operators.uplift import UNIT_ID_COL
from holdfast.plans.experiment.recipients import has_outcome, with_treatment
from holdfast.sources.incremental import KeyedTable
from holdfast.sources.layouts import RECIPIENTS
from holdfast.sources.outputs import Version
from holdfast.sources.tables import load_table
from holdfast.streaming.job import StreamJob


class ChannelLift(StreamJob):
    """Maintains conversion counts and observed lift per sales channel."""

    schema = RECIPIENTS.schema
    output_mode = "update"
    CHANNELS = """channel string, n_treated bigint, n_control bigint, treated_conversions bigint,
        control_conversions bigint, lift double"""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.channels = KeyedTable(self.output, "channels", self.CHANNELS, "channel")

    def prepare(self, stream: DataFrame) -> DataFrame:
        outcomes = with_treatment(stream).filter(has_outcome())
        counts = outcomes.groupBy(fill_missing_level("channel")).agg(
            *conversion_counts()
        )
        return counts.withColumn("lift", lift_from_counts())

    def apply(self, batch: DataFrame, version: Version) -> None:
        self.channels.upsert(version, batch)

    def result(self) -> DataFrame:
        return self.channels.read()


def stream_experiment_lift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all campaign recipients and return conversions and lift per channel."""
    return ChannelLift(spark, output).replay(
        load_table(spark, data_dir, "campaign_recipients"), UNIT_ID_COL
    )
