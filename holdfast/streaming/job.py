"""Base class for streaming jobs that publish one version per micro-batch with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.errors import InputError
from holdfast.runtime import SHUFFLE_PARTITIONS_KEY, get_shared_dir
from holdfast.sources.files import list_names, move
from holdfast.sources.outputs import Output, Version
from holdfast.sources.tables import split_table_by_hash


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in a single output location.

    Each micro-batch publishes all its tables atomically, labelled with its batch ID. Spark may rerun the last
    batch after a restart; the label shows whether that batch has already been applied.
    """

    schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str | None = None):
        # Micro-batches run in separate sessions, so resolve the shared directory from this session up front.
        get_shared_dir(spark)
        self.spark = spark
        self.output = Output(spark, location)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful aggregation."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: Version) -> None:
        """Write the changes from one micro-batch of the prepared stream to ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last published batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer for any stream matching ``schema``. The caller sets the trigger and starts the query."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.location}/checkpoint")
            .foreachBatch(self.apply_once)
        )

    def apply_once(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish a micro-batch, unless it was already published before a restart."""
        label = f"batch-{batch_id}"
        if self.output.has(label):
            # Force evaluation, because the state store only commits a batch that has been computed.
            batch.write.format("noop").mode("append").save()
            return
        with self.output.publish(label) as version:
            self.apply(batch, version)

    def catch_up(self, source_dir: str, state_partitions: int | None = None) -> None:
        """Process the Parquet files added under ``source_dir`` since the last run, then stop.

        The first run permanently sets the number of state partitions (default: the session's shuffle partitions).
        """
        session = (
            _clone_session_with_partitions(self.spark, state_partitions)
            if state_partitions
            else self.spark
        )
        stream = session.readStream.schema(self.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()

    def replay(
        self, df: DataFrame, hash_col: str, state_partitions: int | None = None
    ) -> DataFrame:
        """Replay a stored table through the stream in hash-partitioned deliveries and return the ``result``.

        The query stops after each delivery and restarts for the next, as a scheduled job would. A later replay
        at the same location ingests only rows not yet in the landing directory, whether the table has grown or
        the replay was interrupted. Raises ``InputError`` if previously ingested rows are missing from ``df``,
        because a stream cannot retract them.
        """
        landing_dir = f"{self.output.location}/landing"
        existing_deliveries = list_names(self.spark, landing_dir)
        if existing_deliveries:
            ingested = self.spark.read.schema(df.schema).parquet(
                landing_dir, recursiveFileLookup=True
            )
            if not ingested.exceptAll(df).isEmpty():
                raise InputError(
                    f"rows streamed into {self.output.location} have since changed; use a new output"
                )
            df = df.exceptAll(ingested)
            self.catch_up(landing_dir, state_partitions)
        staged_paths = split_table_by_hash(
            df, hash_col, f"{self.output.location}/_staging"
        )
        for delivery_no, path in enumerate(
            staged_paths.values(), len(existing_deliveries)
        ):
            move(self.spark, path, f"{landing_dir}/delivery-{delivery_no}")
            self.catch_up(landing_dir, state_partitions)
        return self.result()


def _clone_session_with_partitions(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Clone ``spark`` with the given shuffle partition count, leaving the caller's configuration unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, shuffle_partitions)
    return session
