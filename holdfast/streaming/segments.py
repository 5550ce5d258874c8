"""Adaptive viewer segmentation using mini-batch k-means with exponential decay."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit

from holdfast.operators.scaling import Scaling, fit_scaling
from holdfast.operators.segmentation import N_SEGMENTS, Segmentation
from holdfast.plans.media.customers import MEDIA, complete_viewers
from holdfast.sources.files import load_parameters, save_parameters
from holdfast.sources.incremental import AppendOnlyTable
from holdfast.sources.layouts import VIEWERS
from holdfast.sources.outputs import Version
from holdfast.sources.tables import load_table
from holdfast.streaming.job import StreamJob

# Fraction of a segment's accumulated weight that is retained at each batch.
DECAY_FACTOR = 0.9


@dataclass(frozen=True)
class MovingCentres:
    """Streaming k-means state: centroids in original feature units, their weights and running scaling statistics."""

    scaling: Scaling
    centres: list[list[float]]
    weights: list[float]

    @classmethod
    def start(cls, viewers: DataFrame) -> "MovingCentres":
        """Initialize the centroids with a full clustering fit on the initial viewers."""
        model = MEDIA.fit_segments(viewers)
        centres = [
            model.scaling.to_units(np.array(mean)).tolist() for mean in model.means
        ]
        return cls(model.scaling, centres, [0.0] * len(centres))._pulled_towards(
            viewers, memory=0
        )

    def after(self, viewers: DataFrame, memory: float) -> "MovingCentres":
        """Return the state updated with a batch of viewers, using ``memory`` as the decay factor."""
        batch_scaling = fit_scaling(viewers, self.scaling.features)
        if not batch_scaling.n_rows:
            return self
        rescaled = MovingCentres(
            self.scaling.pooled_with(batch_scaling), self.centres, self.weights
        )
        return rescaled._pulled_towards(viewers, memory)

    def segmentation(self) -> Segmentation:
        """Return the current segmentation. Segment IDs are stable so they can be tracked across batches."""
        scaled_centres = [
            self.scaling.to_scores(np.array(centre)).tolist() for centre in self.centres
        ]
        return Segmentation(self.scaling, scaled_centres, scaled_centres)

    def _pulled_towards(self, viewers: DataFrame, memory: float) -> "MovingCentres":
        grouped = self.segmentation().assign(viewers).groupBy("segment")
        centres = np.array(self.centres)
        weights = np.array(self.weights) * memory
        for segment, count, mean in grouped.agg(
            F.count("*"), array(*map(avg, self.scaling.features))
        ).collect():
            weights[segment] += count
            centres[segment] += (mean - centres[segment]) * count / weights[segment]
        return MovingCentres(self.scaling, centres.tolist(), weights.tolist())


class StreamingSegmentation(StreamJob):
    """Maintains four viewer segments, updating their centroids from each batch without rereading earlier batches."""

    schema = VIEWERS.schema
    ARRIVALS = "customer_id string, last_login_days int, watch_hours double, monthly_fee double, batch_no int"

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        memory: float = DECAY_FACTOR,
    ):
        super().__init__(spark, location)
        self.memory = memory
        self.viewers = AppendOnlyTable(self.output, "viewers", self.ARRIVALS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return complete_viewers(stream).select("customer_id", *MEDIA.segment_features)

    def apply(self, batch: DataFrame, version: Version) -> None:
        state = self.centres()
        new_viewers = self.viewers.append(
            version, batch.withColumn("batch_no", lit(version.number))
        )
        if len(state.centres) < N_SEGMENTS:
            state = MovingCentres.start(self.viewers.read().unionByName(new_viewers))
        else:
            state = state.after(new_viewers, self.memory)
        save_parameters(self.spark, version.path("centres.json"), asdict(state))

    def centres(self) -> MovingCentres:
        """Load the k-means state of the last published batch, or return an empty state if there is none."""
        if not self.output.versions():
            zeros = [0.0] * len(MEDIA.segment_features)
            return MovingCentres(
                Scaling(MEDIA.segment_features, 0, zeros, zeros), [], []
            )
        params = load_parameters(self.spark, self.output.current().path("centres.json"))
        return MovingCentres(
            Scaling(**params["scaling"]), params["centres"], params["weights"]
        )

    def result(self) -> DataFrame:
        return self.centres().segmentation().assign(self.viewers.read())


def stream_media_adaptive_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all viewers and return each complete record with its batch number, final segment and centroid distance."""
    return StreamingSegmentation(spark, output).replay(
        load_table(spark, data_dir, "viewers"), "customer_id"
    )
