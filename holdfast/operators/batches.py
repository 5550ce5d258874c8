"""Store numeric rows as serialized Arrow batches for iterative training over millions of rows.

Spark treats each batch as a single binary value, which avoids per-row conversion on every pass.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.runtime import materialize
from holdfast.shipping import distribute_library

# Above this many partitions, partial sums are merged on the executors before being collected to the driver.
MAX_COLLECTED_SUMS = 256

_SUMS_SCHEMA = "sums array<double>"


def materialize_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as one row per serialized Arrow batch, preserving partitioning and order."""
    distribute_library(df.sparkSession)
    return materialize(df.mapInArrow(_serialize_batches, "batch binary"))


def iter_matrices(partition: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize each batch in a partition to a float64 array of shape (n_columns, n_rows). Nulls become NaN."""
    for outer_batch in partition:
        for serialized in outer_batch["batch"]:
            batch = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
            yield np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                float,
            )


def sum_over(
    batches: DataFrame, figures: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``figures`` to each matrix from ``iter_matrices`` and return the flattened element-wise sum."""

    def sum_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_arrays(
            figures(matrix).ravel() for matrix in iter_matrices(partition)
        )

    sums, n_partitions = (
        batches.mapInArrow(sum_partition, _SUMS_SCHEMA),
        batches.rdd.getNumPartitions(),
    )
    if n_partitions > MAX_COLLECTED_SUMS:
        sums = sums.repartition(math.isqrt(n_partitions)).mapInArrow(
            _merge_partial_sums, _SUMS_SCHEMA
        )
    return np.sum([row.sums for row in sums.collect()], axis=0)


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _merge_partial_sums(sums: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_arrays(
        partial_sum.values.to_numpy() for batch in sums for partial_sum in batch["sums"]
    )


def _sum_arrays(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (first := next(arrays, None)) is not None:
        yield pa.record_batch({"sums": [sum(arrays, first)]})
