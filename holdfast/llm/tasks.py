"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.llm.columns import with_struct_fields
from holdfast.llm.texts import lengths_to_offsets, key_change_mask
from holdfast.shipping import distribute_library

CHUNK_BYTES = 4 * 2**20


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split texts or id lists into consecutive slices, each exceeding ``chunk_bytes`` by at most one value."""
    sizes = (
        pc.multiply(values.value_lengths(), 4)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = np.flatnonzero(
        key_change_mask(
            lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // chunk_bytes
        )
    )
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(values)]))


def with_arrow_columns(
    df: DataFrame, inputs: Sequence[Column], schema: str, func: Callable[..., Sequence]
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing input columns with the same names.

    ``func`` takes one Arrow array per input and returns one array per new column. It is called on chunks sized by
    the first input (see ``iter_chunk_slices``), so its memory use scales with the longest text rather than the
    partition or Arrow batch size. Other columns stay in the JVM.
    """
    distribute_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(arrays[0]):
                outputs = func(*(array[chunk] for array in arrays))
                columns = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(outputs, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from duplicating it in a downstream filter.
    return with_struct_fields(
        df, arrow_udf(process_batches, return_type).asNondeterministic()(*inputs)
    )


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
