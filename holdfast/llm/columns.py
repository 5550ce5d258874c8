"""Column expressions and DataFrame helpers shared by the text operators. None of them runs Python on executors."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
)

from holdfast.functions.columns import quoted

SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_column(name).cast("string"), lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in log n doubling steps. ``combine`` must be associative.

    A single pass that appends to an array would copy it for every element, taking quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        last_step = ceil(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return bind(values, scan)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
