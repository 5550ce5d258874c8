"""Parquet table utilities and CSV exports for downstream teams."""

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from holdfast.errors import InputError
from holdfast.runtime import run_in_parallel
from holdfast.sources.files import list_names
from holdfast.sources.outputs import Output

CSV_DIALECT = {"header": True, "escape": '"'}
_CSV_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path that ``load_table`` reads a table from."""
    return f"{data_dir}/{name}.parquet"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], input_name: str
) -> None:
    """Raise an ``InputError`` listing any required columns missing from ``df``."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise InputError(
            f"the {input_name} input is missing required column(s): {', '.join(missing_cols)}"
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_table(
    df: DataFrame, partition_expr: Column, staging_dir: str
) -> dict[str, str]:
    """Write ``df`` partitioned by ``partition_expr`` to a new directory under ``staging_dir``.

    Returns the partition paths, keyed and sorted by partition name. This feeds a stored table to an incremental
    job with a single scan instead of one scan per partition.
    """
    base_dir = f"{staging_dir}/{uuid.uuid4().hex}"
    df.withColumn("part", partition_expr).write.partitionBy("part").parquet(base_dir)
    partition_dirs = [
        name
        for name in list_names(df.sparkSession, base_dir)
        if name.startswith("part=")
    ]
    return {name.removeprefix("part="): f"{base_dir}/{name}" for name in partition_dirs}


def split_table_by_hash(
    df: DataFrame, hash_col: str, staging_dir: str, n_buckets: int = 3
) -> dict[str, str]:
    """Like ``split_table``, but partition by a hash of ``hash_col`` so that rows arrive in arbitrary order.

    There are few buckets, so each is written with its own scan of the stored table. A single partitioned write
    would make every task buffer and sort all its rows.
    """
    bucket_id = pmod(xxhash64(hash_col), lit(n_buckets))
    base_dir = f"{staging_dir}/{uuid.uuid4().hex}"
    buckets = {
        f"delivery-{n}": df.filter(bucket_id == n)
        for (n,) in df.select(bucket_id).distinct().collect()
    }
    paths = {name: f"{base_dir}/part={name}" for name in sorted(buckets)}
    run_in_parallel(
        df.sparkSession,
        (partial(write_table, buckets[name], path) for name, path in paths.items()),
    )
    return paths


def content_checksum(df: DataFrame) -> str:
    """Compute a checksum of the rows that is independent of row order and file layout."""
    hashes = xxhash64(
        to_json(
            struct("*"),
            {"timestampNTZFormat": _CSV_EXPORT_OPTIONS["timestampNTZFormat"]},
        )
    )
    hash_sum = df.agg(F.sum(hashes.cast("decimal(38,0)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def write_scored(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory, preserving whitespace and full precision."""
    df.write.options(**_CSV_EXPORT_OPTIONS).csv(path)


def export_csv(df: DataFrame, location: str | None, name: str) -> str:
    """Export ``df`` as CSV to ``name`` under ``location``, replacing any previous export, and return its path."""
    output = Output(df.sparkSession, location)
    staged_path = f"{output.location}/_staging/{uuid.uuid4().hex}"
    write_scored(df, staged_path)
    return output.hand_over(staged_path, name)


def read_scored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_scored`` output. The round trip is lossless except that empty strings become null."""
    reader = spark.read.options(
        **_CSV_EXPORT_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
