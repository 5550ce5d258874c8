"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import json
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import new_scratch_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, for tools that treat unqualified paths as local."""
    fs, hadoop_path = _resolve(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rsplit("/", 1)[-1] for path in listing.splitlines())


def peek(spark: SparkSession, uri: str) -> tuple[str, int, bytes | None]:
    """Return the ``_metadata.file_path``, size and first non-blank line of a file from ``inputFiles()``.

    Handles compression, line endings and a byte-order mark like Spark's text reader, which cannot stop after one line.
    """
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _get_jvm_class(spark, "java.net.URI")(uri)
    ).toString()
    fs, hadoop_path = _resolve(spark, path)
    file_path = hadoop_path.toUri().toString()
    size = fs.getFileStatus(hadoop_path).getLen()
    codec_streams = _get_jvm_class(
        spark, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as stream:
        reader = _get_jvm_class(spark, "org.apache.hadoop.util.LineReader")(stream)
        text, bom = _get_jvm_class(spark, "org.apache.hadoop.io.Text")(), BOM_UTF8
        while reader.readLine(text):
            line, bom = bytes(text.copyBytes()).removeprefix(bom), b""
            if line.strip(b" "):
                return file_path, size, line
    return file_path, size, None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directory if needed."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a unique scratch directory on shared storage and delete it when the context exits."""
    scratch_dir = new_scratch_path(spark)
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content, 0, len(content))
    finally:
        stream.close()


def store_compactly(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch directory that is deleted on application exit.

    Wide rows use far less disk than a ``materialize`` checkpoint, and downstream reads benefit from column pruning.
    Partitioning is not preserved.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark)
    df.write.parquet(scratch_dir)
    fs, hadoop_path = _resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def save_parameters(spark: SparkSession, path: str, parameters: dict[str, Any]) -> None:
    """Write the parameters of a fitted model as a JSON file."""
    create_file(spark, path, json.dumps(parameters, indent=2).encode())


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read model parameters written by ``save_parameters``."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
