"""Read job input from Parquet, CSV or a DataFrame, resolving columns by name and separating malformed records."""

import csv
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    lit,
    struct,
    to_csv,
    to_json,
    when,
)

from holdfast.errors import InputError
from holdfast.functions.columns import all_of, first_match, quoted
from holdfast.functions.csv_text import UTF_8, null_if_missing, split_fields
from holdfast.functions.dates import parse_timestamp
from holdfast.functions.numbers import is_integer, is_number
from holdfast.operators.groups import union_all
from holdfast.runtime import run_in_parallel, materialize
from holdfast.sources.files import glob_exists, peek
from holdfast.sources.layouts import Field, Layout
from holdfast.sources.tables import CSV_DIALECT

CSV_BYTES_PER_TASK = 64 * 2**20

# Source metadata for each row: its ``file``, raw ``record`` text and ``is_ragged`` flag.
_ORIGIN_COL = "_origin"
_ERROR_COL = "_fault"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a source that differs from its layout.

    ``columns`` maps source column names to layout names, and ``date_format`` is the source's Spark datetime pattern.
    Spark cannot split multiline CSV files, so disable ``multiline`` for very large files without quoted line breaks.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    date_format: str | None = None
    multiline: bool = True


@dataclass(frozen=True)
class ParsedInput:
    """The valid typed ``rows``, plus the ``file``, ``reason`` and raw ``record`` of each ``unreadable`` row.

    The reason is ``ragged`` if a record has more fields than the header, otherwise ``bad_number`` or ``bad_date``.
    Missing values are not errors, and a short record's absent trailing fields are treated as missing.
    """

    rows: DataFrame
    unreadable: DataFrame
    _checked: DataFrame

    def records(self) -> DataFrame:
        """Return the union of ``rows`` and ``unreadable`` in a single scan."""
        error = col(_ERROR_COL)
        values = (
            when(error["reason"].isNull(), col(quoted(name))).alias(name)
            for name in self.rows.columns
        )
        return self._checked.select(
            *values, *(error[name].alias(name) for name in ("reason", "file", "record"))
        )


def read_input(
    spark: SparkSession,
    source: DataFrame | str,
    layout: Layout | None = None,
    options: ReadOptions = ReadOptions(),
    only: Sequence[str] | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> ParsedInput:
    """Read a DataFrame, a Parquet table, a CSV file or a directory of CSV files whose column order may vary.

    Declared columns are renamed and cast to the table schema. Others pass through unless ``only`` lists the columns
    to keep. Missing columns are left for the job to validate. Without a layout, the CSV schema is inferred.
    ``derive`` adds or replaces columns before CSV records are materialized, so expensive ones are computed only once.
    """
    if isinstance(source, str) and not glob_exists(spark, source):
        raise InputError(f"there is no input at {source}")
    is_csv = isinstance(source, str) and _is_csv_source(spark, source)
    if is_csv:
        csv_dfs = _read_csv(
            spark, source, layout.encoding if layout else UTF_8, options.multiline
        )
        raw = union_all(_rename_columns(df, layout, options.columns) for df in csv_dfs)
        layout = layout or infer_layout(raw.drop(_ORIGIN_COL))
    else:
        source_df = spark.read.parquet(source) if isinstance(source, str) else source
        origin = _origin_struct(lit(None), to_json(struct("*")), lit(False))
        raw = _rename_columns(
            source_df.withColumn(_ORIGIN_COL, origin), layout, options.columns
        )
    parsed = _cast_columns(raw, layout.fields if layout else (), options.date_format)
    if only is not None:
        parsed = parsed.select(
            *(quoted(name) for name in parsed.columns if name in (*only, _ERROR_COL))
        )
    if derive:
        parsed = derive(parsed)
    if is_csv:
        # Materialize to avoid reparsing the CSV for every pass and filter in the job.
        parsed = materialize(parsed)
    has_error = col(_ERROR_COL)["reason"].isNotNull()
    return ParsedInput(
        parsed.filter(~has_error).drop(_ERROR_COL),
        parsed.filter(has_error).select(f"{_ERROR_COL}.*"),
        parsed,
    )


def infer_layout(raw: DataFrame) -> Layout:
    """Infer the narrowest type (bigint, double or string) that fits every value of each string column."""
    types = ("bigint", "double", "string")

    def widest_type_index(value: Column) -> Column:
        fits_bigint = value.isNull() | (
            is_integer(value) & value.try_cast("bigint").isNotNull()
        )
        return F.max(when(fits_bigint, 0).when(is_number(value), 1).otherwise(2))

    type_indices = raw.agg(
        *(widest_type_index(col(quoted(name))) for name in raw.columns)
    ).first()
    return Layout(
        "inferred",
        tuple(Field(name, types[i or 0]) for name, i in zip(raw.columns, type_indices)),
    )


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    return path.lower().endswith((".csv", ".csv.gz")) or glob_exists(
        spark, f"{path}/*.{{csv,CSV,csv.gz}}"
    )


def _origin_struct(file: Column, record: Column, is_ragged: Column) -> Column:
    return struct(
        file.cast("string").alias("file"),
        record.alias("record"),
        is_ragged.alias("is_ragged"),
    )


def _group_files_by_header(
    spark: SparkSession, path: str, encoding: str
) -> list[tuple[list[str], list[str], int]]:
    """Return the column names, file paths and total file size for each distinct header."""

    def parse_header(header: bytes) -> list[str]:
        return next(
            csv.reader([header.decode(encoding, "replace").removeprefix("\ufeff")])
        )

    peek_actions = (
        partial(peek, spark, uri) for uri in spark.read.text(path).inputFiles()
    )
    file_groups = defaultdict(dict)
    for file, size, header in run_in_parallel(spark, peek_actions):
        if header:
            file_groups[header][file] = size
    return [
        (parse_header(header), list(sizes), sum(sizes.values()))
        for header, sizes in sorted(file_groups.items())
    ]


def _read_csv(
    spark: SparkSession, path: str, encoding: str, multiline: bool
) -> list[DataFrame]:
    """Read one DataFrame of string fields per distinct header, with missing values as null."""

    def read_file_group(names: list[str], files: list[str], size: int) -> DataFrame:
        positional_cols = [f"field_{i}" for i in range(len(names))]
        schema = ", ".join(f"{name} string" for name in (*positional_cols, "misfit"))
        reader = spark.read.options(
            **CSV_DIALECT, encoding=encoding, multiLine=multiline
        )
        raw = reader.csv(path, schema, columnNameOfCorruptRecord="misfit").select(
            "*", "_metadata.file_path"
        )
        raw = raw.filter(col("file_path").isin(files))
        if multiline and len(files) < spark.sparkContext.defaultParallelism:
            # Each multiline file is read by a single task; repartition to parallelize the far more expensive casting.
            raw = raw.repartition(
                max(
                    spark.sparkContext.defaultParallelism,
                    math.ceil(size / CSV_BYTES_PER_TASK),
                )
            )
        corrupt_record = btrim("misfit", lit("\r\n"))
        whitespace_options = {
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        record = coalesce(
            corrupt_record,
            to_csv(struct(*positional_cols), {"escape": '"', **whitespace_options}),
        )
        origin = _origin_struct(
            col("file_path"),
            record,
            array_size(split_fields(corrupt_record)) > len(names),
        )
        # For duplicate header names, keep the first column.
        values = (
            null_if_missing(positional_cols[names.index(name)]).alias(name)
            for name in dict.fromkeys(names)
            if name
        )
        return raw.select(*values, origin.alias(_ORIGIN_COL))

    dfs = [
        read_file_group(*group)
        for group in _group_files_by_header(spark, path, encoding)
    ]
    if not dfs:
        raise InputError(f"the input at {path} is empty: it has no header")
    return dfs


def _rename_columns(
    raw: DataFrame, layout: Layout | None, mapping: Mapping[str, str]
) -> DataFrame:
    """Apply ``mapping``, then rename the layout's CSV headers to their table column names."""
    names = [mapping.get(name, name) for name in raw.columns]
    if len(set(names)) < len(names):
        raise InputError(
            f"two columns have the same name among {', '.join(names[:-1])}"
        )
    header_to_column = {
        f.header: f.name
        for f in (layout.fields if layout else ())
        if f.name not in names
    }
    return raw.toDF(*(header_to_column.get(name, name) for name in names))


def _cast_columns(
    raw: DataFrame, fields: Sequence[Field], date_format: str | None
) -> DataFrame:
    """Cast columns to their declared types and replace the origin struct with a parse error struct."""
    fields_by_name = {f.name: f for f in fields}
    parse_date = partial(parse_timestamp, fmt=date_format)
    columns = []
    cast_checks = {"bad_number": [], "bad_date": []}
    for name, data_type in raw.drop(_ORIGIN_COL).dtypes:
        typed = value = col(quoted(name))
        target = fields_by_name.get(name, Field(name, data_type))
        if data_type != target.data_type:
            typed = (
                target.parse(value, parse_date)
                if data_type == "string"
                else value.try_cast(target.data_type)
            )
            cast_checks["bad_number" if target.is_numeric else "bad_date"].append(
                value.isNull() | typed.isNotNull()
            )
        columns.append(typed.alias(target.name))
    origin = col(_ORIGIN_COL)
    reason = first_match(
        {"ragged": origin["is_ragged"]}
        | {error: ~all_of(checks) for error, checks in cast_checks.items()}
    )
    details = {
        name: when(col(_ERROR_COL).isNotNull(), origin[name]).alias(name)
        for name in ("file", "record")
    }
    error = struct(details["file"], col(_ERROR_COL).alias("reason"), details["record"])
    return (
        raw.select(*columns, _ORIGIN_COL, reason.alias(_ERROR_COL))
        .withColumn(_ERROR_COL, error)
        .drop(_ORIGIN_COL)
    )
