"""Validate and profile incoming CSV files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    exists,
    inline_outer,
    struct,
    transform,
    when,
)

from holdfast.functions.columns import first_match, nested_literal
from holdfast.functions.csv_text import UTF_8, decode_text
from holdfast.functions.labels import normalize_label
from holdfast.functions.numbers import is_integer, is_number, parse_number
from holdfast.plans.media.customers import MEDIA, REQUIRED_COLUMNS
from holdfast.sources.deliveries import (
    MISSING_COLUMN,
    absent_headers,
    field_named,
    files_of,
    is_ragged,
    split_files,
)
from holdfast.sources.layouts import INVOICE_LINES, VIEWERS
from holdfast.sources.tables import load_table

# Ordered from narrowest to widest: each type can represent all values of the preceding types.
COLUMN_TYPES = ("empty", "integer", "double", "text")


def media_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded viewer file and list the optional features missing from accepted files."""
    files = files_of(load_table(spark, data_dir, "csv_drops"), VIEWERS)
    records = split_files(files, decode_text("body", VIEWERS.encoding), keep_empty=True)
    numeric_cols = array_intersect(
        nested_literal(MEDIA.features.numeric, "array<string>"), "header"
    )
    record_errors = {
        "ragged": is_ragged(),
        "bad_label": normalize_label(field_named("churned")).isNull(),
        "bad_number": exists(
            numeric_cols, lambda name: parse_number(field_named(name)).isNull()
        ),
    }
    file_stats = records.groupBy("file_id", "header").agg(
        count("record_no").alias("n_records"),
        *(
            bool_or(condition).alias(reason)
            for reason, condition in record_errors.items()
        ),
    )
    rejection_rules = {
        "empty": col("n_records") == 0,
        MISSING_COLUMN: array_size(absent_headers(REQUIRED_COLUMNS)) > 0,
        **{reason: col(reason) for reason in record_errors},
    }
    optional_features = sorted(set(MEDIA.features.columns) - set(REQUIRED_COLUMNS))
    missing_features = when(
        col("status") == "accepted", array_join(absent_headers(optional_features), ",")
    )
    file_statuses = file_stats.withColumn(
        "status", first_match(rejection_rules, otherwise="accepted")
    )
    return file_statuses.select(
        "file_id", "n_records", "status", missing_features.alias("absent_features")
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and count the files of each inferred type per feed and column."""
    is_retail = col("feed") == INVOICE_LINES.feed
    text = when(is_retail, decode_text("body", INVOICE_LINES.encoding)).otherwise(
        decode_text("body", UTF_8)
    )
    records = split_files(
        load_table(spark, data_dir, "csv_drops"), text, keep_empty=True
    )

    is_valid_record = col("record_no").isNotNull() & ~is_ragged()
    cells = transform(
        array_distinct("header"),
        lambda name: struct(
            name.alias("column_name"), field_named(name).alias("value")
        ),
    )
    value = when(col("counts"), col("value"))
    type_index = (
        when(value.isNull(), 0)
        .when(is_integer(value), 1)
        .when(is_number(value), 2)
        .otherwise(3)
    )
    column_stats = (
        records.select(
            "feed", "file_id", is_valid_record.alias("counts"), cells.alias("cells")
        )
        .select("feed", "file_id", "counts", inline_outer("cells"))
        .dropna(subset="column_name")
        .groupBy("feed", "file_id", "column_name")
        .agg(
            F.max(type_index).alias("type_no"),
            count_if("counts").alias("n_values"),
            count(value).alias("n_present"),
        )
    )
    return column_stats.groupBy("feed", "column_name").agg(
        count("*").alias("n_files"),
        *(
            count_if(col("type_no") == index).alias(f"n_files_{name}")
            for index, name in enumerate(COLUMN_TYPES)
        ),
        F.sum("n_values").alias("n_values"),
        F.sum(col("n_values") - col("n_present")).alias("n_missing"),
    )
