"""Schemas, I/O and parsing for JSON reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from holdfast.functions.columns import ColumnOrName, as_column

BUSINESSES = ("subscription", "media", "retail")
UPLIFT = "uplift"

# Segments are read as maps because each business reports a different set of averages.
CHURN_SUMMARY_SCHEMA = """
    domain string,
    n_customers bigint,
    churn_rate double,
    model_auc struct<logistic_regression double, random_forest double>,
    top_drivers array<struct<feature string, importance double>>,
    segments array<map<string, double>>,
    priority_matrix map<string, double>,
    clv_summary struct<mean double, median double, total double>,
    churn_by_plan map<string, double>,
    churn_definition string
"""
UPLIFT_SUMMARY_SCHEMA = """
    domain string,
    n_customers_scored bigint,
    overall_conversion_rate double,
    targeting_overlap struct<
        top_pct_compared double,
        n_customers_in_top_group bigint,
        overlap_count bigint,
        overlap_pct_of_top_group double,
        actual_uplift_top_decile double,
        actual_uplift_bottom_decile double
    >
"""
REPORT_SCHEMA = f"""
    generated_at string,
    domains struct<{", ".join(f"{business} struct<{CHURN_SUMMARY_SCHEMA}>" for business in BUSINESSES)}>,
    domain_errors struct<{", ".join(f"{business} string" for business in BUSINESSES)}>,
    uplift struct<{UPLIFT_SUMMARY_SCHEMA}>,
    uplift_error string,
    cross_domain_comparison struct<
        churn_rate_by_domain map<string, double>,
        auc_by_domain map<string, struct<logistic_regression double, random_forest double>>,
        top_driver_by_domain map<string, string>
    >
"""

# Matches from the end of the previous match through the next NaN outside a JSON string.
_UNQUOTED_NAN_PATTERN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def write_report(documents: DataFrame, path: str) -> None:
    """Write one JSON document per row to a new directory. Null fields are kept to mark unknown values."""
    documents.write.json(path, ignoreNullFields=False)


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str = REPORT_SCHEMA,
    multiline: bool = False,
) -> DataFrame:
    """Read ``write_report`` output or, with ``multiline``, pretty-printed files containing one document each."""
    return spark.read.json(path, schema, mode="FAILFAST", multiLine=multiline)


def parse_report(body: ColumnOrName) -> Column:
    """Parse ``body`` into a ``REPORT_SCHEMA`` struct, or null unless it is exactly one complete JSON object.

    Unquoted ``NaN`` values, missing fields and fields that do not match the schema are parsed as null. For
    duplicate keys, the last value wins.
    """
    body = as_column(body)
    cleaned = when(
        body.contains("NaN"), regexp_replace(body, _UNQUOTED_NAN_PATTERN, "$1null")
    ).otherwise(body)
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the text in an array
    # with its own checksum, which it cannot contain, as a sentinel that must be the second element.
    checksum = xxhash64(body)
    json_array = concat(lit("["), cleaned, lit(","), checksum.cast("string"), lit("]"))

    def extract_report(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "bigint") == checksum
        from_variant = when(
            is_single_value, try_variant_get(pair, "$[0]", f"struct<{REPORT_SCHEMA}>")
        )
        return from_variant.when(
            pair.isNull(), _parse_with_duplicate_keys(json_array, checksum)
        )

    return transform(array(try_parse_json(json_array)), extract_report)[0]


def _parse_with_duplicate_keys(json_array: Column, checksum: Column) -> Column:
    """Parse a wrapped report with duplicate keys, which VARIANT rejects. Return null if otherwise malformed."""

    def extract_report(pair: Column) -> Column:
        is_single_value = get(pair, 1) == checksum.cast("string")
        return when(
            is_single_value & json_array.rlike(r"\A\[\s*\{"),
            from_json(get(pair, 0), REPORT_SCHEMA),
        )

    pair = from_json(
        json_array,
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    parsed = transform(array(pair), extract_report)
    return transform(
        parsed,
        lambda report: _deduplicate_map_keys(report, StructType.fromDDL(REPORT_SCHEMA)),
    )[0]


def _deduplicate_map_keys(value: Column, data_type: DataType) -> Column:
    """Keep the last entry per key in each map within ``value``. ``from_json`` already does this for structs."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _deduplicate_map_keys(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        rev_keys = reverse(map_keys(value))
        entries = F.filter(
            map_entries(value),
            lambda e, i: array_position(rev_keys, e.key) + i == size(value),
        )
        return map_from_entries(entries)
    fields = (
        _deduplicate_map_keys(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(value.isNotNull(), struct(*fields))


def parse_valid_reports(raw_reports: DataFrame) -> DataFrame:
    """Replace ``body`` with a parsed ``report`` column, dropping rows that fail to parse."""
    # A filter on the parsed column would be pushed below the projection and parse every body twice.
    valid_reports = F.filter(
        array(parse_report("body")), lambda report: report.isNotNull()
    )
    return raw_reports.withColumn("report", explode(valid_reports)).drop("body")
