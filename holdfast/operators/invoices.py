"""Validate retail invoice lines and separate valid purchases from rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan

from holdfast.functions.columns import all_of, first_match

CANCELLATION_PREFIX = "C"


def is_cancellation() -> Column:
    """Return whether the invoice number starts with an uppercase C. The result is never null."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith(
        CANCELLATION_PREFIX
    )


def _is_positive(column: str) -> Column:
    """Check for a non-null, positive value. NaN is excluded explicitly because Spark orders it above every number."""
    return col(column).isNotNull() & (col(column) > 0) & ~isnan(column)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid purchase must meet, keyed by rejection reason, in evaluation order."""
    return {
        "no_customer": col("customer_id").isNotNull(),
        "cancellation": ~is_cancellation(),
        "bad_quantity": _is_positive("quantity"),
        "bad_price": _is_positive("unit_price"),
        "bad_date": col("invoice_date").isNotNull(),
    }


def rejection_reason() -> Column:
    """Return the reason for the first failed validation rule, or null if the line is valid."""
    return first_match(
        {reason: ~is_valid for reason, is_valid in _validation_rules().items()}
    )


def line_total() -> Column:
    """Return quantity times unit price, without rounding."""
    return col("quantity") * col("unit_price")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid purchases by known customers and add ``total_price``.

    Lines are not deduplicated, and a cancellation does not remove the original purchase. The filter is
    a simple conjunction, so it can be pushed down to the Parquet scan.
    """
    return lines.filter(all_of(_validation_rules().values())).withColumn(
        "total_price", line_total()
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``clean_lines`` drops, each with its rejection ``reason``."""
    return lines.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
