"""Encode raw string columns as binary labels and flags."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when

from holdfast.functions.columns import ColumnOrName, as_column, count_true

# Unlike trim(), this also covers tabs and non-breaking spaces.
_PADDING = r"\p{IsWhite_Space}*+"


def binary_label(text: ColumnOrName, positive: str = "Yes") -> Column:
    """Return 1 if the text exactly matches ``positive``, otherwise 0 (including for null)."""
    return as_column(text).eqNullSafe(positive).cast("int")


def is_blank(value: ColumnOrName) -> Column:
    """Check whether the value is null, empty or whitespace-only."""
    text = as_column(value).cast("string")
    return text.isNull() | text.rlike(rf"\A{_PADDING}\z")


def normalize_label(value: ColumnOrName) -> Column:
    """Map yes/1 to 1 and no/0 to 0, ignoring case and surrounding whitespace. Other values become null."""
    text = as_column(value).cast("string")
    return when(_matches_label(text, "yes|1"), 1).when(_matches_label(text, "no|0"), 0)


def _matches_label(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?i)\A{_PADDING}(?:{pattern}){_PADDING}\z")


def count_flags(columns: Iterable[ColumnOrName], value: str = "Yes") -> Column:
    """Count the columns in each row that exactly match ``value``."""
    return count_true(as_column(column).eqNullSafe(value) for column in columns)


def treatment_flag(arm: ColumnOrName, control: str) -> Column:
    """Return 0 if the arm exactly matches ``control``, otherwise 1 (including for null)."""
    return 1 - binary_label(arm, control)
