"""Parse numeric strings and handle null, NaN and infinite values."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    substring_index,
    try_divide,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column

RATE_PLACES = 4
AMOUNT_PLACES = 2

# A plain cast would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_MANTISSA = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *\z"
_PLAINLY_WHOLE = r"\A *+[+-]?[0-9]++(?:\.0*+)? *\z"
# Rescaling a decimal takes time proportional to its exponent, so long exponents are treated as overflow.
_DECIMAL = _MANTISSA + r"(?:[eE][+-]?0*[0-9]{1,4})? *\z"
# A value with 20 or more significant digits either overflows a bigint or has a fractional part.
_TOO_MANY_DIGITS = r"\A[^1-9eE]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false (never null) for null, NaN and infinity."""
    value = as_column(value)
    return value.isNotNull() & value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinity with null so that aggregates skip them."""
    value = as_column(value).cast("double")
    return when(F.abs(value) <= sys.float_info.max, value)


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return as_column(text).rlike(_NUMBER)


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the text is a number with no decimal point or exponent."""
    return as_column(text).rlike(_INTEGER)


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a double, returning null if it is not numeric."""
    return when(is_number(text), as_column(text).try_cast("double"))


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a decimal with half-up rounding. Return null if it is not numeric or overflows the type."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL), text.try_cast(data_type))


def parse_whole(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse text that represents an exact integer, such as ``17850.0`` or ``1.2e3``. Return null otherwise."""
    text = as_column(text)
    as_decimal = parse_decimal(text, "decimal(38,19)")
    as_integer = as_decimal.try_cast(data_type)
    is_integral = (
        (as_decimal == as_integer)
        & (text.try_cast("double") == as_integer)
        & ~text.rlike(_TOO_MANY_DIGITS)
    )
    # Fast path: nearly all values take the first branch, which avoids decimal arithmetic.
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(_PLAINLY_WHOLE), integer_part.try_cast(data_type)).when(
        is_integral, as_integer
    )


def coerce_numeric(value: ColumnOrName, fill: float | None = 0.0) -> Column:
    """Convert a string or number to a double, replacing null, invalid and non-finite values with ``fill``."""
    return coalesce(
        finite_or_null(parse_number(as_column(value).cast("string"))), lit(fill)
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: ColumnOrName) -> Column:
    """Return the aggregate sum as a double, or 0 for no values. Decimals are summed exactly before the cast."""
    return coalesce(F.sum(value).cast("double"), lit(0.0))


def round_rate(value: ColumnOrName) -> Column:
    """Round a rate, ROC AUC, feature importance or lift to reporting precision."""
    return bround(value, RATE_PLACES)


def round_amount(value: ColumnOrName) -> Column:
    """Round an average or monetary amount to reporting precision."""
    return bround(value, AMOUNT_PLACES)
