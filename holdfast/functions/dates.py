"""Parsing and arithmetic for ``timestamp_ntz`` values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    extract,
    from_json,
    lit,
    make_date,
    make_dt_interval,
    month,
    nullif,
    regexp_replace,
    struct,
    to_date,
    to_json,
    trim,
    trunc,
    when,
    year,
)

from holdfast.functions.columns import ColumnOrName, as_column

_ISO = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?\z"
_MONTH_FIRST = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})((?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?)\z"
_FEED_ISO = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_FEED_MONTH_FIRST = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)


def days_interval(days: Column | int) -> Column:
    """Build an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, unlike ``datediff``, which counts date boundaries."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def period_start(unit: str, moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its ``"month"`` or ``"quarter"``."""
    return trunc(to_date(moment), unit)


def month_number(moment: ColumnOrName) -> Column:
    """Return a sequential month index for computing month differences and ranges."""
    return year(moment) * 12 + month(moment) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    month_index = as_column(month_index)
    return make_date((month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def parse_timestamp(text: ColumnOrName, fmt: str | None = None) -> Column:
    """Parse an ISO date or timestamp, falling back to a month-first format such as ``7/23/2025 9:08``.

    If given, ``fmt`` (a Spark datetime pattern such as ``dd/MM/yyyy HH:mm``) is tried first and disables the
    month-first fallback. Unrecognized formats, values with a time zone and invalid timestamps return null.
    """
    text = trim(text)
    iso = when(text.rlike(_ISO), text.try_cast("timestamp_ntz"))
    if fmt:
        # from_json is the only pattern-based parser that tolerates mismatches and ignores the session time zone.
        parsed = from_json(
            to_json(struct(text.alias("at"))),
            "at timestamp_ntz",
            {"timestampNTZFormat": fmt},
        )
        return coalesce(parsed["at"], iso)
    month_first = nullif(regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4"), text)
    return coalesce(iso, month_first.try_cast("timestamp_ntz"))


def parse_feed_timestamp(text: ColumnOrName) -> Column:
    """Parse only the two timestamp formats allowed in feeds: ``7/23/2025 9:08`` and ``2025-07-23 09:08:00``."""
    text = as_column(text)
    from_month_first = nullif(
        regexp_replace(text, _FEED_MONTH_FIRST, "$3-$1-$2 $4:00"), text
    )
    return (
        when(text.rlike(_FEED_ISO), text)
        .otherwise(from_month_first)
        .try_cast("timestamp_ntz")
    )
