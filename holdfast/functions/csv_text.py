"""Parse CSV text stored in a column.

Spark's CSV reader requires files with a common header. Feed files each have their own header and arrive as
column values, so they are parsed with regular expressions instead. All quantifiers are possessive, so matching
runs in linear time and cannot overflow the stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    decode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column, nested_literal

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Null markers used in source exports.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def decode_text(content: ColumnOrName, encoding: str) -> Column:
    """Decode bytes to a string. For UTF-8, strip the byte-order mark and replace invalid bytes with U+FFFD."""
    if encoding != UTF_8:
        return decode(content, encoding)
    text = make_valid_utf8(as_column(content).cast("string"))
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, header first, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: ColumnOrName) -> Column:
    """Return the header record, or null if the file has no records."""
    return regexp_substr(text, lit(_RECORD))


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    record = as_column(record)
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_CONTENT})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def null_if_missing(field: ColumnOrName) -> Column:
    """Replace any of the ``MISSING_VALUES`` markers with null."""
    field = as_column(field)
    return when(
        ~array_contains(nested_literal(MISSING_VALUES, "array<string>"), field), field
    )
