"""Reference CSV parser that reads feed files one at a time with the standard csv, decimal and datetime modules."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NULL_VALUES = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN"}


def read_feed_files(data_dir, feed=None):
    """Yield (file ID, feed, raw bytes, header, records) for each file, ordered by file ID."""
    for file in (
        pq.read_table(f"{data_dir}/csv_drops.parquet").sort_by("file_id").to_pylist()
    ):
        if feed in (None, file["feed"]):
            text = (file["body"] or b"").decode(
                "latin-1" if file["feed"] == "retail" else "utf-8-sig"
            )
            header, *records = [
                line for line in csv.reader(io.StringIO(text, newline="")) if line
            ] or [[]]
            yield file["file_id"], file["feed"], file["body"], header, records


def get_deduplicated_file_ids(data_dir, feed):
    """Return the lowest file ID for each distinct file body."""
    return set(
        {
            body: file_id
            for file_id, _, body, _, _ in reversed(
                list(read_feed_files(data_dir, feed))
            )
        }.values()
    )


def get_field(header, record, name):
    position = header.index(name) if name in header else len(record)
    return (
        record[position]
        if position < len(record) and record[position] not in NULL_VALUES
        else None
    )


def is_number(text):
    return bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII)
    )


def _parse_number(text, data_type):
    if not is_number(text):
        raise ValueError(text)
    value = Decimal(text)
    if data_type == "double":
        return float(value)
    if data_type == "decimal(18,3)" and abs(value) < Decimal("999999999999999.9995"):
        return value.quantize(Decimal("0.001"), ROUND_HALF_UP) + 0
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if value == value.to_integral_value() and -limit <= value < limit:
        return int(value)
    raise ValueError(text)


def _parse_timestamp(text):
    return datetime.strptime(
        text, "%m/%d/%Y %H:%M" if "/" in text else "%Y-%m-%d %H:%M:%S"
    )


def _parse_record(header, record, layout, required_columns):
    if not set(required_columns) <= set(header):
        return "missing_column", None
    if len(record) > len(header):
        return "ragged", None
    values = {
        column: get_field(header, record, column.header) for column in layout.fields
    }
    try:
        values |= {
            c: _parse_number(text, c.data_type)
            for c, text in values.items()
            if c.is_numeric and text
        }
    except ValueError:
        return "bad_number", None
    try:
        values |= {
            c: _parse_timestamp(text or "")
            for c, text in values.items()
            if c.data_type == "timestamp_ntz"
        }
    except ValueError:
        return "bad_date", None
    return "ok", list(values.values())


def read_typed_records(data_dir, layout, required_columns=()):
    """Yield the file ID, record number, parse status and typed values of each record."""
    for file_id, _, _, header, records in read_feed_files(data_dir, layout.feed):
        for record_number, record in enumerate(records, start=1):
            status, values = _parse_record(header, record, layout, required_columns)
            yield file_id, record_number, status, *(
                values or [None] * len(layout.fields)
            )
