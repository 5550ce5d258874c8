"""Tests for loading invoice exports with source-specific date formats. All file contents are synthetic."""

import gzip
from datetime import datetime
from unittest import mock

import pytest

from holdfast.errors import InputError
from holdfast.plans.ingest.exports import load_invoice_exports
from holdfast.sources.inputs import ReadOptions, read_input
from holdfast.sources.layouts import INVOICE_LINES
from holdfast.sources.outputs import Output
from tests.support import assert_same_rows


def test_downstream_plan_scans_export_once_without_reparsing_dates(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text("InvoiceDate,Quantity\n7/3/2025 9:08,1\n")
    load_invoice_exports(spark, {0: (str(tmp_path), ReadOptions())}).explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan ") == 1 and "RLIKE" not in plan


def test_header_detection_does_not_collect_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CustomerID\n1\n2\n")
    with mock.patch.object(type(spark.range(0)), "collect", side_effect=AssertionError):
        result = read_input(spark, str(tmp_path), INVOICE_LINES)
    assert sorted(result.rows.collect()) == [(1,), (2,)]


def test_header_detection_handles_compression_padding_and_special_filenames(
    spark, tmp_path
):
    files = {
        "a.csv.gz": gzip.compress(b"Quantity,CustomerID\n10,1\n"),
        "b 100%25+#.csv": b"\r\n\r\nCustomerID,Quantity\r\n2,20\r\n",
        "marked.csv": b"\xef\xbb\xbfCustomerID,Quantity\n3,30",
        "blank.csv": b"  \n\n",
        "bare.csv": b"CustomerID",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert sorted(read_input(spark, str(tmp_path), INVOICE_LINES).rows.collect()) == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]
    with pytest.raises(InputError, match="no header"):
        read_input(spark, f"{tmp_path}/blank.csv", INVOICE_LINES)
    with pytest.raises(InputError, match="source 4 .* invoice_date"):
        load_invoice_exports(spark, {4: (f"{tmp_path}/bare.csv", ReadOptions())})


def test_keeps_duplicates_and_quarantines_undated_and_malformed_records(
    spark, tmp_path
):
    date_text = "03/07/2025 09:08"
    timestamp = datetime(2025, 7, 3, 9, 8)
    path = tmp_path / "a.csv"
    records = [
        f"{date_text},1",
        f"{date_text},1",
        f"{date_text},NA",
        "NA,2",
        "2025-02-30,3",
        f"{date_text},many",
        f"{date_text},4,5",
    ]
    path.write_text("\n".join(["InvoiceDate,Quantity", *records]))
    exports = {6: (str(path), ReadOptions(date_format="dd/MM/yyyy HH:mm"))}
    assert_same_rows(
        load_invoice_exports(spark, exports, f"{tmp_path}/out").collect(),
        [
            (6, date_text, "ok", timestamp, 3),
            (6, None, "bad_date", None, 1),
            (6, "2025-02-30", "bad_date", None, 1),
            (6, None, "bad_number", None, 1),
            (6, None, "ragged", None, 1),
        ],
    )
    version = Output(spark, tmp_path / "out").current()
    lines_df, quarantine_df = (
        spark.read.parquet(version.path(name)) for name in ("lines", "quarantine")
    )
    assert lines_df.columns == ["invoice_date", "quantity", "source"]
    assert_same_rows(
        lines_df.collect(), [(timestamp, 1, 6), (timestamp, 1, 6), (timestamp, None, 6)]
    )
    assert quarantine_df.columns == [
        "invoice_date",
        "quantity",
        "date_text",
        "reason",
        "file",
        "record",
        "source",
    ]
    assert_same_rows(
        quarantine_df.collect(),
        [
            (None, 2, None, "bad_date", None, None, 6),
            (None, 3, "2025-02-30", "bad_date", None, None, 6),
            (None, None, None, "bad_number", f"file:{path}", f"{date_text},many", 6),
            (None, None, None, "ragged", f"file:{path}", f"{date_text},4,5", 6),
        ],
    )
