"""Test file ingestion against a plain Python reference that reads one file at a time."""

from collections import Counter, defaultdict

import pytest

from holdfast.plans.ingest.checking import csv_type_inference, media_upload_validation
from holdfast.sources.layouts import INVOICE_LINES
from holdfast.sources.outputs import Output
from holdfast.streaming.retail import InvoiceFileArrivals, stream_invoice_file_arrivals
from tests import plain_csv
from tests.support import assert_same_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_output_table(spark, location, name):
    return spark.read.parquet(Output(spark, location).current().path(name))


def test_upload_validation_reports_first_failed_check(spark, data_dir):
    required = {
        "customer_id",
        "churned",
        "last_login_days",
        "watch_hours",
        "monthly_fee",
    }
    numeric = {
        "age",
        "last_login_days",
        "watch_hours",
        "monthly_fee",
        "number_of_profiles",
    }
    optional = "age device favorite_genre gender number_of_profiles payment_method region subscription_type"
    expected = []
    for file_id, _, _, header, records in plain_csv.read_feed_files(data_dir, "media"):
        labels = {
            (plain_csv.get_field(header, record, "churned") or "").strip().lower()
            for record in records
        }
        numbers = [
            plain_csv.get_field(header, record, name)
            for record in records
            for name in numeric & set(header)
        ]
        violations = {
            "empty": not records,
            "missing_column": not required <= set(header),
            "ragged": any(len(record) > len(header) for record in records),
            "bad_label": not labels <= {"yes", "no", "1", "0"},
            "bad_number": not all(map(plain_csv.is_number, numbers)),
        }
        status = next(
            (reason for reason, failed in violations.items() if failed), "accepted"
        )
        missing_columns = ",".join(
            name for name in optional.split() if name not in header
        )
        expected.append(
            (
                file_id,
                len(records),
                status,
                missing_columns if status == "accepted" else None,
            )
        )
    assert_same_rows(media_upload_validation(spark, data_dir).collect(), expected)


def test_column_types_are_inferred_per_file(spark, data_dir):
    counts = defaultdict(Counter)
    for _, feed, _, header, records in plain_csv.read_feed_files(data_dir):
        for name in set(header):
            values = [
                plain_csv.get_field(header, record, name)
                for record in records
                if len(record) <= len(header)
            ]
            non_null = [value for value in values if value is not None]
            if not all(map(plain_csv.is_number, non_null)):
                dtype = "text"
            elif set("".join(non_null)) & set(".eE"):
                dtype = "double"
            else:
                dtype = "integer" if non_null else "empty"
            counts[feed, name].update(
                {
                    "files": 1,
                    dtype: 1,
                    "values": len(values),
                    "missing": values.count(None),
                }
            )
    metrics = ("files", "empty", "integer", "double", "text", "values", "missing")
    expected = [
        (*column, *(count[metric] for metric in metrics))
        for column, count in counts.items()
    ]
    assert_same_rows(csv_type_inference(spark, data_dir).collect(), expected)


def test_invoice_stream_deduplicates_files(spark, data_dir, tmp_path):
    unique_file_ids = plain_csv.get_deduplicated_file_ids(data_dir, "retail")
    records = [
        row
        for row in plain_csv.read_typed_records(data_dir, INVOICE_LINES)
        if row[0] in unique_file_ids
    ]
    purchases_by_customer = defaultdict(list)
    for (
        file_id,
        _,
        _,
        invoice,
        _,
        _,
        quantity,
        invoice_date,
        price,
        customer,
        _,
    ) in records:
        if (
            customer is not None
            and (quantity or 0) > 0
            and (price or 0) > 0
            and (invoice or "")[:1] != "C"
        ):
            purchases_by_customer[customer].append(
                (file_id, quantity * price, invoice_date)
            )
    expected = []
    for customer, purchases in purchases_by_customer.items():
        file_ids, totals, timestamps = zip(*purchases)
        expected.append(
            (
                customer,
                len(set(file_ids)),
                len(purchases),
                float(sum(totals)),
                max(timestamps),
            )
        )
    assert_same_rows(
        stream_invoice_file_arrivals(spark, data_dir, str(tmp_path)).collect(), expected
    )

    job = InvoiceFileArrivals(spark, str(tmp_path))
    contents = [
        content or b""
        for _, _, content, _, _ in plain_csv.read_feed_files(data_dir, "retail")
    ]
    outcomes = Counter(entry.outcome for entry in job.ledger.read().collect())
    assert outcomes == Counter(
        loaded=len(set(contents)), skipped_copy=len(contents) - len(set(contents))
    )
    assert job.quarantine.read().count() == sum(row[2] != "ok" for row in records)
