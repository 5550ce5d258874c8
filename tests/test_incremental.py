"""Tests for incremental tables with late-arriving, replayed and interrupted loads."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import col, crc32, lit

from holdfast.operators.invoices import clean_lines
from holdfast.plans.retail.history import MonthlyHistory
from holdfast.plans.retail.ledger import CustomerLedger
from holdfast.plans.subscription.updates import SubscriberTable, subscriber_upsert
from holdfast.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    invoice_lines,
    fail_before_publishing,
    create_subscriber_updates,
)


def test_ledger_counts_exactly_once_across_loads_replays_and_failures(spark, tmp_path):
    first_df = invoice_lines(
        spark, (1, "A", datetime(2025, 1, 1)), (2, "B", datetime(2025, 1, 2))
    )
    second_df = invoice_lines(
        spark, (1, "A", datetime(2024, 12, 31)), (3, "D", datetime(2025, 5, 1))
    )
    CustomerLedger(spark, tmp_path).apply(first_df, date(2025, 1, 1))
    with fail_before_publishing(), pytest.raises(OSError):
        CustomerLedger(spark, tmp_path).apply(second_df, date(2025, 4, 1))

    ledger = CustomerLedger(spark, tmp_path)
    assert ledger.read().count() == 2
    for lines_df, month in ((first_df, 1), (second_df, 4), (second_df, 4)):
        ledger.apply(lines_df, date(2025, month, 1))
    assert sorted(
        ledger.read()
        .select("customer_id", "frequency", "monetary", "recency", "last_load")
        .collect()
    ) == [
        (1, 1, 20.0, 121, date(2025, 4, 1)),
        (2, 1, 10.0, 120, date(2025, 1, 1)),
        (3, 1, 10.0, 1, date(2025, 4, 1)),
    ]


def test_small_load_prunes_history_buckets_and_avoids_shuffle(
    spark, small_dir, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")
    ledger = CustomerLedger(spark)
    ledger.apply(load_table(spark, small_dir, "invoice_lines"), date(2025, 1, 1))
    customer_id = ledger.counted.read().first().customer_id
    history_df = ledger.counted.read_matching(
        invoice_lines(spark, (customer_id, "A", datetime(2025, 5, 1)))
    )
    history_df.explain()
    plan = capsys.readouterr().out
    assert "EqualTo(_bucket," in plan and "Exchange hashpartitioning" not in plan
    assert_same_rows(
        history_df.collect(),
        ledger.counted.read().filter(col("customer_id") == customer_id).collect(),
    )


def test_load_shuffles_customer_keys_once_for_all_table_lookups(spark, capsys):
    lines_df = invoice_lines(
        spark, (1, "A", datetime(2025, 1, 1)), (2, "B", datetime(2025, 1, 2))
    )
    ledger = CustomerLedger(spark)
    original_checkpoint = type(lines_df).checkpoint
    ledger.apply(lines_df, date(2025, 1, 1))

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    with mock.patch.object(type(lines_df), "checkpoint", explain_and_checkpoint):
        ledger.apply(lines_df, date(2025, 4, 1))
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_lookup_spanning_all_buckets_skips_bucket_filter(spark, monkeypatch, capsys):
    monkeypatch.setattr("holdfast.sources.incremental.BUCKETS", 2)
    lines_df = invoice_lines(
        spark, *((customer_id, None, datetime(2025, 1, 1)) for customer_id in range(30))
    )
    ledger = CustomerLedger(spark)
    ledger.apply(lines_df, date(2025, 1, 1))
    history_df = ledger.counted.read_matching(lines_df.filter("customer_id < 20"))
    history_df.explain()
    assert "_bucket" not in capsys.readouterr().out
    assert sorted(row.customer_id for row in history_df.collect()) == list(range(20))


def test_ledger_handles_nulls_duplicates_and_empty_or_out_of_order_loads(spark):
    ts = datetime(2025, 1, 1)
    null_keys_df = invoice_lines(
        spark, (1, None, ts), (1, None, ts), (2, None, ts), (None, "A", ts)
    )
    ledger = CustomerLedger(spark)
    ledger.apply(
        null_keys_df.withColumn("stock_code", lit(None).cast("string")),
        date(2025, 4, 1),
    )
    ledger.apply(invoice_lines(spark), date(2025, 7, 1))
    ledger.apply(
        invoice_lines(spark, (None, "A", ts), (1, "C1", ts)), date(2025, 10, 1)
    )
    ledger.apply(
        invoice_lines(spark, (2, "a", ts), (2, "a", ts), (3, None, ts)),
        date(2025, 1, 1),
    )
    assert sorted(ledger.read().collect()) == [
        (1, ts, ts, 0, 0, 20.0, 1, 0, date(2025, 4, 1)),
        (2, ts, ts, 1, 1, 30.0, 1, 0, date(2025, 4, 1)),
        (3, ts, ts, 0, 1, 10.0, 1, 0, date(2025, 1, 1)),
    ]


def test_incremental_upsert_matches_full_load(spark, small_dir, tmp_path):
    for name, key in (
        ("subscribers", "customer_id"),
        ("subscriber_updates", "update_id"),
    ):
        half_df = load_table(spark, small_dir, name).filter(
            crc32(col(key).cast("string")) % 2 == 0
        )
        half_df.write.parquet(f"{tmp_path}/half/{name}.parquet")
    subscriber_upsert(spark, f"{tmp_path}/half", f"{tmp_path}/grown")
    incremental, full = (
        subscriber_upsert(spark, small_dir, f"{tmp_path}/{name}").collect()
        for name in ("grown", "fresh")
    )
    assert_same_rows(incremental, full)
    tables = [SubscriberTable(spark, tmp_path / name) for name in ("grown", "fresh")]
    assert_same_rows(*(table.quarantine.read().collect() for table in tables))

    versions_before = tables[0].output.versions()
    subscriber_upsert(spark, small_dir, f"{tmp_path}/grown")
    assert tables[0].output.versions() == versions_before


def test_reprocessing_month_leaves_other_partitions_unchanged(spark, tmp_path):
    lines_df = invoice_lines(
        spark, (1, "A", datetime(2025, 1, 10)), (1, "B", datetime(2025, 3, 1))
    )
    history = MonthlyHistory(spark, tmp_path)
    history.backfill(clean_lines(lines_df))
    files_before = set(history.table.read().inputFiles())

    late_df = invoice_lines(spark, (1, "late", datetime(2025, 1, 20)))
    history.redo_month(clean_lines(lines_df.union(late_df)), date(2025, 3, 1))
    snapshots_df = history.table.read()
    assert {row.as_of.month: row.frequency for row in snapshots_df.collect()} == {
        2: 1,
        3: 2,
        4: 2,
    }
    assert snapshots_df.count() == 3
    assert all(
        "as_of=2025-03-01" in path
        for path in files_before ^ set(snapshots_df.inputFiles())
    )


def test_subscriber_merge_applies_only_newer_updates(spark, tmp_path):
    table = SubscriberTable(spark, tmp_path)
    table.start_from(
        create_subscriber_updates(spark, (0, "a", 1, "No"), (0, "b", 1, "No")).drop(
            "update_id", "changed_at"
        )
    )
    table.merge(
        create_subscriber_updates(
            spark, (5, "a", 9, None), (6, "c", 1, "No"), (7, None, 1, "No")
        ),
        "first",
    )
    with fail_before_publishing(), pytest.raises(OSError):
        table.merge(create_subscriber_updates(spark, (99, "b", 20, "Yes")), "lost")
    table.merge(
        create_subscriber_updates(
            spark, (8, "a", 2, "Yes"), (5, "a", 9, None), (9, "c", 1, "Yes")
        ),
        "second",
    )

    assert sorted(
        table.current.read()
        .select("customer_id", "origin", "update_id", "churn")
        .collect()
    ) == [
        ("a", "updated", 5, None),
        ("b", "kept", None, "No"),
        ("c", "inserted", 9, "Yes"),
    ]
    assert [row.update_id for row in table.quarantine.read().collect()] == [7]
