"""Streaming tests for late data, redelivery and failure recovery. The exact-query tests cover final results."""

from datetime import datetime, timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, crc32, expr, lit

from holdfast.errors import InputError
from holdfast.plans.media.customers import MEDIA
from holdfast.plans.subscription.customers import clean_subscribers, is_complete
from holdfast.plans.subscription.models import fit_churn_forest
from holdfast.plans.subscription.updates import latest_updates
from holdfast.sources.tables import load_table
from holdfast.streaming.experiment import ChannelLift
from holdfast.streaming.retail import (
    ActivitySessions,
    CleanSales,
    CustomerState,
    InvoiceFileArrivals,
)
from holdfast.streaming.segments import (
    StreamingSegmentation,
    stream_media_adaptive_segments,
)
from holdfast.streaming.subscribers import (
    ChurnEvents,
    SubscriberRescoring,
    stream_subscriber_rescoring,
)
from tests.support import (
    SMALL_FOREST,
    as_pandas,
    assert_same_rows,
    invoice_lines,
    compute_min_kmeans_cost,
    standardize,
    fail_before_publishing,
    run_concurrently,
    create_subscriber_updates,
)

START = datetime(2025, 1, 1, 12)


def process_rows(job, df):
    landing_dir = f"{job.output.location}/landing"
    df.coalesce(1).write.mode("append").parquet(landing_dir)
    job.catch_up(landing_dir)


def fail_after_publishing(job):
    """Return a context manager that fails the stream after a batch is published but before Spark commits it."""
    publish = job.apply_once

    def publish_and_fail(batch_df, batch_id):
        publish(batch_df, batch_id)
        raise OSError("stopped")

    return mock.patch.object(job, "apply_once", publish_and_fail)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (CustomerState, (1, START, START, 3, 2, 30.0)),
        (CleanSales, (START.date(), 3, 1, 30.0, 0, 0.0)),
    ],
)
def test_output_is_exactly_once_with_failures_before_and_after_publishing(
    spark, tmp_path, kind, expected
):
    job = kind(spark, tmp_path)
    with fail_after_publishing(job), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        process_rows(job, invoice_lines(spark, (1, "A", START), (None, "A", START)))
    with fail_before_publishing(), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        process_rows(kind(spark, tmp_path), invoice_lines(spark, (1, "A", START)))
    process_rows(kind(spark, tmp_path), invoice_lines(spark, (1, "B", START)))

    assert job.result().collect() == [expected]
    if kind is CleanSales:
        assert job.purchases.read().count() == 3
        assert [row.reason for row in job.rejects.read().collect()] == ["no_customer"]


@pytest.mark.parametrize(
    ("kind", "source", "key"),
    [
        (ChannelLift, "campaign_recipients", "unit_id"),
        (CustomerState, "invoice_lines", "loaded_at"),
    ],
)
def test_incremental_replay_matches_full_run_and_rejects_source_deletions(
    spark, small_dir, tmp_path, kind, source, key
):
    full_df = load_table(spark, small_dir, source)
    subset_df = full_df.where(crc32(col(key).cast("string")) % 2 == 0)
    _, expected = run_concurrently(
        lambda: kind(spark, tmp_path).replay(subset_df, key),
        lambda: kind(spark).replay(full_df, key).collect(),
    )
    for _ in range(2):
        assert_same_rows(kind(spark, tmp_path).replay(full_df, key).collect(), expected)
    assert not list(tmp_path.glob("_staging/**/*.parquet"))
    with pytest.raises(InputError, match="have since changed"):
        kind(spark, tmp_path).replay(subset_df, key)

    state_dir = tmp_path / "checkpoint/state/0"
    assert len(list(state_dir.glob("[0-9]*"))) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert list(state_dir.rglob("*.changelog")), "the state is in RocksDB"


def test_daily_totals_validate_each_line_once_and_use_one_shuffle(spark, capsys):
    job = CleanSales(spark)
    lines = invoice_lines(spark, (1, "A", START)).localCheckpoint()
    original_checkpoint = type(lines).checkpoint
    job.apply_once(lines, 0)

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    with mock.patch.object(type(lines), "checkpoint", explain_and_checkpoint):
        job.apply_once(lines, 1)
    plans = capsys.readouterr().out
    assert (
        plans.count("Exchange hashpartitioning") == 1 and plans.count("StartsWith") == 1
    )


def test_daily_totals_handle_nulls_duplicates_empty_batches_and_days_without_purchases(
    spark,
):
    job = CleanSales(spark)
    next_day = START + timedelta(days=1)
    lines = invoice_lines(
        spark, (1, None, START), (1, None, START), (1, "A", None), (None, "A", next_day)
    )
    job.apply_once(lines.withColumn("loaded_at", lit(None).cast("timestamp_ntz")), 0)
    job.apply_once(invoice_lines(spark), 1)
    job.apply_once(
        lines.withColumn("loaded_at", expr("loaded_at + INTERVAL 25 HOURS")), 2
    )
    assert_same_rows(
        job.result().collect(),
        [
            (START.date(), 4, 0, 40.0, 2, 20.0),
            (next_day.date(), 0, 2, 0.0, 0, 0.0),
            (None, 0, 2, 0.0, 0, 0.0),
        ],
    )


def test_ledger_records_all_files_and_deduplicates_by_content(spark, medium_dir):
    files = load_table(spark, medium_dir, "csv_drops")
    job = InvoiceFileArrivals(spark)
    job.replay(files, "file_id")
    ledger = as_pandas(job.ledger.read())
    assert sorted(ledger.file_id) == sorted(
        row.file_id for row in files.where("feed = 'retail'").collect()
    )
    assert set(ledger.outcome) == {"loaded", "skipped_copy"}
    assert ledger.outcome.eq("loaded").groupby(ledger.digest).sum().eq(1).all()


def test_late_invoice_line_merges_two_sessions(spark, tmp_path):
    job = ActivitySessions(spark, tmp_path)
    end = START + timedelta(days=180)
    process_rows(
        job, invoice_lines(spark, (1, "A", START), (1, "B", end), (2, "D", START))
    )
    assert [row.outcome for row in sorted(job.result().collect())] == [
        "came_back",
        "active",
        "lapsed",
    ]
    process_rows(job, invoice_lines(spark, (1, "late", START + timedelta(days=90))))
    assert sorted(job.result().collect()) == [
        (1, START, end, 3, 30.0, "active"),
        (2, START, START, 1, 10.0, "lapsed"),
    ]


def test_late_update_retracts_event_and_redelivery_is_idempotent(spark, tmp_path):
    job = ChurnEvents(
        create_subscriber_updates(spark, (0, "a", 1, "No"), (0, "b", 1, "Yes")),
        tmp_path,
    )

    def collect_events():
        return sorted(job.result().select("update_id", "event").collect())

    process_rows(
        job, create_subscriber_updates(spark, (1, "a", 9, "Yes"), (2, "b", 9, "yes"))
    )
    assert collect_events() == [(1, "churned"), (2, "won_back")]
    process_rows(
        job,
        create_subscriber_updates(
            spark, (3, "a", 5, "Yes"), (2, "b", 9, "yes"), (4, "new", 1, "No")
        ),
    )
    assert collect_events() == [(2, "won_back"), (3, "churned")]


def test_rescoring_matches_batch_run_and_resumes_with_saved_model(
    spark, odd_dir, tmp_path
):
    subscribers = load_table(spark, odd_dir, "subscribers")
    stream_result_df, (forest, _) = run_concurrently(
        lambda: stream_subscriber_rescoring(
            spark, odd_dir, str(tmp_path), SMALL_FOREST
        ),
        lambda: fit_churn_forest(subscribers, SMALL_FOREST),
    )
    latest_df = clean_subscribers(
        latest_updates(
            load_table(spark, odd_dir, "subscriber_updates").where(is_complete())
        )
    )
    comparison_cols = ["customer_id", "update_id", "monthly_charges", "churn_prob"]
    expected = forest.score(latest_df).select(comparison_cols).collect()
    assert_same_rows(stream_result_df.select(comparison_cols).collect(), expected)

    resumed_job = SubscriberRescoring(subscribers.limit(0), tmp_path)
    assert_same_rows(
        resumed_job.forest.score(latest_df).select(comparison_cols).collect(), expected
    )


def test_adaptive_segments_are_compact_and_track_feature_drift(
    spark, medium_dir, tmp_path
):
    result = as_pandas(stream_media_adaptive_segments(spark, medium_dir, str(tmp_path)))
    assert result.customer_id.is_unique
    assert (set(result.segment), set(result.batch_no)) == ({0, 1, 2, 3}, {1, 2, 3})
    assert (result.distance**2).sum() <= 1.1 * compute_min_kmeans_cost(
        standardize(result[MEDIA.segment_features]), 4
    )

    job = StreamingSegmentation(spark, tmp_path)
    fee_index = MEDIA.segment_features.index("monthly_fee")
    fees_before = np.array(job.centres().centres)[:, fee_index]
    process_rows(
        job,
        load_table(spark, medium_dir, "viewers").withColumn(
            "monthly_fee", col("monthly_fee") + 1
        ),
    )
    assert (np.array(job.centres().centres)[:, fee_index] > fees_before + 0.1).all()
