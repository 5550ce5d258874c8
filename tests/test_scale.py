"""Tests for cluster-scale behaviour: query plans, scan pushdown and checkpointing."""

import re
import time
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from holdfast import runtime
from holdfast.operators.bootstrap import bootstrap_lift
from holdfast.operators.encoding import Features
from holdfast.operators.training import fit_model, hold_out
from holdfast.plans.churn import BusinessConfig, analyse_churn
from holdfast.plans.experiment.targeting import uplift_targeting_comparison
from holdfast.plans.portfolio.overview import cross_domain_churn_overview
from holdfast.plans.reports.saved import report_run_over_run_changes
from holdfast.plans.retail.ledger import CustomerLedger
from holdfast.plans.retail.value import (
    retail_lapsed_customer_value,
    retail_retention_offer_list,
)
from holdfast.sources.files import qualify_path
from holdfast.sources.inputs import read_input
from holdfast.sources.layouts import EXPERIMENT_RECORDS
from holdfast.sources.tables import split_table_by_hash
from tests.support import SMALL_JOB, as_pandas, invoice_lines, run_concurrently


@pytest.fixture
def plans_of(spark, small_dir, setting, capsys):
    """Return a function that captures the physical plans of a query's result and intermediate checkpoints."""
    setting("spark.sql.maxMetadataStringLength", "2000")
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def capture_plans(query):
        with mock.patch.object(dataframe_cls, "checkpoint", explain_and_checkpoint):
            query(spark, small_dir).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        retail_retention_offer_list,
        uplift_targeting_comparison,
        cross_domain_churn_overview,
        report_run_over_run_changes,
    ],
)
def test_ranking_and_parsing_avoid_windows_cross_joins_and_python_udfs(plans_of, query):
    assert not re.findall(
        r"Window|Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plans_of(query)
    )


def test_invoice_lines_are_scanned_once_with_predicate_pushdown_and_column_pruning(
    plans_of,
):
    (scan,) = [
        line
        for line in plans_of(retail_lapsed_customer_value).splitlines()
        if "FileScan" in line
    ]
    assert "IsNotNull(customer_id)" in scan and "GreaterThan(quantity,0)" in scan
    assert not re.findall("description|stock_code|country|loaded_at", scan)


@pytest.mark.parametrize(
    ("cached_bytes", "at_once"), [(2**20, 3), (2 * 2**30, 2), (50 * 2**30, 1)]
)
def test_fit_concurrency_is_limited_by_cache_size(cached_bytes, at_once):
    active_fits = []

    def fit(df):
        active_fits.append(df)
        concurrency = len(active_fits)
        time.sleep(0.3)
        active_fits.pop()
        return concurrency

    with pytest.raises(ZeroDivisionError):
        fit_model(SimpleNamespace(fit=lambda df: 1 / 0), None, cached_bytes)
    assert (
        max(
            run_concurrently(
                *[lambda: fit_model(SimpleNamespace(fit=fit), None, cached_bytes)] * 3
            )
        )
        == at_once
    )


def test_large_holdout_is_partitioned_evenly_across_cores(spark):
    holdout = hold_out(
        spark.range(480_000).selectExpr("id", "int(id % 9 = 0) AS label"),
        Features(("id",)),
        key="id",
    )
    test_pdf = as_pandas(holdout.test.withColumn("task", spark_partition_id()))
    assert sorted(test_pdf.id) == sorted(as_pandas(holdout.rows.where("is_test")).id)
    assert (
        test_pdf.task.value_counts().max()
        <= 1.01 * 120_000 / spark.sparkContext.defaultParallelism
    )


def test_bootstrap_shares_resamples_across_outcomes(spark, capsys):
    df = spark.range(500).selectExpr(
        "id AS unit_id", "int(id % 2) AS treatment", "id % 7 AS a", "id % 7 * 2D AS b"
    )
    intervals = bootstrap_lift(df, ["a", "b"])
    intervals.explain()
    assert "Expand" not in capsys.readouterr().out
    a, b = sorted(intervals.collect())
    assert a.ci_low < a.lift < a.ci_high
    assert b[1:] == (250, 250, 2 * a.lift, 2 * a.ci_low, 2 * a.ci_high)


def test_csv_partition_count_scales_with_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "holdfast.sources.inputs.CSV_BYTES_PER_TASK", 700, raising=False
    )
    values = range(100_000, 100_000 + 300 * spark.sparkContext.defaultParallelism)
    (tmp_path / "large.csv").write_text("\n".join(["recency", *map(str, values)]))
    df = read_input(spark, f"{tmp_path}/large.csv", EXPERIMENT_RECORDS).rows
    records = as_pandas(df.withColumn("task", spark_partition_id()))
    assert sorted(records.recency) == list(values)
    assert records.task.value_counts().max() <= 100


def test_ledger_load_checkpoints_at_most_one_row_per_customer(spark, tmp_path):
    lines = invoice_lines(
        spark, *((i % 3, str(i), datetime(2024, 1, 5)) for i in range(60))
    )
    ledger = CustomerLedger(spark, str(tmp_path))
    checkpoint = type(lines).checkpoint
    with mock.patch.object(
        type(lines), "checkpoint", autospec=True, side_effect=checkpoint
    ) as checkpoint_spy:
        ledger.apply(lines, date(2024, 1, 1))
    assert max(call.args[0].count() for call in checkpoint_spy.call_args_list) == 3
    assert (
        ledger.read().select("frequency", "product_diversity", "monetary").collect()
        == [(20, 1, 200)] * 3
    )


@pytest.mark.parametrize(("n_rows", "n_deliveries"), [(0, 0), (1, 1), (90, 3)])
def test_hash_split_writes_each_row_once_without_partitioned_write_sort(
    spark, tmp_path, n_rows, n_deliveries
):
    df = spark.range(n_rows).selectExpr("id", "nullif(id % 30, 0) AS sent")
    with mock.patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        paths = split_table_by_hash(df, "sent", str(tmp_path))
    assert len(paths) == n_deliveries and list(paths) == sorted(paths)
    written_ids = [
        row.id for path in paths.values() for row in spark.read.parquet(path).collect()
    ]
    assert sorted(written_ids) == list(range(n_rows))


def test_intermediate_tables_use_less_disk_than_uncompressed_input(spark):
    n_rows = 2_000
    shared_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    customers = spark.range(n_rows).selectExpr(
        "id AS customer_id",
        "int(id % 3 = 0) AS label",
        "double(id % 9) AS fee",
        "repeat(id % 4, 1000) AS terms",
    )
    business = BusinessConfig(
        "club",
        "Club",
        Features(("fee",)),
        {"avg_fee": "fee"},
        "fee",
        lambda: col("fee"),
    )
    files_before = set(shared_dir.rglob("part-*"))
    analysis = analyse_churn(customers, business, SMALL_JOB)
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - files_before
        )
        < n_rows * 1000
    )
    assert {Path(name).suffix for name in analysis.scored.inputFiles()} == {".parquet"}
    assert (
        sorted(analysis.scored.select(customers.columns).collect())
        == customers.collect()
    )


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY)
    assert runtime.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.new_scratch_path(spark).startswith(shared_dir)


def test_cluster_requires_configured_shared_dir():
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

    configured_session = SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_DIR_KEY: "/shared"}
    )
    assert runtime.get_shared_dir(configured_session) == "/shared"
    context.setCheckpointDir.assert_called_once_with("/shared")


def test_unqualified_path_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration()
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster/")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    cluster_session = SimpleNamespace(
        _jvm=spark._jvm, _jsc=SimpleNamespace(hadoopConfiguration=lambda: hadoop_conf)
    )
    assert (
        qualify_path(cluster_session, "/shared/a b/") == "viewfs://cluster/shared/a b"
    )
    assert (
        qualify_path(cluster_session, f"file://{tmp_path}")
        == qualify_path(spark, tmp_path)
        == f"file:{tmp_path}"
    )
