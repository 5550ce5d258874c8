"""Tests that distinct invoice and product counts are aggregated separately from the expensive line totals."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from holdfast.operators.rfm import compute_customer_totals, totals_before_each_period


def purchases(spark):
    lines = [
        (1, "a", "x", "Ulmara", 1),
        (1, "a", "y", "Norvania", 2),
        (1, "b", "x", None, 2),
        (1, None, "x", None, 3),
        (2, None, None, None, 2),
    ]
    return spark.createDataFrame(
        [(*line, datetime(2024, month, 5)) for *line, month in lines],
        "customer_id long, invoice_no string, stock_code string, country string, invoice_date timestamp_ntz",
    ).withColumn("total_price", expr("CAST(customer_id AS decimal(29,3))"))


def find_distinct_aggregates(df, capsys):
    df.explain()
    aggregates = [
        line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line
    ]
    return [
        line
        for line in aggregates
        if any(name in line for name in ("invoice_no#", "stock_code#", "value#"))
    ]


def test_customer_totals_distinct_aggregates_have_no_sum_or_sort(spark, capsys):
    totals_df = compute_customer_totals(purchases(spark))
    aggregates = find_distinct_aggregates(totals_df, capsys)
    assert aggregates and not [
        agg for agg in aggregates if "sum(" in agg or "SortAggregate" in agg
    ]
    actual_df = totals_df.select(
        "customer_id", "n_lines", "spend", "frequency", "product_diversity", "country"
    )
    assert sorted(actual_df.collect()) == [
        (1, 4, 4, 2, 2, "Norvania"),
        (2, 1, 2, 0, 0, None),
    ]


def test_period_totals_distinct_aggregates_have_no_sum(spark, capsys):
    totals_df = totals_before_each_period(purchases(spark), F.month, lit(3))
    aggregates = find_distinct_aggregates(totals_df, capsys)
    assert aggregates and not [agg for agg in aggregates if "sum(" in agg]
    actual_df = totals_df.select(
        "customer_id",
        "period",
        "spend",
        "frequency",
        "product_diversity",
        "buys_in_period",
    )
    assert sorted(actual_df.collect()) == [
        (1, 2, 1, 1, 1, True),
        (1, 3, 3, 2, 2, True),
        (2, 3, 2, 0, 0, False),
    ]
