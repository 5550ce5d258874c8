"""Test the jobs that evaluate models over time: CLV backtest, model refresh and survival curve."""

from datetime import timedelta
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from holdfast.operators.metrics import rank_correlation
from holdfast.plans.retail import sql as retail_sql
from holdfast.plans.retail.backtest import retail_clv_backtest
from holdfast.plans.retail.job import analyse_invoices
from holdfast.plans.subscription import refresh
from holdfast.plans.subscription import sql as subscription_sql
from holdfast.plans.subscription.customers import complete_subscribers
from holdfast.plans.subscription.survival import subscription_survival_curve
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table
from tests.support import (
    SMALL_FOREST,
    SMALL_JOB,
    as_pandas,
    assert_same_rows,
    create_df,
    pairwise_auc,
    sql_as_pandas,
)


def test_backtest_matches_job_on_pre_cutoff_data_and_spend_increases_with_clv_tier(
    spark, medium_dir, tmp_path
):
    purchases = sql_as_pandas(medium_dir, retail_sql.CLEAN_LINES)
    cutoff = purchases.invoice_date.max() - timedelta(days=359)
    history = load_table(spark, medium_dir, "invoice_lines").where(
        f"invoice_date < TIMESTAMP_NTZ '{cutoff}'"
    )
    result = retail_clv_backtest(spark, medium_dir, str(tmp_path), SMALL_JOB)
    decision_columns = ["customer_id", "churn_prob", "clv", "clv_tier", "action"]
    expected = analyse_invoices(history, SMALL_JOB).scored
    assert_same_rows(
        result.select(decision_columns).collect(),
        expected.select(decision_columns).collect(),
    )

    result = as_pandas(result).set_index("customer_id")
    holdout_spend = (
        purchases[purchases.invoice_date >= cutoff]
        .groupby("customer_id")
        .total_price.sum()
        .astype(float)
    )
    np.testing.assert_allclose(
        result.realized_spend, holdout_spend.reindex(result.index, fill_value=0)
    )
    assert result.rank_correlation.unique() == pytest.approx(
        [result.clv.rank().corr(result.realized_spend.rank())]
    )
    assert (
        result.groupby("clv_tier")
        .realized_spend.mean()[["Low CLV", "Mid CLV", "High CLV"]]
        .is_monotonic_increasing
    )
    cohorts = as_pandas(
        spark.read.parquet(Output(spark, tmp_path).current().path("value_by_cohort"))
    )
    assert cohorts.realized_spend.sum() == pytest.approx(result.realized_spend.sum())


def test_rank_correlation_is_none_for_constant_column(spark):
    assert (
        rank_correlation(
            spark.range(5).withColumns({"a": col("id"), "b": lit(0.1)}), "a", "b", "id"
        )
        is None
    )


def test_failed_refresh_keeps_champion_and_successful_refresh_selects_best_model(
    spark, medium_dir, tmp_path
):
    def run_refresh():
        return as_pandas(
            refresh.subscription_model_refresh_job(
                spark, medium_dir, str(tmp_path), SMALL_FOREST
            )
        )

    def score_with_champion():
        subscribers = complete_subscribers(load_table(spark, medium_dir, "subscribers"))
        forest = refresh.load_champion_model(spark, str(tmp_path))
        return as_pandas(forest.score(subscribers)).set_index("customer_id").churn_prob

    with mock.patch.object(
        refresh, "write_table", side_effect=OSError("stopped")
    ), pytest.raises(OSError):
        run_refresh()
    before = score_with_champion()
    scored = run_refresh().set_index("customer_id")
    after = score_with_champion()

    merged_query = f"FROM ({subscription_sql.MERGED_SUBSCRIBERS}) WHERE {subscription_sql.IS_COMPLETE}"
    current = sql_as_pandas(medium_dir, merged_query).set_index("customer_id")
    pd.testing.assert_series_equal(
        scored.update_id.sort_index(), current.update_id.sort_index()
    )
    test_df = scored[scored.is_test]
    unchanged = scored[scored.update_id.isna()]
    assert (
        test_df.update_id.count() == len(test_df) == -(-scored.update_id.count() // 4)
    )
    old_auc, new_auc = (
        pairwise_auc(test_df[name], test_df.label) for name in ("old_prob", "new_prob")
    )
    assert [*scored.old_auc.unique(), *scored.new_auc.unique()] == pytest.approx(
        [old_auc, new_auc]
    )
    assert scored.promoted.eq(new_auc > old_auc).all()
    assert scored.churn_prob.equals(
        scored.new_prob if new_auc > old_auc else scored.old_prob
    )
    assert unchanged.old_prob.equals(
        before[unchanged.index]
    ) and unchanged.churn_prob.equals(after[unchanged.index])


def test_survival_is_constant_between_observed_months_and_ends_at_zero(spark, tmp_path):
    rows = [
        ("A", 0, "Yes"),
        ("A", 0, "yes"),
        ("A", 24, "Yes"),
        ("A", 25, None),
        ("A", -1, "Yes"),
        ("A", None, "Yes"),
    ]
    subscribers = create_df(
        spark,
        "contract string, tenure int, churn string",
        [*rows, (None, 1, "No"), (None, 4, "Yes")],
    )
    subscribers.write.parquet(f"{tmp_path}/subscribers.parquet")
    expected = [
        ("A", 0, 4, 1, 0.25, 0.75, 23.5),
        ("A", 24, 2, 1, 0.5, 0.375, 24.0),
        ("A", 25, 1, 0, 0.0, 0.375, 24.0),
        ("(missing)", 1, 2, 0, 0.0, 1.0, 2.0),
        ("(missing)", 4, 1, 1, 1.0, 0.0, None),
    ]
    assert_same_rows(
        subscription_survival_curve(spark, str(tmp_path)).collect(), expected
    )
