"""Tests that every exact query matches its DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans.experiment import effects, targeting
from holdfast.plans.experiment import sql as experiment_sql
from holdfast.plans.media import customers as viewers
from holdfast.plans.media import models as media_models
from holdfast.plans.media import sql as media_sql
from holdfast.plans.media import value as media_value
from holdfast.plans.portfolio import overview
from holdfast.plans.portfolio import sql as portfolio_sql
from holdfast.plans.retail import customers as shoppers
from holdfast.plans.retail import history, ledger, lines
from holdfast.plans.retail import models as retail_models
from holdfast.plans.retail import sql as retail_sql
from holdfast.plans.retail import value as retail_value
from holdfast.plans.subscription import customers as subscribers
from holdfast.plans.subscription import segments, updates
from holdfast.plans.subscription import sql as subscription_sql
from holdfast.plans.subscription import value as subscription_value
from holdfast.streaming import experiment as experiment_stream
from holdfast.streaming import retail as retail_streams
from holdfast.streaming import sql as streaming_sql
from holdfast.streaming import subscribers as subscriber_streams
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    lines.retail_clean_lines: retail_sql.CLEAN_LINES,
    lines.retail_cleaning_audit: retail_sql.CLEANING_AUDIT,
    lines.retail_cancellation_exposure: retail_sql.CANCELLATION_EXPOSURE,
    shoppers.retail_rfm_table: retail_sql.RFM_TABLE,
    shoppers.retail_churn_by_top_country: retail_sql.CHURN_BY_TOP_COUNTRY,
    shoppers.retail_rfm_tiers: retail_sql.RFM_TIERS,
    shoppers.retail_revenue_concentration: retail_sql.REVENUE_CONCENTRATION,
    retail_value.retail_clv: retail_sql.CLV,
    retail_value.retail_lapsed_customer_value: retail_sql.LAPSED_CUSTOMER_VALUE,
    retail_value.retail_retention_offer_list: retail_sql.RETENTION_OFFER_LIST,
    retail_value.retail_value_tier_migration: retail_sql.VALUE_TIER_MIGRATION,
    history.retail_monthly_rfm_backfill: retail_sql.MONTHLY_RFM_HISTORY,
    history.retail_cohort_retention: retail_sql.COHORT_RETENTION,
    history.retail_inactivity_threshold_sweep: retail_sql.INACTIVITY_THRESHOLD_SWEEP,
    retail_models.retail_forward_churn_labels: retail_sql.FORWARD_CHURN_LABELS,
    retail_models.retail_label_leak_screen: retail_sql.LABEL_LEAK_SCREEN,
    ledger.retail_rfm_incremental_upsert: retail_sql.CUSTOMER_LEDGER,
    subscribers.subscription_clean: subscription_sql.CLEAN,
    subscribers.subscription_churn_by_level: subscription_sql.CHURN_BY_LEVEL,
    segments.subscription_standardized_features: subscription_sql.STANDARDIZED_FEATURES,
    subscription_value.subscription_clv: subscription_sql.CLV,
    subscription_value.subscription_priority_actions: subscription_sql.PRIORITY_ACTIONS,
    subscription_value.subscription_action_counts: subscription_sql.ACTION_COUNTS,
    subscription_value.subscription_clv_by_horizon: subscription_sql.CLV_BY_HORIZON,
    updates.subscription_feature_drift: subscription_sql.FEATURE_DRIFT,
    updates.subscriber_upsert: subscription_sql.MERGED_SUBSCRIBERS,
    viewers.media_clean_labels: media_sql.CLEAN_LABELS,
    viewers.media_churn_by_plan: media_sql.CHURN_BY_PLAN,
    viewers.media_encoded_features: media_sql.ENCODED_FEATURES,
    media_models.media_inactivity_rule_class_report: media_sql.INACTIVITY_RULE_CLASS_REPORT,
    media_value.media_priority_grid: media_sql.PRIORITY_GRID,
    media_value.scored_customers_csv_export: media_sql.EXPORTED_CUSTOMERS,
    effects.experiment_overview: experiment_sql.OVERVIEW,
    effects.experiment_lift_by_arm: experiment_sql.LIFT_BY_ARM,
    effects.experiment_lift_by_subgroup: experiment_sql.LIFT_BY_SUBGROUP,
    effects.experiment_randomization_check: experiment_sql.RANDOMIZATION_CHECK,
    effects.experiment_arm_class_weights: experiment_sql.ARM_CLASS_WEIGHTS,
    targeting.experiment_top_and_bottom_lists: experiment_sql.TOP_AND_BOTTOM_LISTS,
    targeting.uplift_targeting_comparison: experiment_sql.TARGETING_COMPARISON,
    targeting.uplift_gain_curve: experiment_sql.GAIN_CURVE,
    overview.cross_domain_churn_overview: portfolio_sql.CHURN_OVERVIEW,
    overview.model_input_checks: portfolio_sql.MODEL_INPUT_CHECKS,
    retail_streams.stream_retail_customer_state: streaming_sql.CUSTOMER_STATE,
    retail_streams.stream_retail_lapses_and_comebacks: streaming_sql.ACTIVITY_SESSIONS,
    retail_streams.stream_retail_clean_sales: streaming_sql.DAILY_SALES,
    experiment_stream.stream_experiment_lift: streaming_sql.CHANNEL_LIFT,
    subscriber_streams.stream_subscriber_churn_events: streaming_sql.CHURN_EVENTS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected cases to a thread pool up front, since one small query cannot keep all cores busy."""

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    columns, rows = results[query, tables].result()
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(tables), REFERENCE_SQL[query]
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
