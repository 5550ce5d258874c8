"""Tests that approximate queries match the exact results within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.plans.experiment.effects import experiment_lift_bootstrap
from holdfast.plans.media import sql as media_sql
from holdfast.plans.media.models import approx_media_roc_auc
from holdfast.plans.retail import estimates, sql
from tests.support import (
    as_pandas,
    pairwise_auc,
    sql_as_pandas,
    table,
    run_concurrently,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate, values, probability):
    assert np.isclose(values, estimate, rtol=1e-12).any()
    assert (values < estimate * (1 - 1e-12)).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate * (1 + 1e-12)).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def test_distinct_counts_per_customer(spark, data_dir):
    exact = sql_as_pandas(data_dir, sql.RFM_TABLE).sort_values("customer_id")
    actual = as_pandas(
        estimates.approx_rfm_distinct_counts(spark, data_dir)
    ).sort_values("customer_id")
    assert list(actual.customer_id) == list(exact.customer_id)
    assert list(actual.monetary) == pytest.approx(list(exact.monetary))
    assert list(actual.frequency_estimate) == pytest.approx(
        list(exact.frequency), rel=0.05
    )
    assert list(actual.diversity_estimate) == pytest.approx(
        list(exact.product_diversity), rel=0.05
    )


def test_active_base_covers_every_date(spark, data_dir):
    statement = f"""{sql.WITH_CUSTOMERS}
        SELECT day::DATE AS as_of, count(customer_id) AS n_lines, count(DISTINCT customer_id) AS n_active
        FROM (SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))
              AS day FROM purchases)
        LEFT JOIN purchases ON invoice_date::DATE BETWEEN day::DATE - 89 AND day::DATE GROUP BY 1 ORDER BY 1"""
    exact = sql_as_pandas(data_dir, statement)
    actual = as_pandas(
        estimates.approx_active_customer_base(spark, data_dir)
    ).sort_values("as_of")
    assert list(zip(actual.as_of, actual.n_lines)) == list(
        zip(exact.as_of, exact.n_lines)
    )
    assert list(actual.active_estimate) == pytest.approx(list(exact.n_active), rel=0.05)


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(
    spark, tmp_path
):
    # Customer 0 has 30,000 invoices, and 60,000 other customers have one each.
    lines_df = spark.range(90_000).selectExpr(
        "string(id) AS invoice_no",
        "'' AS stock_code",
        "1 AS quantity",
        "1.000 AS unit_price",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % 2)) AS invoice_date",
        "if(id % 3 = 0, 0, id) AS customer_id",
    )

    def compute_estimates(df, directory):
        df.write.parquet(f"{directory}/invoice_lines.parquet")
        top_customer = (
            estimates.approx_rfm_distinct_counts(spark, directory)
            .where("customer_id = 0")
            .first()
        )
        max_active = (
            estimates.approx_active_customer_base(spark, directory)
            .agg(F.max("active_estimate"))
            .first()[0]
        )
        return (
            top_customer.frequency_estimate,
            top_customer.diversity_estimate,
            max_active,
        )

    baseline, with_duplicates = run_concurrently(
        lambda: compute_estimates(lines_df, f"{tmp_path}/once"),
        lambda: compute_estimates(
            lines_df.union(lines_df).repartition(3), f"{tmp_path}/twice"
        ),
    )
    assert baseline == with_duplicates == pytest.approx((30_000, 1, 60_001), rel=0.05)


def test_value_tiers_split_at_tertiles(spark, data_dir):
    tiers = as_pandas(estimates.approx_retail_value_tiers(spark, data_dir))
    assert len(tiers) == len(sql_as_pandas(data_dir, sql.RFM_TABLE))
    for low_cut, high_cut in set(zip(tiers.low_cut, tiers.high_cut)):
        assert_is_quantile(low_cut, tiers.monetary, 1 / 3)
        assert_is_quantile(high_cut, tiers.monetary, 2 / 3)
        conditions = [tiers.monetary <= low_cut, tiers.monetary <= high_cut]
        assert tiers.tier.eq(np.select(conditions, ["Low", "Mid"], "High")).all()


def test_lifetime_value_quantiles_per_country(spark, data_dir):
    statement = f"""{sql.WITH_CUSTOMER_CLV}
        SELECT unnest([coalesce(country, '(missing)'), '(all)']) AS place, clv FROM valued"""
    clv_by_country = dict(iter(sql_as_pandas(data_dir, statement).groupby("place").clv))
    actual = estimates.approx_clv_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len(clv_by_country)
    for country, percentile, n_customers, estimate in actual:
        assert n_customers == len(clv_by_country[country])
        assert_is_quantile(estimate, clv_by_country[country], percentile / 100)


def test_roc_auc_per_viewer_feature(spark, data_dir):
    viewers = sql_as_pandas(data_dir, f"{media_sql.WITH_LABELLED} FROM labelled")
    actual = approx_media_roc_auc(spark, data_dir).collect()
    assert len(actual) == 5
    for feature, n_positive, n_negative, estimate in actual:
        rows = viewers[np.isfinite(viewers[feature].astype(float))]
        assert (n_positive, n_negative) == (
            rows.label.eq(1).sum(),
            rows.label.eq(0).sum(),
        )
        assert estimate == (
            pytest.approx(pairwise_auc(rows[feature], rows.label), abs=0.002)
            if len(rows)
            else None
        )


def test_bootstrap_intervals_match_normal_approximation_and_are_deterministic(
    spark, data_dir
):
    actual, rerun = run_concurrently(
        *[lambda: sorted(experiment_lift_bootstrap(spark, data_dir).collect())] * 2
    )
    assert actual == rerun
    assert [row.outcome for row in actual] == ["conversion", "spend"]
    recipients = table(data_dir, "campaign_recipients")
    for outcome, n_treated, n_control, lift, ci_low, ci_high in actual:
        values = recipients[outcome][np.isfinite(recipients[outcome].astype(float))]
        treated = values[recipients.segment != "No E-Mail"]
        control = values[recipients.segment == "No E-Mail"]
        assert (n_treated, n_control) == (len(treated), len(control))
        if values.empty:
            assert lift is ci_low is ci_high is None
            continue
        std_error = np.hypot(treated.sem(), control.sem())
        assert lift == pytest.approx(treated.mean() - control.mean())
        assert (ci_low, ci_high) == pytest.approx(
            (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=0.8 * std_error
        )
