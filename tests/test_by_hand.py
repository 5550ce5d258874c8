"""Boundary-case tests with expected rows calculated by hand from the business rules, independent of any program."""

from datetime import date, datetime, timedelta

import pytest

from holdfast.plans.experiment.effects import (
    experiment_lift_by_arm,
    experiment_randomization_check,
)
from holdfast.plans.experiment.targeting import uplift_gain_curve
from holdfast.plans.retail.customers import retail_rfm_table
from holdfast.plans.retail.history import (
    retail_cohort_retention,
    retail_inactivity_threshold_sweep,
)
from holdfast.plans.retail.models import retail_forward_churn_labels
from holdfast.plans.retail.value import retail_value_tier_migration
from holdfast.plans.subscription.updates import subscription_feature_drift
from holdfast.sources.layouts import (
    INVOICE_STREAM_SCHEMA,
    RECIPIENTS,
    SUBSCRIBERS,
    UPDATE_STREAM_SCHEMA,
)
from tests.support import assert_same_rows, create_df

SCHEMAS = {
    "invoice_lines": INVOICE_STREAM_SCHEMA,
    "campaign_recipients": RECIPIENTS.schema,
    "subscribers": SUBSCRIBERS.schema,
    "subscriber_updates": UPDATE_STREAM_SCHEMA,
}
# Each retail dataset built relative to this snapshot has its last valid sale one day earlier.
SNAPSHOT = datetime(2025, 12, 31, 12)
MINUTE = timedelta(minutes=1)
CONTROL = "No E-Mail"
MENS = "Mens E-Mail"
WOMENS = "Womens E-Mail"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of dicts. Omitted columns are null."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            columns = create_df(spark, SCHEMAS[name], []).columns
            df = create_df(
                spark,
                SCHEMAS[name],
                [[row.get(column) for column in columns] for row in rows],
            )
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return query(spark, str(tmp_path)).collect()

    return run_query


def days_ago(days):
    return SNAPSHOT - timedelta(days=days)


def make_invoice_line(customer_id, timestamp, price=10, **overrides):
    sale = {
        "customer_id": customer_id,
        "invoice_date": timestamp,
        "loaded_at": timestamp,
        "quantity": 1,
        "unit_price": price,
    }
    return sale | {"invoice_no": str(timestamp), "stock_code": "a"} | overrides


def make_recipients(columns, *rows):
    return [
        dict(zip(columns.split(), row), unit_id=unit_id)
        for unit_id, row in enumerate(rows, 1)
    ]


def test_rfm_table_handles_90_day_churn_boundary_and_country_ties(run):
    lines = [
        make_invoice_line(1, days_ago(1), quantity=3, country="b"),
        make_invoice_line(1, days_ago(1), stock_code="A", country="Z"),
        *[make_invoice_line(1, days_ago(10), stock_code="a ")] * 2,
        make_invoice_line(2, days_ago(91) + MINUTE),
        make_invoice_line(3, days_ago(91), invoice_no="c1"),
        make_invoice_line(4, days_ago(5), invoice_no=None, stock_code=None),
        make_invoice_line(5, days_ago(-9), invoice_no="C1"),
        make_invoice_line(None, days_ago(-9)),
        make_invoice_line(1, days_ago(-9), price=0),
    ]
    expected = [
        (1, 1, 2, 60.0, days_ago(10), 3, "Z", 10, 30.0, 0),
        (2, 90, 1, 10.0, days_ago(91) + MINUTE, 1, None, 90, 10.0, 0),
        (3, 91, 1, 10.0, days_ago(91), 1, None, 91, 10.0, 1),
        (4, 5, 0, 10.0, days_ago(5), 0, None, 5, None, 0),
    ]
    assert_same_rows(run(retail_rfm_table, invoice_lines=lines), expected)


def test_invoice_line_at_cutoff_counts_toward_label_not_features(run):
    lines = [
        make_invoice_line(1, days_ago(180) - MINUTE),
        make_invoice_line(1, days_ago(180), 5),
        make_invoice_line(2, days_ago(200)),
        make_invoice_line(2, days_ago(90)),
        make_invoice_line(3, days_ago(1)),
    ]
    expected = [
        (1, days_ago(180), 0, 0, 1, 1, 10.0, 0),
        (1, days_ago(90), 90, 90, 2, 1, 15.0, 1),
        (2, days_ago(180), 20, 20, 1, 1, 10.0, 1),
        (2, days_ago(90), 110, 110, 1, 1, 10.0, 0),
    ]
    assert_same_rows(run(retail_forward_churn_labels, invoice_lines=lines), expected)


def test_cohorts_use_calendar_months_and_include_inactive_months(run):
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    lines = [
        make_invoice_line(1, datetime(2024, 11, 30, 23, 59)),
        make_invoice_line(1, datetime(2025, 1, 1), 6),
        make_invoice_line(2, datetime(2024, 11, 1), 20),
        make_invoice_line(3, datetime(2024, 12, 1), 7),
    ]
    expected = [
        (november, 0, 2, 2, 1.0, 30.0, 15.0),
        (november, 1, 2, 0, 0.0, 0.0, 15.0),
        (november, 2, 2, 1, 0.5, 6.0, 18.0),
        (december, 0, 1, 1, 1.0, 7.0, 7.0),
        (december, 1, 1, 0, 0.0, 0.0, 7.0),
    ]
    assert_same_rows(run(retail_cohort_retention, invoice_lines=lines), expected)


def test_inactivity_counts_only_when_it_exceeds_threshold(run):
    purchase_times = {
        1: [days_ago(1), days_ago(32), days_ago(93), days_ago(93)],
        2: [days_ago(60), days_ago(91) + MINUTE],
        3: [days_ago(121)],
    }
    lines = [
        make_invoice_line(customer_id, timestamp)
        for customer_id, timestamps in purchase_times.items()
        for timestamp in timestamps
    ]
    expected = [
        (30, 3, 2, 2 / 3, 2, 1),
        (60, 3, 1, 1 / 3, 1, 1),
        (90, 3, 1, 1 / 3, 0, 0),
        (120, 3, 1, 1 / 3, 0, 0),
        (180, 3, 0, 0.0, 0, 0),
    ]
    assert_same_rows(
        run(retail_inactivity_threshold_sweep, invoice_lines=lines), expected
    )


def test_tier_migration_treats_first_sale_at_previous_snapshot_as_new(run):
    # Monthly spend was 40, 40, 80 for customers 1-3. It is now 110, 10, 20, 30, 5 for 1-5, giving tier sizes 2, 1, 2.
    lines = [
        make_invoice_line(1, days_ago(120), 40),
        make_invoice_line(2, days_ago(120), 40),
        make_invoice_line(3, days_ago(120), 80),
    ]
    lines += [
        make_invoice_line(1, days_ago(1), 400),
        make_invoice_line(4, days_ago(90), 90),
        make_invoice_line(5, days_ago(2), 5),
    ]
    expected = [
        ("Low", "High", 1, 0),
        ("Mid", "Low", 1, 1),
        ("High", "Mid", 1, 1),
        ("New", "High", 1, 0),
    ]
    assert_same_rows(
        run(retail_value_tier_migration, invoice_lines=lines),
        [*expected, ("New", "Low", 1, 0)],
    )


def test_gain_curve_rounds_depths_down_and_excludes_single_arm_cells(run):
    # "Sure" converts in both arms, "Swayed" converts only when treated, and "Lone" has no control rows.
    rows = [
        ("Sure", MENS, 1),
        ("Sure", CONTROL, 1),
        ("Swayed", None, 1),
        ("Swayed", CONTROL, 0),
        ("Lone", MENS, 1),
    ]
    recipients = make_recipients(
        "channel segment conversion", *rows, ("Sure", MENS, None)
    )
    curve = {
        tuple(row[:2]): tuple(row[2:])
        for row in run(uplift_gain_curve, campaign_recipients=recipients)
    }
    assert len(curve) == 200
    assert curve["uplift", 24] == (0, 0, None, None)
    assert curve["uplift", 25] == curve["uplift", 49] == (1, 0, None, None)
    assert (curve["uplift", 50], curve["response", 50]) == (
        (1, 1, 1.0, 2.0),
        (1, 1, 0.0, 0.0),
    )
    assert (curve["uplift", 99], curve["response", 99]) == (
        (2, 1, 1.0, 3.0),
        (2, 1, 0.0, 0.0),
    )
    assert curve["uplift", 100] == curve["response", 100] == (2, 2, 0.5, 2.0)


def test_lift_by_arm_requires_exact_arm_names_finite_outcomes_and_two_rows_for_standard_error(
    run,
):
    rows = [
        (CONTROL, 0, 0, 0.0),
        (CONTROL, 0, 0, 6.0),
        (MENS, 1, 0, 10.0),
        (MENS, 1, 1, 18.0),
    ]
    rows += [
        (WOMENS, 1, None, float("nan")),
        ("no e-mail", 1, 1, 99.0),
        (None, 1, 1, 99.0),
    ]
    expected = [
        (MENS, "visit", 2, 2, 1.0, 0.0, 1.0, 0.0),
        (MENS, "conversion", 2, 2, 0.5, 0.0, 0.5, 0.5),
        (MENS, "spend", 2, 2, 14.0, 3.0, 11.0, 5.0),
        (WOMENS, "visit", 1, 2, 1.0, 0.0, 1.0, None),
        (WOMENS, "conversion", 0, 2, None, 0.0, None, None),
        (WOMENS, "spend", 0, 2, None, 3.0, None, None),
    ]
    recipients = make_recipients("segment visit conversion spend", *rows)
    assert_same_rows(
        run(experiment_lift_by_arm, campaign_recipients=recipients), expected
    )


def test_randomization_check_counts_null_arm_as_treated_and_null_level_as_zero(run):
    rows = [
        (MENS, 4, 1, float("nan"), "Web"),
        (None, 6, 1, None, None),
        (CONTROL, 1, 1, 8.0, "Web"),
    ]
    recipients = make_recipients(
        "segment recency mens history channel", *rows, (CONTROL, 3, 1, None, "web")
    )
    expected = [
        ("recency", 5.0, 2.0, 3.0),
        ("history", None, 8.0, None),
        ("mens", 1.0, 1.0, None),
        ("womens", None, None, None),
        ("newbie", None, None, None),
        ("channel_Web", 0.5, 0.5, 0.0),
        ("channel_web", 0.0, 0.5, -(2**0.5)),
    ]
    assert_same_rows(
        run(experiment_randomization_check, campaign_recipients=recipients), expected
    )


def test_drift_uses_latest_update_per_customer_and_counts_null_as_level_but_not_as_new(
    run,
):
    baseline = [
        {"customer_id": str(n), "contract": contract, "gender": "F"}
        for n, contract in enumerate("AAAB")
    ]
    versions = [
        (9, 1, "x", "Old"),
        (1, 2, "x", "Tied"),
        (2, 2, "x", "A"),
        (3, 1, "y", "a"),
        (3, 1, "y", "a"),
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": datetime(2025, 7, day),
            "customer_id": customer_id,
            "contract": contract,
        }
        for update_id, day, customer_id, contract in [*versions, (4, 1, None, "Lost")]
    ]
    drift = {
        row[0]: row[1:]
        for row in run(
            subscription_feature_drift, subscribers=baseline, subscriber_updates=updates
        )
    }
    assert (drift.pop("contract"), drift.pop("gender")) == ((0.5, 1, 1), (1.0, 0, 0))
    assert list(drift.values()) == [(0.0, 0, 0)] * 13
