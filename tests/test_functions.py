"""Edge-case tests for column expressions, checked against hand-computed values."""

import csv
import io
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from holdfast.functions import csv_text, dates, labels, numbers, value
from tests.support import evaluate_expression, create_df

NAN, INF = float("nan"), float("inf")


def assert_evaluates_to(spark, expression, data_type, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, data_type, cases)))
        == cases
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    cases = {
        0.0: True,
        -1.7e308: True,
        None: False,
        NAN: False,
        INF: False,
        -INF: False,
    }
    assert_evaluates_to(spark, numbers.is_finite("x"), "double", cases)


def test_unparseable_amounts_default_to_zero(spark):
    unparseable = [
        " ",
        "abc",
        "NaN",
        "Infinity",
        "1,204.50",
        "$80.00",
        "1e999",
        "1d",
        "0x1p3",
        "5\n",
        None,
    ]
    cases = {" 12.5 ": 12.5, "1.2e+03": 1200.0, "-.5": -0.5, "7.": 7.0} | dict.fromkeys(
        unparseable, 0.0
    )
    assert_evaluates_to(spark, numbers.coerce_numeric("x"), "string", cases)


def test_parse_whole_accepts_only_exact_integers(spark):
    invalid = [
        "1.5",
        "1e-30",
        "1.00000000000000000001",
        "9223372036854775808",
        "1e99999999",
        "x",
        None,
    ]
    cases = {
        "17850.0": 17850,
        " +007 ": 7,
        "1.5e1": 15,
        "-0.0": 0,
        "9223372036854775807.000": 2**63 - 1,
    }
    assert_evaluates_to(
        spark, numbers.parse_whole("x"), "string", cases | dict.fromkeys(invalid)
    )


def test_prices_round_half_up_and_overflow_to_null(spark):
    cases = {
        "1.2345": Decimal("1.235"),
        "-1.2345": Decimal("-1.235"),
        "4e-4": Decimal(0),
        "1e15": None,
    }
    assert_evaluates_to(
        spark, numbers.parse_decimal("x", "decimal(18,3)"), "string", cases
    )


def test_binary_label_and_treatment_flag_match_exactly_and_treat_null_as_mismatch(
    spark,
):
    assert_evaluates_to(
        spark,
        labels.binary_label("x"),
        "string",
        {"Yes": 1, "yes": 0, "Yes ": 0, None: 0},
    )
    arms = {"No E-Mail": 0, "no e-mail": 1, "Mens E-Mail": 1, None: 1}
    assert_evaluates_to(spark, labels.treatment_flag("x", "No E-Mail"), "string", arms)


def test_normalize_label_ignores_case_and_unicode_whitespace(spark):
    cases = {
        " YES ": 1,
        "\tno": 0,
        "\u00a01\u2003": 1,
        "0": 0,
        "Y": None,
        "10": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, labels.normalize_label("x"), "string", cases)
    assert_evaluates_to(
        spark, labels.normalize_label("x"), "int", {1: 1, 0: 0, 2: None}
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_counts_full_days_in_any_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    # 2:30 on this date falls in New York's daylight saving time gap.
    start = lit("2025-03-09 02:30:00").cast("timestamp_ntz")
    cases = {
        datetime(2025, 3, 10, 2, 29): 0,
        datetime(2025, 3, 10, 2, 30): 1,
        datetime(2025, 3, 11, 1): 1,
    }
    assert_evaluates_to(spark, dates.elapsed_days(start, "x"), "timestamp_ntz", cases)


def test_lifetime_value_is_capped_by_horizon_and_null_for_missing_probability(spark):
    cases = {0.0: 240.0, 0.5: 240.0, 0.75: 160.0, 1.0: 120.0, None: None, NAN: None}
    assert_evaluates_to(spark, value.lifetime_value(lit(10.0), "x"), "double", cases)
    assert_evaluates_to(
        spark,
        value.expected_lifetime("x", horizon_months=60),
        "double",
        {0.1: 60.0, 0.25: 48.0},
    )


def test_monthly_value_uses_minimum_tenure_of_one_month(spark):
    assert_evaluates_to(
        spark,
        value.monthly_value(lit(300), "x"),
        "bigint",
        {10: 300.0, 45: 200.0, 60: 150.0},
    )


def test_risk_tiers_are_right_inclusive_and_exclude_zero_by_default(spark):
    low = "Low Risk"
    medium = "Medium Risk"
    high = "High Risk"
    cases = {
        0.0: None,
        0.3: low,
        0.31: medium,
        0.6: medium,
        0.61: high,
        1.0: high,
        None: None,
        NAN: None,
    }
    assert_evaluates_to(spark, value.risk_tier("x"), "double", cases)
    assert_evaluates_to(
        spark, value.risk_tier("x", include_lowest=True), "double", cases | {0.0: low}
    )


def test_tier_pairs_map_to_expected_actions(spark):
    pairs = [
        (v, r)
        for v in value.VALUE_TIERS
        for r in ("Low Risk", "Medium Risk", "High Risk", None)
    ]
    tiers_df = create_df(spark, "clv_tier string, risk_tier string", pairs)
    actual = tiers_df.withColumn(
        "cohort", value.action_cohort(value.recommend_action())
    ).collect()
    assert {(v, r): cohort for v, r, cohort in actual if cohort != "MONITOR"} == {
        ("High CLV", "High Risk"): "PRIORITIZE",
        ("High CLV", "Medium Risk"): "PRIORITIZE",
        ("High CLV", "Low Risk"): "REWARD",
        ("Low CLV", "High Risk"): "DO NOT INVEST",
    }


def test_long_csv_fields_and_records_do_not_overflow_stack(spark):
    record = ['a"\n' * 100_000, *["b"] * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(record)
    split_expr = transform(csv_text.split_records("x"), csv_text.split_fields)
    assert evaluate_expression(spark, split_expr, "string", [buffer.getvalue()]) == [
        [record]
    ]


RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\n\r\\é$', max_size=5), min_size=1, max_size=4), max_size=30
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    records=RECORDS_STRATEGY,
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_write_and_split_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    split_expr = transform(csv_text.split_records("x"), csv_text.split_fields)
    assert evaluate_expression(spark, split_expr, "string", [buffer.getvalue()]) == [
        records
    ]


def test_common_timestamp_formats_are_parsed_without_time_zone(spark, setting):
    # The 2:30 timestamp below falls in this zone's daylight saving time gap.
    setting("spark.sql.session.timeZone", "America/New_York")
    midnight = datetime(2025, 3, 9)
    timestamp = datetime(2025, 3, 9, 2, 30)
    valid = ["2025-03-09T02:30:00", "2025-03-09 02:30", " 2025-03-09 02:30:00.000000"]
    valid += ["3/9/2025 2:30", "03/09/2025 02:30:00"]
    invalid = [
        None,
        "",
        "2025",
        "2025-02-30",
        "2025-03-09T02:30:00Z",
        "2025-03-09 24:00",
        "13/1/2025 2:30",
        "today",
    ]
    cases = (
        dict.fromkeys(valid, timestamp)
        | dict.fromkeys(["2025-03-09", "3/9/2025"], midnight)
        | dict.fromkeys(invalid)
    )
    assert_evaluates_to(spark, dates.parse_timestamp("x"), "string", cases)

    day_first = {
        "09/03/2025 02:30": timestamp,
        "2025-03-09": midnight,
        "03/13/2025 02:30": None,
        "30/02/2025 02:30": None,
    }
    assert_evaluates_to(
        spark,
        dates.parse_timestamp("x", "dd/MM/yyyy HH:mm"),
        "string",
        day_first | {None: None, "": None},
    )
