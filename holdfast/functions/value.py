"""Business rules for deriving lifetime value, risk tier and retention action from churn probability."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    substring_index,
    try_divide,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column, first_match
from holdfast.functions.numbers import is_finite

HORIZON_MONTHS = 24
MONTHS_PER_YEAR = 12
DAYS_PER_MONTH = 30

# Tier and action labels shown in reports, and the upper bounds of the low and medium risk tiers.
LOW_CLV = "Low CLV"
MID_CLV = "Mid CLV"
HIGH_CLV = "High CLV"
VALUE_TIERS = (LOW_CLV, MID_CLV, HIGH_CLV)
LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
NO_TIER = "No tier"
RISK_EDGES = (0.3, 0.6)
PRIORITIZE = "PRIORITIZE: proactive retention offer"
REWARD = "REWARD: early access / loyalty perks (already staying)"
DO_NOT_INVEST = "DO NOT INVEST: low value, unlikely to be saved profitably"
MONITOR = "MONITOR: no action needed yet"


def expected_lifetime(
    churn_prob: ColumnOrName, horizon_months: Column | int = HORIZON_MONTHS
) -> Column:
    """Estimate customer lifetime in months, treating the probability as an annual churn rate.

    The estimate is capped at ``horizon_months``, even at probability 0. A null or non-finite probability returns null.
    """
    uncapped = try_divide(lit(MONTHS_PER_YEAR), churn_prob)
    return when(is_finite(churn_prob), least(lit(horizon_months), uncapped))


def monthly_value(
    spend: ColumnOrName = "monetary", tenure_days: ColumnOrName = "tenure_days"
) -> Column:
    """Compute average monthly spend for customers without a recurring fee, using a minimum tenure of one month."""
    months = greatest(as_column(tenure_days) / DAYS_PER_MONTH, lit(1.0))
    return as_column(spend).cast("double") / months


def lifetime_value(
    monthly_revenue: ColumnOrName,
    churn_prob: ColumnOrName = "churn_prob",
    horizon_months: Column | int = HORIZON_MONTHS,
) -> Column:
    """Compute customer lifetime value (CLV): monthly revenue times expected lifetime, without discounting or margin."""
    return as_column(monthly_revenue) * expected_lifetime(churn_prob, horizon_months)


def risk_tier(
    churn_prob: ColumnOrName = "churn_prob",
    edges: tuple[float, float] = RISK_EDGES,
    include_lowest: Column | bool = False,
) -> Column:
    """Assign a risk tier. Lower bounds are exclusive, so probability 0 has no tier unless ``include_lowest`` is set."""
    churn_prob = as_column(churn_prob)
    low, medium = edges
    tiers = {
        LOW_RISK: churn_prob <= low,
        MEDIUM_RISK: churn_prob <= medium,
        HIGH_RISK: churn_prob <= 1,
    }
    return when(
        (churn_prob > 0) | (lit(include_lowest) & (churn_prob == 0)), first_match(tiers)
    )


def recommend_action(
    value: ColumnOrName = "clv_tier", risk: ColumnOrName = "risk_tier"
) -> Column:
    """Return the retention action for a value tier and risk tier, defaulting to ``MONITOR``."""
    value, risk = as_column(value), as_column(risk)
    rules = {
        PRIORITIZE: (value == HIGH_CLV) & risk.isin(MEDIUM_RISK, HIGH_RISK),
        REWARD: (value == HIGH_CLV) & (risk == LOW_RISK),
        DO_NOT_INVEST: (value == LOW_CLV) & (risk == HIGH_RISK),
    }
    return first_match(rules, otherwise=MONITOR)


def action_cohort(action: ColumnOrName = "action") -> Column:
    """Extract the short name of an action, such as ``PRIORITIZE``."""
    return substring_index(action, ":", 1)
