"""DuckDB SQL expressions for rules shared across business domains."""


def expected_months_sql(horizon: str = "24") -> str:
    """Return SQL for a customer's expected lifetime in months given ``churn_prob``, capped at ``horizon``."""
    return f"CASE WHEN churn_prob = 0 THEN {horizon} WHEN churn_prob > 0 THEN least({horizon}, 12 / churn_prob) END"


def tercile_sql(order_by: str, low: str, mid: str, high: str) -> str:
    """Return SQL that labels each row with its tercile when ranked by ``order_by``."""
    position = f"3 * (row_number() OVER (ORDER BY {order_by}) - 1)"
    return f"""CASE WHEN {position} <= count(*) OVER () - 1 THEN {low}
                    WHEN {position} <= 2 * (count(*) OVER () - 1) THEN {mid} ELSE {high} END"""


EXPECTED_MONTHS = expected_months_sql()
CLV_TIER = tercile_sql(
    "round(clv, 6), customer_id", "'Low CLV'", "'Mid CLV'", "'High CLV'"
)
RISK_TIER = """CASE WHEN churn_prob = 0 THEN NULL WHEN churn_prob <= 0.3::DOUBLE THEN 'Low Risk'
                    WHEN churn_prob <= 0.6::DOUBLE THEN 'Medium Risk' ELSE 'High Risk' END"""
ACTION = """CASE
    WHEN clv_tier = 'High CLV' AND risk_tier IN ('Medium Risk', 'High Risk')
        THEN 'PRIORITIZE: proactive retention offer'
    WHEN clv_tier = 'High CLV' AND risk_tier = 'Low Risk'
        THEN 'REWARD: early access / loyalty perks (already staying)'
    WHEN clv_tier = 'Low CLV' AND risk_tier = 'High Risk'
        THEN 'DO NOT INVEST: low value, unlikely to be saved profitably'
    ELSE 'MONITOR: no action needed yet' END"""
