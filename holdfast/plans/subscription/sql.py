"""DuckDB SQL equivalents of the exact subscription queries, written for clarity rather than scale."""

from holdfast.plans.sql import (
    ACTION,
    CLV_TIER,
    EXPECTED_MONTHS,
    RISK_TIER,
    expected_months_sql,
)
from holdfast.plans.subscription.customers import CATEGORICAL_COLUMNS, SERVICE_COLUMNS
from holdfast.sources.layouts import SUBSCRIBERS

LABEL = "coalesce(churn = 'Yes', false)::INT"
IS_COMPLETE = "coalesce(senior_citizen IS NOT NULL AND tenure IS NOT NULL AND isfinite(monthly_charges), false)"

LATEST_UPDATES = """
SELECT * FROM subscriber_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1"""

WITH_CLEANED = rf"""
WITH parsed AS (
    SELECT *, coalesce(regexp_full_match(total_charges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                       AND isfinite(try_cast(total_charges AS DOUBLE)), false) AS readable
    FROM subscribers
), cleaned AS (
    SELECT * REPLACE (CASE WHEN readable THEN total_charges::DOUBLE ELSE 0 END AS total_charges),
           NOT readable AS total_was_filled, {LABEL} AS label,
           {" + ".join(f"coalesce({service} = 'Yes', false)::INT" for service in SERVICE_COLUMNS)} AS service_count
    FROM parsed
), complete AS (
    SELECT * FROM cleaned WHERE {IS_COMPLETE}
)"""

_WITH_ACTIONS = f"""
WITH with_peers AS (
    SELECT customer_id, monthly_charges, sum({LABEL}) OVER peers AS peers_churned, count(*) OVER peers AS n_peers,
           sum({LABEL}) OVER peers / count(*) OVER peers AS churn_prob
    FROM subscribers WHERE tenure IS NOT NULL AND isfinite(monthly_charges)
    WINDOW peers AS (PARTITION BY contract, internet_service, payment_method, floor(tenure / 12))
), valued AS (
    SELECT *, {EXPECTED_MONTHS} AS expected_months, monthly_charges * {EXPECTED_MONTHS} AS clv FROM with_peers
), tiered AS (
    SELECT customer_id, churn_prob, clv, {CLV_TIER} AS clv_tier, {RISK_TIER} AS risk_tier FROM valued
)"""


def _unpivot_categories_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name} AS level, churn, monthly_charges FROM {table}"
        for name in CATEGORICAL_COLUMNS
    )


CLEAN = f"""{WITH_CLEANED}
SELECT customer_id, total_charges, total_was_filled, service_count, label FROM cleaned"""

_Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z_{name}"""
    for name in ("tenure", "service_count", "monthly_charges", "total_charges")
)
STANDARDIZED_FEATURES = f"{WITH_CLEANED} SELECT customer_id, {_Z_SCORES} FROM complete"

CHURN_BY_LEVEL = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, level)::INT AS rate_rank
FROM (
    SELECT feature, coalesce(level, '(missing)') AS level, count(*) AS n_customers,
           sum({LABEL})::BIGINT AS n_churned, sum({LABEL}) / count(*) AS churn_rate,
           coalesce(sum(monthly_charges) FILTER (churn = 'Yes' AND isfinite(monthly_charges)), 0) AS fees_lost
    FROM ({_unpivot_categories_sql("subscribers")}) GROUP BY 1, 2
)"""

CLV = f"""{_WITH_ACTIONS}
SELECT customer_id, churn_prob, expected_months, clv FROM subscribers LEFT JOIN valued USING (customer_id)"""

PRIORITY_ACTIONS = f"{_WITH_ACTIONS} SELECT *, {ACTION} AS action FROM tiered"

ACTION_COUNTS = f"""{_WITH_ACTIONS}, both_ways AS (
    SELECT false AS zero_is_low_risk, clv, clv_tier, risk_tier FROM tiered
    UNION ALL SELECT true, clv, clv_tier, coalesce(risk_tier, 'Low Risk') FROM tiered
)
SELECT *, row_number() OVER (PARTITION BY zero_is_low_risk ORDER BY n_customers DESC, action)::INT AS size_rank
FROM (SELECT zero_is_low_risk, {ACTION} AS action, count(*) AS n_customers, sum(clv) AS clv_total
      FROM both_ways GROUP BY 1, 2)"""

CLV_BY_HORIZON = f"""{_WITH_ACTIONS}
SELECT horizon_months, count(worth) AS n_customers,
       count(*) FILTER (peers_churned * horizon_months <= 12 * n_peers) AS n_capped,
       avg(worth) AS clv_mean, median(worth) AS clv_median, sum(worth) AS clv_total
FROM (SELECT *, monthly_charges * {expected_months_sql("horizon_months")} AS worth
      FROM (VALUES (12), (24), (36), (60)) AS horizons(horizon_months) LEFT JOIN with_peers ON true)
GROUP BY horizon_months"""

FEATURE_DRIFT = f"""
WITH recent AS ({LATEST_UPDATES}), counts AS (
    SELECT feature, level, count(*) FILTER (NOT is_recent) AS n_base, count(*) FILTER (is_recent) AS n_recent
    FROM (SELECT *, false AS is_recent FROM ({_unpivot_categories_sql("subscribers")})
          UNION ALL SELECT *, true FROM ({_unpivot_categories_sql("recent")}))
    GROUP BY 1, 2
)
SELECT feature,
       sum(abs(n_base / nullif((SELECT count(*) FROM subscribers), 0)
               - n_recent / nullif((SELECT count(*) FROM recent), 0))) / 2 AS distance,
       count(level) FILTER (n_base = 0) AS n_new_levels,
       coalesce(sum(n_recent) FILTER (n_base = 0 AND level IS NOT NULL), 0)::BIGINT AS n_rows_new_level
FROM (SELECT unnest({list(CATEGORICAL_COLUMNS)}) AS feature) LEFT JOIN counts USING (feature) GROUP BY feature"""

_ROW = ", ".join(SUBSCRIBERS.names[1:])
MERGED_SUBSCRIBERS = f"""
WITH recent AS ({LATEST_UPDATES})
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM subscribers) THEN 'updated' ELSE 'inserted' END
       AS origin, update_id, changed_at, {_ROW}
FROM recent
UNION ALL
SELECT customer_id, 'kept', NULL, NULL, {_ROW}
FROM subscribers WHERE customer_id NOT IN (SELECT customer_id FROM recent)"""
