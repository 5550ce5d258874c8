"""DuckDB SQL equivalents of the exact media queries, written for clarity rather than scale."""

from holdfast.plans.media.customers import MEDIA
from holdfast.plans.sql import ACTION, CLV_TIER, EXPECTED_MONTHS, RISK_TIER

_NUMERIC = MEDIA.features.numeric
_CATEGORICAL = MEDIA.features.categorical
_NORMALIZED_LABEL = r"lower(regexp_replace(churned, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g'))"

LABEL = f"CASE WHEN {_NORMALIZED_LABEL} IN ('yes', '1') THEN 1 WHEN {_NORMALIZED_LABEL} IN ('no', '0') THEN 0 END"
HAS_FEATURES = (
    f"coalesce({' AND '.join(f'isfinite({name}::DOUBLE)' for name in _NUMERIC)}, false)"
)
WITH_LABELLED = f"WITH labelled AS (SELECT *, {LABEL} AS label FROM viewers WHERE {LABEL} IS NOT NULL)"

_WITH_CLV = f"""{WITH_LABELLED}, with_peers AS (
    SELECT *, sum(label) OVER peers / count(*) OVER peers AS churn_prob
    FROM labelled WHERE isfinite(monthly_fee) WINDOW peers AS (PARTITION BY subscription_type, last_login_days)
), valued AS (
    SELECT *, monthly_fee * {EXPECTED_MONTHS} AS clv FROM with_peers
)"""

CLEAN_LABELS = f"""
SELECT customer_id, {LABEL} AS label,
       CASE WHEN coalesce({_NORMALIZED_LABEL}, '') = '' THEN 'missing_label' WHEN {LABEL} IS NULL THEN 'bad_label'
            WHEN NOT {HAS_FEATURES} THEN 'missing_feature' ELSE 'ok' END AS status
FROM viewers"""

CHURN_BY_PLAN = f"""{WITH_LABELLED}
SELECT subscription_type, count(*) AS n_customers, sum(label)::BIGINT AS n_churned,
       sum(label) / count(*) AS churn_rate,
       row_number() OVER (ORDER BY sum(label) / count(*) DESC, subscription_type)::INT AS rate_rank
FROM labelled WHERE subscription_type IS NOT NULL GROUP BY subscription_type"""

_NUMERIC_ENTRIES = " UNION ALL ".join(
    f"SELECT customer_id, '{name}' AS feature, {i} AS feature_index, {name}::DOUBLE AS value FROM usable"
    for i, name in enumerate(_NUMERIC)
)
_LEVELS = " UNION ALL ".join(
    f"""SELECT customer_id, '{name}_' || {name} AS feature, {i} AS column_no,
               dense_rank() OVER (ORDER BY {name}) AS level_no FROM usable WHERE {name} IS NOT NULL"""
    for i, name in enumerate(_CATEGORICAL)
)
ENCODED_FEATURES = f"""
WITH usable AS (SELECT * FROM viewers WHERE {HAS_FEATURES})
{_NUMERIC_ENTRIES} UNION ALL
SELECT customer_id, feature, (4 + dense_rank() OVER (ORDER BY column_no, level_no))::INT, 1
FROM ({_LEVELS}) WHERE level_no > 1"""

INACTIVITY_RULE_CLASS_REPORT = f"""{WITH_LABELLED}, counts AS (
    SELECT threshold_days, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER ((last_login_days > threshold_days)::INT = class) AS claimed,
           count(*) FILTER ((last_login_days > threshold_days)::INT = class AND label = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM (VALUES (14), (30), (60), (90)) AS rules(threshold_days))
    LEFT JOIN labelled ON last_login_days IS NOT NULL GROUP BY 1, 2
), classes AS (
    SELECT *, coalesce(hits / nullif(claimed, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(sum(hits) OVER same / nullif(sum(support) OVER same, 0), 0) AS accuracy
    FROM counts WINDOW same AS (PARTITION BY threshold_days)
)
SELECT threshold_days, class::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, support, accuracy
FROM classes
UNION ALL
SELECT threshold_days, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY 1
UNION ALL
SELECT threshold_days, 'weighted avg', coalesce(sum(p * support) / nullif(sum(support), 0), 0),
       coalesce(sum(r * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY 1"""

PRIORITY_GRID = f"""{_WITH_CLV}
SELECT clv_tier, coalesce(risk_tier, 'No tier') AS risk_tier, split_part({ACTION}, ':', 1) AS cohort,
       count(*) AS n_customers, sum(clv) AS clv_total
FROM (SELECT clv, {CLV_TIER} AS clv_tier, {RISK_TIER} AS risk_tier FROM valued) GROUP BY 1, 2, 3"""

EXPORTED_CUSTOMERS = f"""{_WITH_CLV}
SELECT nullif(customer_id, '') AS customer_id, age, nullif(region, '') AS region, nullif(device, '') AS device,
       nullif(favorite_genre, '') AS favorite_genre, churned, monthly_fee, churn_prob, clv
FROM valued"""
