"""DuckDB SQL equivalents of the exact cross-business queries, written for clarity rather than scale."""

from holdfast.plans.experiment import sql as experiment
from holdfast.plans.media import sql as media
from holdfast.plans.retail import sql as retail
from holdfast.plans.subscription import sql as subscription

CHURN_OVERVIEW = f"""{retail.WITH_CUSTOMERS}, everyone AS (
    SELECT 'subscription' AS business, {subscription.LABEL} AS label, monthly_charges AS worth FROM subscribers
    UNION ALL SELECT 'media', {media.LABEL}, monthly_fee FROM viewers WHERE {media.LABEL} IS NOT NULL
    UNION ALL SELECT 'retail', label, monthly_value FROM customers
)
SELECT business, count(label) AS n_customers, avg(label) AS churn_rate,
       coalesce(sum(worth) FILTER (isfinite(worth)), 0) AS value_total,
       coalesce(sum(worth) FILTER (isfinite(worth) AND label = 1), 0) AS value_lost,
       median(worth) FILTER (isfinite(worth)) AS value_median
FROM (VALUES ('subscription'), ('media'), ('retail')) AS businesses(business)
LEFT JOIN everyone USING (business) GROUP BY business"""

MODEL_INPUT_CHECKS = f"""{retail.WITH_CUSTOMERS}, everyone AS (
    SELECT 'subscription' AS dataset, {subscription.IS_COMPLETE} AS usable, {subscription.LABEL} AS label
    FROM subscribers
    UNION ALL SELECT 'media', {media.HAS_FEATURES} AND {media.LABEL} IS NOT NULL, {media.LABEL} FROM viewers
    UNION ALL SELECT 'retail', frequency > 0, label FROM customers
    UNION ALL SELECT CASE {experiment.TREATMENT} WHEN 1 THEN 'uplift_treated' ELSE 'uplift_control' END,
                     {experiment.IS_COMPLETE}, conversion FROM campaign_recipients
)
SELECT dataset, count(usable) AS n_rows, count(*) FILTER (usable) AS n_usable,
       count(*) FILTER (usable AND label = 1) AS n_positive,
       count(*) FILTER (usable AND label = 0) AS n_negative,
       CASE WHEN n_usable < 4 THEN 'too_few_rows' WHEN n_positive = 0 OR n_negative = 0 THEN 'one_class'
            ELSE 'ready' END AS verdict
FROM (VALUES ('subscription'), ('media'), ('retail'), ('uplift_control'), ('uplift_treated')) AS d(dataset)
LEFT JOIN everyone USING (dataset) GROUP BY dataset"""
