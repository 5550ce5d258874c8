"""DuckDB SQL equivalents of the retail queries with exact results, written for clarity rather than scale."""

from holdfast.plans.sql import CLV_TIER, EXPECTED_MONTHS, tercile_sql

IS_PURCHASE = """coalesce(customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND (invoice_no IS NULL OR NOT starts_with(invoice_no, 'C')), false)"""
LINE_TOTAL = "quantity * unit_price::DECIMAL(19, 3)"

WITH_CUSTOMERS = f"""
WITH purchases AS (
    SELECT *, {LINE_TOTAL} AS total_price FROM invoice_lines WHERE {IS_PURCHASE}
), snapshot AS (
    SELECT max(invoice_date) + INTERVAL 1 DAY AS instant FROM purchases
), homes AS (
    SELECT customer_id, country FROM purchases WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
), totals AS (
    SELECT customer_id,
           date_sub('day', max(invoice_date), (SELECT instant FROM snapshot)) AS recency,
           date_sub('day', min(invoice_date), (SELECT instant FROM snapshot)) AS tenure_days,
           min(invoice_date) AS first_purchase,
           count(DISTINCT invoice_no) AS frequency,
           count(DISTINCT stock_code) AS product_diversity,
           sum(total_price) AS spend
    FROM purchases GROUP BY customer_id
), customers AS (
    SELECT *, spend::DOUBLE AS monetary, (recency > 90)::INT AS label,
           spend::DOUBLE / greatest(tenure_days / 30, 1) AS monthly_value
    FROM totals LEFT JOIN homes USING (customer_id)
)"""

WITH_CUSTOMER_CLV = f"""{WITH_CUSTOMERS}, with_peers AS (
    SELECT *, sum(label) OVER peers / count(*) OVER peers AS churn_prob
    FROM customers WINDOW peers AS (PARTITION BY frequency)
), valued AS (
    SELECT *, {EXPECTED_MONTHS} AS expected_months, monthly_value * {EXPECTED_MONTHS} AS clv FROM with_peers
)"""

CLEAN_LINES = f"""{WITH_CUSTOMERS}
SELECT invoice_no, stock_code, quantity, invoice_date, unit_price, customer_id, country,
       total_price::DECIMAL(29, 3) AS total_price
FROM purchases"""

CLEANING_AUDIT = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN starts_with(invoice_no, 'C') THEN 'cancellation'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price' ELSE 'kept' END AS outcome,
       count(*) AS n_lines,
       count(DISTINCT invoice_no) AS n_invoices,
       coalesce(sum({LINE_TOTAL}), 0)::DOUBLE AS amount,
       count(*) - count(DISTINCT row(invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                                     customer_id, country)) AS n_repeats
FROM invoice_lines GROUP BY 1, 2"""

CANCELLATION_EXPOSURE = f"""{WITH_CUSTOMERS}, cancellations AS (
    SELECT customer_id, count(DISTINCT invoice_no) AS n_cancellations, sum(abs({LINE_TOTAL})) AS cancelled
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND starts_with(invoice_no, 'C') AND quantity <> 0 AND unit_price > 0
    GROUP BY customer_id
)
SELECT customer_id, n_cancellations, cancelled::DOUBLE AS cancelled_amount,
       coalesce(spend, 0)::DOUBLE AS monetary, (coalesce(spend, 0) - cancelled)::DOUBLE AS net_spend,
       cancelled::DOUBLE / spend::DOUBLE AS cancelled_share
FROM cancellations LEFT JOIN totals USING (customer_id)"""

RFM_TABLE = f"""{WITH_CUSTOMERS}
SELECT customer_id, recency, frequency, monetary, first_purchase, product_diversity, country, tenure_days,
       monetary / nullif(frequency, 0) AS avg_order_value, label
FROM customers"""

CUSTOMER_LEDGER = f"""{WITH_CUSTOMERS}, arrivals AS (
    SELECT customer_id, max(invoice_date) AS last_purchase,
           date_trunc('quarter', max(loaded_at))::DATE AS last_load
    FROM purchases GROUP BY customer_id
)
SELECT customer_id, first_purchase, last_purchase, frequency, product_diversity, monetary, recency, label,
       last_load
FROM customers JOIN arrivals USING (customer_id)"""

CHURN_BY_TOP_COUNTRY = f"""{WITH_CUSTOMERS}, common AS (
    SELECT country FROM homes GROUP BY country ORDER BY count(*) DESC, country LIMIT 8
), folded AS (
    SELECT CASE WHEN country IN (SELECT country FROM common) THEN country ELSE 'Other' END AS country, label
    FROM customers
), largest AS (
    SELECT country, count(*) AS n_customers, sum(label) / count(*) AS churn_rate
    FROM folded GROUP BY country ORDER BY n_customers DESC, country LIMIT 5
)
SELECT *, row_number() OVER (ORDER BY churn_rate DESC, country)::INT AS rate_rank FROM largest"""

RFM_TIERS = f"""{WITH_CUSTOMERS}
SELECT customer_id,
       row_number() OVER (ORDER BY recency DESC, customer_id) AS r_rank,
       row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
       row_number() OVER (ORDER BY spend, customer_id) AS m_rank,
       {tercile_sql("recency DESC, customer_id", "1", "2", "3")} AS r_tier,
       {tercile_sql("frequency, customer_id", "1", "2", "3")} AS f_tier,
       {tercile_sql("spend, customer_id", "1", "2", "3")} AS m_tier
FROM customers"""

REVENUE_CONCENTRATION = f"""{WITH_CUSTOMERS}, ranked AS (
    SELECT spend, label, row_number() OVER (ORDER BY spend DESC, customer_id) AS place, count(*) OVER () AS n
    FROM customers
)
SELECT top_percent, count(place) AS n_customers, coalesce(sum(spend), 0)::DOUBLE AS revenue,
       coalesce(sum(spend)::DOUBLE / (SELECT sum(spend) FROM ranked)::DOUBLE, 0) AS revenue_share,
       min(spend)::DOUBLE AS min_spend, count(*) FILTER (label = 1) AS n_churned
FROM (VALUES (1), (10), (20), (50), (100)) AS tops(top_percent)
LEFT JOIN ranked ON place <= n * top_percent // 100
GROUP BY top_percent"""

CLV = f"""{WITH_CUSTOMER_CLV}
SELECT customer_id, churn_prob, monthly_value, expected_months, clv FROM valued"""

LAPSED_CUSTOMER_VALUE = f"""{WITH_CUSTOMERS}
SELECT customer_id, recency, tenure_days, monetary, monthly_value,
       row_number() OVER (ORDER BY round(monthly_value, 6) DESC, customer_id) AS winback_rank
FROM customers WHERE recency > 90"""

RETENTION_OFFER_LIST = f"""{WITH_CUSTOMER_CLV}, tiered AS (SELECT *, {CLV_TIER} AS clv_tier FROM valued)
SELECT customer_id, country, recency, churn_prob, clv,
       row_number() OVER (ORDER BY round(clv, 6) DESC, customer_id) AS offer_rank
FROM tiered WHERE clv_tier = 'High CLV' AND churn_prob > 0.3::DOUBLE"""

_VALUE_TIER = tercile_sql(
    "round(monthly_value, 6), customer_id", "'Low'", "'Mid'", "'High'"
)
VALUE_TIER_MIGRATION = f"""{WITH_CUSTOMERS}, earlier AS (
    SELECT customer_id, sum(total_price)::DOUBLE
           / greatest(date_sub('day', min(invoice_date), instant - INTERVAL 90 DAY) / 30, 1) AS monthly_value
    FROM purchases JOIN snapshot ON invoice_date < instant - INTERVAL 90 DAY GROUP BY customer_id, instant
)
SELECT coalesce(was, 'New') AS from_tier, to_tier, count(*) AS n_customers, sum(label)::BIGINT AS n_churned
FROM (SELECT customer_id, label, {_VALUE_TIER} AS to_tier FROM customers)
LEFT JOIN (SELECT customer_id, {_VALUE_TIER} AS was FROM earlier) USING (customer_id)
GROUP BY 1, 2"""

_BEHAVIOUR_BEFORE = """
       date_sub('day', max(invoice_date), {0}) AS recency,
       date_sub('day', min(invoice_date), {0}) AS tenure_days,
       count(DISTINCT invoice_no) AS frequency,
       count(DISTINCT stock_code) AS product_diversity,
       sum(total_price)::DOUBLE AS monetary"""
_WITH_MONTHS = f"""{WITH_CUSTOMERS}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date))::TIMESTAMP, max(invoice_date),
                                  INTERVAL 1 MONTH)) AS month
    FROM purchases
)"""

MONTHLY_RFM_HISTORY = f"""{_WITH_MONTHS}
SELECT customer_id, instant::DATE AS as_of, {_BEHAVIOUR_BEFORE.format("instant")},
       (date_sub('day', max(invoice_date), instant) > 90)::INT AS label
FROM purchases JOIN (SELECT month + INTERVAL 1 MONTH AS instant FROM months) ON invoice_date < instant
GROUP BY customer_id, instant"""

FORWARD_CHURN_LABELS = f"""{WITH_CUSTOMERS}, cutoffs AS (
    SELECT instant - to_days(unnest([90, 180, 270, 360])) AS cutoff FROM snapshot
), behaviour AS (
    SELECT customer_id, cutoff, {_BEHAVIOUR_BEFORE.format("cutoff")}
    FROM purchases JOIN cutoffs ON invoice_date < cutoff GROUP BY customer_id, cutoff
)
SELECT *, (NOT EXISTS (
    SELECT 1 FROM purchases p
    WHERE p.customer_id = b.customer_id AND invoice_date >= cutoff AND invoice_date < cutoff + INTERVAL 90 DAY
))::INT AS label
FROM behaviour b"""

COHORT_RETENTION = f"""{_WITH_MONTHS}, members AS (
    SELECT *, date_trunc('month', invoice_date) AS month,
           date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM purchases
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY cohort
), cells AS (
    SELECT cohort, month, cohort_size, count(DISTINCT customer_id) AS n_active,
           coalesce(sum(total_price), 0) AS spend
    FROM sizes JOIN months ON month >= cohort LEFT JOIN members USING (cohort, month) GROUP BY 1, 2, 3
)
SELECT cohort::DATE AS cohort, date_diff('month', cohort, month)::INT AS months_since, cohort_size, n_active,
       n_active / cohort_size AS retention, spend::DOUBLE AS revenue,
       (sum(spend) OVER (PARTITION BY cohort ORDER BY month))::DOUBLE / cohort_size AS value_per_customer
FROM cells"""

INACTIVITY_THRESHOLD_SWEEP = f"""{WITH_CUSTOMERS}, gaps AS (
    SELECT customer_id, date_sub('day', lag(invoice_date) OVER visits, invoice_date) AS gap
    FROM purchases WINDOW visits AS (PARTITION BY customer_id ORDER BY invoice_date)
)
SELECT threshold_days,
       (SELECT count(*) FROM customers) AS n_customers,
       (SELECT count(*) FROM customers WHERE recency > threshold_days) AS n_churned,
       (SELECT avg((recency > threshold_days)::INT) FROM customers) AS churn_rate,
       (SELECT count(*) FROM gaps WHERE gap > threshold_days) AS n_comebacks,
       (SELECT count(DISTINCT customer_id) FROM gaps WHERE gap > threshold_days) AS n_comeback_customers
FROM (VALUES (30), (60), (90), (120), (180)) AS thresholds(threshold_days)"""

LABEL_LEAK_SCREEN = WITH_CUSTOMERS + " UNION ALL ".join(
    f"""
SELECT '{feature}' AS feature, n_positive, n_negative,
       (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           sum(mid_rank * label) AS rank_sum
    FROM (SELECT label, rank() OVER (ORDER BY {feature}) + (count(*) OVER (PARTITION BY {feature}) - 1) / 2
                 AS mid_rank FROM customers)
)"""
    for feature in (
        "recency",
        "tenure_days",
        "frequency",
        "product_diversity",
        "monetary",
    )
)
