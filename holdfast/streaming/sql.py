"""DuckDB batch queries that reproduce the final results of the exact streaming jobs."""

from holdfast.plans.experiment import sql as experiment
from holdfast.plans.retail import sql as retail
from holdfast.plans.subscription import sql as subscription

CUSTOMER_STATE = f"""{retail.WITH_CUSTOMERS}
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(*) AS n_lines, count(DISTINCT invoice_no) AS frequency, sum(total_price)::DOUBLE AS monetary
FROM purchases GROUP BY customer_id"""

ACTIVITY_SESSIONS = f"""{retail.WITH_CUSTOMERS}, marked AS (
    SELECT *, coalesce(invoice_date >= lag(invoice_date) OVER visits + INTERVAL 91 DAY, true) AS opens_spell
    FROM purchases WINDOW visits AS (PARTITION BY customer_id ORDER BY invoice_date)
), spells AS (
    SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end, count(*) AS n_lines,
           sum(total_price)::DOUBLE AS spend
    FROM (SELECT *, sum(opens_spell::INT) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS spell
          FROM marked)
    GROUP BY customer_id, spell
)
SELECT *, CASE WHEN spell_end < max(spell_end) OVER (PARTITION BY customer_id) THEN 'came_back'
               WHEN spell_end + INTERVAL 91 DAY <= (SELECT instant FROM snapshot) THEN 'lapsed'
               ELSE 'active' END AS outcome
FROM spells"""

DAILY_SALES = f"""
SELECT invoice_date::DATE AS sale_date, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (NOT kept) AS n_rejected, coalesce(sum(amount) FILTER (kept), 0)::DOUBLE AS revenue,
       count(*) FILTER (kept AND late) AS n_late,
       coalesce(sum(amount) FILTER (kept AND late), 0)::DOUBLE AS late_revenue
FROM (SELECT invoice_date, {retail.IS_PURCHASE} AS kept, {retail.LINE_TOTAL} AS amount,
             loaded_at > invoice_date + INTERVAL 24 HOUR AS late FROM invoice_lines)
GROUP BY 1"""

CHANNEL_LIFT = f"""{experiment.WITH_OUTCOMES}
SELECT coalesce(channel, '(missing)') AS channel, {experiment.ARM_SIZES},
       count(*) FILTER (treatment = 1 AND conversion = 1) AS treated_conversions,
       count(*) FILTER (treatment = 0 AND conversion = 1) AS control_conversions, {experiment.lift()} AS lift
FROM outcomes GROUP BY 1"""

CHURN_EVENTS = f"""
SELECT update_id, customer_id, changed_at, CASE label WHEN 1 THEN 'churned' ELSE 'won_back' END AS event,
       contract
FROM (SELECT DISTINCT update_id, customer_id, changed_at, contract, {subscription.LABEL} AS label
      FROM subscriber_updates WHERE customer_id IS NOT NULL)
LEFT JOIN (SELECT customer_id, {subscription.LABEL} AS starting_label FROM subscribers) USING (customer_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at, update_id)
QUALIFY label <> coalesce(lag(label) OVER history, starting_label, 0)"""
