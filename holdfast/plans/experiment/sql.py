"""DuckDB reference SQL for the experiment queries with exact results, written for clarity rather than scale."""

from holdfast.plans.experiment.effects import OUTCOMES, SUBGROUPS
from holdfast.plans.experiment.recipients import FEATURES

TREATMENT = "(segment IS DISTINCT FROM 'No E-Mail')::INT"
IS_COMPLETE = f"""coalesce(conversion IN (0, 1)
    AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURES.numeric)}, false)"""
WITH_OUTCOMES = f"""
WITH recipients AS (SELECT *, {TREATMENT} AS treatment FROM campaign_recipients),
outcomes AS (SELECT * FROM recipients WHERE conversion IN (0, 1))"""
ARM_SIZES = "count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control"


def lift(predicate: str = "true") -> str:
    """Build a SQL expression for the treated minus control conversion rate over rows matching ``predicate``."""
    return f"""(avg(conversion) FILTER (treatment = 1 AND {predicate})
                - avg(conversion) FILTER (treatment = 0 AND {predicate}))"""


_WITH_RANKS = f"""{WITH_OUTCOMES}, scored AS (
    SELECT unit_id, treatment, conversion, round(avg(conversion) OVER cell, 9) AS response,
           round(avg(conversion) FILTER (treatment = 1) OVER cell
                 - avg(conversion) FILTER (treatment = 0) OVER cell, 9) AS uplift
    FROM outcomes WINDOW cell AS (PARTITION BY history_segment, womens, channel)
), ranked AS (
    SELECT treatment, conversion, count(*) OVER () AS n,
           row_number() OVER (ORDER BY uplift DESC, unit_id) AS uplift_rank,
           row_number() OVER (ORDER BY response DESC, unit_id) AS response_rank
    FROM scored WHERE uplift IS NOT NULL
)"""

OVERVIEW = f"""{WITH_OUTCOMES}
SELECT count(*) AS n_customers, avg(treatment) AS treated_share,
       count(*) FILTER (segment IS NULL OR segment NOT IN ('No E-Mail', 'Mens E-Mail', 'Womens E-Mail'))
       AS n_unknown_arm,
       count(*) FILTER (conversion IN (0, 1)) AS n_outcomes,
       avg(conversion) FILTER (conversion IN (0, 1)) AS conversion_rate,
       avg(conversion) FILTER (conversion IN (0, 1) AND treatment = 1) AS treated_rate,
       avg(conversion) FILTER (conversion IN (0, 1) AND treatment = 0) AS control_rate,
       {lift("conversion IN (0, 1)")} AS lift
FROM recipients"""

LIFT_BY_ARM = " UNION ALL ".join(
    f"""
SELECT '{arm}' AS arm, '{outcome}' AS outcome, count(mailed) AS n_arm, count(control) AS n_control,
       avg(mailed) AS mean_arm, avg(control) AS mean_control, avg(mailed) - avg(control) AS lift,
       sqrt(var_samp(mailed) / count(mailed) + var_samp(control) / count(control)) AS std_error
FROM (SELECT CASE WHEN segment = '{arm}' THEN {outcome} END AS mailed,
             CASE WHEN segment = 'No E-Mail' THEN {outcome} END AS control
      FROM campaign_recipients WHERE isfinite({outcome}::DOUBLE))"""
    for arm in ("Mens E-Mail", "Womens E-Mail")
    for outcome in OUTCOMES
)

LIFT_BY_SUBGROUP = WITH_OUTCOMES + " UNION ALL ".join(f"""
SELECT '{attribute}' AS attribute, coalesce({attribute}::VARCHAR, '(missing)') AS level, {ARM_SIZES},
       avg(conversion) FILTER (treatment = 1) AS treated_rate,
       avg(conversion) FILTER (treatment = 0) AS control_rate, {lift()} AS lift
FROM outcomes GROUP BY 2""" for attribute in SUBGROUPS)

_NUMERIC_VALUES = [
    f"""SELECT '{name}' AS covariate, treatment, {name}::DOUBLE AS x
        FROM (SELECT 1) LEFT JOIN recipients ON isfinite({name}::DOUBLE)"""
    for name in FEATURES.numeric
]
_INDICATOR_VALUES = [
    f"""SELECT '{name}_' || level, treatment, ({name} IS NOT DISTINCT FROM level)::INT
        FROM recipients JOIN (SELECT DISTINCT {name} AS level FROM recipients) ON level IS NOT NULL"""
    for name in FEATURES.categorical
]
RANDOMIZATION_CHECK = f"""{WITH_OUTCOMES}
SELECT covariate, avg(x) FILTER (treatment = 1) AS mean_treated, avg(x) FILTER (treatment = 0) AS mean_control,
       (mean_treated - mean_control)
       / nullif(sqrt((var_pop(x) FILTER (treatment = 1) + var_pop(x) FILTER (treatment = 0)) / 2), 0)
       AS std_difference
FROM ({" UNION ALL ".join(_NUMERIC_VALUES + _INDICATOR_VALUES)}) GROUP BY covariate"""

ARM_CLASS_WEIGHTS = f"""{WITH_OUTCOMES}
SELECT unit_id, treatment, conversion,
       count(*) OVER arm / (count(DISTINCT conversion) OVER arm * count(*) OVER arm_class) AS arm_weight,
       count(*) OVER () / (count(DISTINCT conversion) OVER () * count(*) OVER whole_class) AS pooled_weight
FROM outcomes
WINDOW arm AS (PARTITION BY treatment), arm_class AS (PARTITION BY treatment, conversion),
       whole_class AS (PARTITION BY conversion)"""

TOP_AND_BOTTOM_LISTS = """
WITH ranked AS (
    SELECT unit_id, history, row_number() OVER (ORDER BY history DESC, unit_id) AS history_rank,
           count(*) OVER () AS n
    FROM campaign_recipients WHERE isfinite(history)
)
SELECT 'top_20' AS list_name, * EXCLUDE (n) FROM ranked WHERE history_rank <= n // 5
UNION ALL SELECT 'top_10', * EXCLUDE (n) FROM ranked WHERE history_rank <= n // 10
UNION ALL SELECT 'bottom_10', * EXCLUDE (n) FROM ranked WHERE history_rank > n - n // 10"""

TARGETING_COMPARISON = _WITH_RANKS + " UNION ALL ".join(f"""
SELECT {percent} AS top_percent, count(*) * {percent} // 100 AS n_top,
       count(*) FILTER (greatest(uplift_rank, response_rank) <= n * {percent} // 100) AS overlap_count,
       coalesce(overlap_count / nullif(n_top, 0), 0) AS overlap_share,
       {lift("uplift_rank <= n // 10")} AS lift_top_decile,
       {lift("uplift_rank > n - n // 10")} AS lift_bottom_decile
FROM ranked""" for percent in (10, 20, 50))

GAIN_CURVE = _WITH_RANKS + " UNION ALL ".join(f"""
SELECT '{ranking}' AS ranking, reach::INT AS depth_percent, {ARM_SIZES}, {lift()} AS lift,
       {lift()} * count(treatment) AS extra_conversions
FROM generate_series(1, 100) AS depths(reach) LEFT JOIN ranked ON {ranking}_rank <= n * reach // 100
GROUP BY reach""" for ranking in ("uplift", "response"))
