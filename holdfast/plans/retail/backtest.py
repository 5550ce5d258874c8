"""Backtesting of predicted lifetime value (CLV) and retention actions against realized spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from holdfast.functions.dates import days_interval
from holdfast.functions.numbers import total
from holdfast.functions.value import lifetime_value, monthly_value
from holdfast.operators.forest import fit_forest
from holdfast.operators.lookups import attach_scores
from holdfast.operators.metrics import rank_correlation
from holdfast.operators.priority import priority_matrix
from holdfast.operators.rfm import build_rfm_table, snapshot_date
from holdfast.plans.analysis import JobSettings
from holdfast.plans.retail.customers import RETAIL, prepare_model_input
from holdfast.plans.retail.lines import load_purchases
from holdfast.runtime import materialize, repartition_if_small
from holdfast.sources.outputs import Output
from holdfast.sources.tables import write_table

BACKTEST_DAYS = 360


def backtest(
    purchases: DataFrame,
    days_back: int = BACKTEST_DAYS,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Return retention decisions as of ``days_back`` days before the snapshot, with subsequent ``realized_spend``."""
    is_pre_cutoff = col("invoice_date") < snapshot_date(purchases) - days_interval(
        days_back
    )
    customers = build_rfm_table(
        purchases.filter(is_pre_cutoff), threshold_days=settings.inactive_after_days
    )
    holdout = RETAIL.hold_out(prepare_model_input(customers), settings.forest.seed)
    forest = fit_forest(
        holdout.training,
        holdout.encoding,
        settings.forest,
        sizes=holdout.training_sizes,
    )
    scored = forest.score(repartition_if_small(holdout.rows, "customer_id")).select(
        "customer_id",
        monthly_value().alias("monthly_value"),
        "churn_prob",
        lifetime_value(monthly_value(), horizon_months=settings.horizon_months).alias(
            "clv"
        ),
    )
    decisions = priority_matrix(materialize(scored)).rows.select(
        *scored.columns, "clv_tier", "action"
    )
    actuals = (
        purchases.filter(~is_pre_cutoff)
        .groupBy("customer_id")
        .agg(total("total_price").alias("realized_spend"))
    )
    return attach_scores(decisions, actuals).fillna({"realized_spend": 0})


def retail_clv_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Return each customer's CLV as of a year ago and subsequent spend; publish totals by CLV tier and action."""
    results = materialize(backtest(load_purchases(spark, data_dir), settings=settings))
    cohorts = results.groupBy("clv_tier", "action").agg(
        count("*").alias("n_customers"),
        total("clv").alias("clv"),
        total("realized_spend").alias("realized_spend"),
    )
    with Output(spark, output).publish() as version:
        write_table(cohorts, version.path("value_by_cohort"))
    correlation = rank_correlation(results, "clv", "realized_spend", "customer_id")
    return results.withColumn("rank_correlation", lit(correlation).cast("double"))
