"""Subscriber survival analysis, for comparison with the constant churn rate that lifetime value assumes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    lit,
    product,
    sequence,
    struct,
    when,
)

from holdfast.functions.value import HORIZON_MONTHS
from holdfast.operators.groups import fill_missing_level
from holdfast.plans.subscription.customers import with_label
from holdfast.sources.tables import load_table


def survival_curve(
    customers: DataFrame, group_col: str, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per ``group_col`` and ``tenure``; a ``label`` of 1 marks churn in that month.

    ``expected_months`` is a surviving customer's expected lifetime within the next ``horizon_months``, or null once
    survival reaches zero. Windows run over monthly counts, never over individual customers.
    """
    counts = customers.groupBy(group_col, "tenure").agg(
        count("*").alias("n_seen"), F.sum("label").alias("n_churned")
    )
    tenure_window = Window.partitionBy(group_col).orderBy(col("tenure").cast("bigint"))
    horizon_window = tenure_window.rangeBetween(1, horizon_months)
    curve = (
        counts.withColumn(
            "n_at_risk",
            F.sum("n_seen").over(Window.partitionBy(group_col).orderBy(desc("tenure"))),
        )
        .withColumn("hazard", col("n_churned") / col("n_at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(tenure_window))
        .withColumn(
            "ahead", collect_list(struct("tenure", "hazard")).over(horizon_window)
        )
    )

    def conditional_survival(offset: Column) -> Column:
        elapsed_months = F.filter(
            "ahead", lambda month: month.tenure - col("tenure") <= offset
        )
        return aggregate(
            elapsed_months, lit(1.0), lambda acc, month: acc * (1 - month.hazard)
        )

    offsets = sequence(lit(1), lit(horizon_months))
    remaining_months = aggregate(
        offsets, lit(0.0), lambda acc, offset: acc + conditional_survival(offset)
    )
    expected_months = when(col("survival") > 0, remaining_months).alias(
        "expected_months"
    )
    return curve.select(
        group_col,
        "tenure",
        "n_at_risk",
        "n_churned",
        "hazard",
        "survival",
        expected_months,
    )


def subscription_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly churn hazard, survival and expected remaining months by contract and tenure."""
    subscribers = with_label(load_table(spark, data_dir, "subscribers")).filter(
        "tenure >= 0"
    )
    return survival_curve(
        subscribers.select(fill_missing_level("contract"), "tenure", "label"),
        "contract",
    )
