"""Model-free experiment statistics: sample sizes, covariate balance and treatment effects."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from holdfast.operators.bootstrap import bootstrap_lift
from holdfast.operators.groups import fill_missing_level, stack_levels, stack_numbers
from holdfast.operators.lift import ARMS, in_arm, lift_aggregates
from holdfast.operators.training import balanced_weight
from holdfast.operators.uplift import UNIT_ID_COL
from holdfast.plans.experiment.recipients import (
    ARM_NAMES,
    CONTROL,
    FEATURES,
    MENS_MAIL,
    WOMENS_MAIL,
    has_outcome,
    load_recipients,
)

OUTCOMES = ("visit", "conversion", "spend")
RESAMPLED_OUTCOMES = ("conversion", "spend")
SUBGROUPS = (
    "recency",
    "history_segment",
    "mens",
    "womens",
    "newbie",
    "channel",
    "zip_code",
)


def summarize_experiment(recipients: DataFrame) -> DataFrame:
    """Compute the sample size, treated share, conversion rates, lift and count of rows with an unknown arm."""
    outcome = when(has_outcome(), col("conversion"))
    metrics = recipients.agg(
        F.count("*").alias("n_customers"),
        avg("treatment").alias("treated_share"),
        (F.count("*") - count_if(col("segment").isin(*ARM_NAMES))).alias(
            "n_unknown_arm"
        ),
        F.count(outcome).alias("n_outcomes"),
        avg(outcome).alias("conversion_rate"),
        *lift_aggregates(outcome),
    )
    return metrics.drop("n_treated", "n_control")


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the experiment."""
    return summarize_experiment(load_recipients(spark, data_dir))


def experiment_lift_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treatment arm's lift in visits, conversions and spend, with standard errors."""

    def arm_stats(arm: str) -> Column:
        values = when(col("segment") == arm, col("value"))
        return struct(
            F.count(values).alias("n"),
            avg(values).alias("mean"),
            try_divide(var_samp(values), F.count(values)).alias("variance_of_mean"),
        )

    treatment_stats = create_map(
        lit(MENS_MAIL), arm_stats(MENS_MAIL), lit(WOMENS_MAIL), arm_stats(WOMENS_MAIL)
    )
    return (
        stack_numbers(
            load_recipients(spark, data_dir), OUTCOMES, ["segment"], "outcome"
        )
        .groupBy("outcome")
        .agg(arm_stats(CONTROL).alias("control"), treatment_stats.alias("mails"))
        .select("outcome", "control", explode("mails").alias("arm", "mail"))
        .selectExpr(
            "arm",
            "outcome",
            "mail.n AS n_arm",
            "control.n AS n_control",
            "mail.mean AS mean_arm",
            "control.mean AS mean_control",
            "mail.mean - control.mean AS lift",
            "sqrt(mail.variance_of_mean + control.variance_of_mean) AS std_error",
        )
    )


def experiment_lift_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed lift for each level of each customer attribute."""
    recipients = load_recipients(spark, data_dir).filter(has_outcome())
    levels = stack_levels(recipients, SUBGROUPS, ["treatment", "conversion"])
    return levels.groupBy(
        col("feature").alias("attribute"), fill_missing_level("level")
    ).agg(*lift_aggregates())


def experiment_lift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for conversion and spend lift. Spend is too skewed for an analytic one."""
    return bootstrap_lift(load_recipients(spark, data_dir), RESAMPLED_OUTCOMES)


def experiment_randomization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each covariate's standardized mean difference between arms. All should be close to 0."""
    recipients = load_recipients(spark, data_dir)
    arm_sizes = dict(recipients.groupBy("treatment").count().collect())
    numeric_aggs, categorical_aggs = [], []
    for arm, flag in ARMS.items():
        values = in_arm(arm, "value")
        # Floating-point error can give a constant column a nonzero variance.
        variance = when(F.min(values) == F.max(values), 0.0).otherwise(var_pop(values))
        numeric_aggs += [
            avg(values).alias(f"mean_{arm}"),
            variance.alias(f"variance_{arm}"),
        ]
        share = try_divide(F.count(in_arm(arm, "level")), lit(arm_sizes.get(flag, 0)))
        categorical_aggs += [
            share.alias(f"mean_{arm}"),
            (share * (1 - share)).alias(f"variance_{arm}"),
        ]

    numeric_values = stack_numbers(
        recipients, FEATURES.numeric, ["treatment"], "covariate"
    )
    levels = stack_levels(recipients, FEATURES.categorical, ["treatment"]).dropna(
        subset="level"
    )
    indicator_name = concat_ws("_", "feature", "level").alias("covariate")
    numeric_stats = numeric_values.groupBy("covariate").agg(*numeric_aggs)
    return numeric_stats.unionByName(
        levels.groupBy(indicator_name).agg(*categorical_aggs)
    ).selectExpr(
        "covariate",
        "mean_treated",
        "mean_control",
        """try_divide(mean_treated - mean_control, sqrt((variance_treated + variance_control) / 2))
            AS std_difference""",
    )


def experiment_arm_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's balanced class weight for ``conversion``, both per arm and pooled."""
    recipients = (
        load_recipients(spark, data_dir)
        .filter(has_outcome())
        .select(UNIT_ID_COL, "treatment", "conversion")
    )
    class_counts = {flag: Counter() for flag in ARMS.values()}
    for treatment, conversion, count in (
        recipients.groupBy("treatment", "conversion").count().collect()
    ):
        class_counts[treatment][conversion] = count
    arm_weights = [
        in_arm(arm, balanced_weight(class_counts[flag], "conversion"))
        for arm, flag in ARMS.items()
    ]
    pooled_weight = balanced_weight(sum(class_counts.values(), Counter()), "conversion")
    return recipients.withColumns(
        {"arm_weight": coalesce(*arm_weights), "pooled_weight": pooled_weight}
    )
