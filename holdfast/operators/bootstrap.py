"""Confidence intervals for lift using the Poisson bootstrap (Chamandy et al., 2012).

Each row gets a Poisson(1) weight per resample, so tasks need no coordination. The table is scanned once, and each
task partially aggregates all resamples before they are shuffled. Weights are derived from hashes of the row keys,
so they are deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.groups import ensure_groups
from holdfast.operators.lift import ARMS, in_arm
from holdfast.operators.splitting import SEED

RESAMPLES = 400


def bootstrap_lift(
    df: DataFrame,
    outcomes: Sequence[str],
    key: str = "unit_id",
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_treated``, ``n_control``, ``lift`` and its 95% interval (``ci_low``, ``ci_high``) per ``outcome``."""
    totals = ensure_groups(
        _resampled_totals(df, outcomes, key, n_resamples, seed), "outcome", outcomes
    )
    lifts = (
        totals.fillna({"resample": 0})
        .groupBy("outcome", "resample")
        .agg(*_lift_from_totals())
    )

    observed = [
        min_by(name, "resample").alias(name)
        for name in ("n_treated", "n_control", "lift")
    ]
    bounds = percentile(when(col("resample") > 0, col("lift")), [0.025, 0.975])
    return (
        lifts.groupBy("outcome")
        .agg(*observed, bounds.alias("bounds"))
        .withColumn("bounds", when(least("n_treated", "n_control") >= 2, col("bounds")))
        .selectExpr("* EXCEPT (bounds)", "bounds[0] AS ci_low", "bounds[1] AS ci_high")
    )


def _resampled_totals(
    df: DataFrame, outcomes: Sequence[str], key: str, n_resamples: int, seed: int
) -> DataFrame:
    """Count (``size``) and sum (``total``) the finite values per ``resample``, ``treatment`` and ``outcome``.

    All outcomes in a row share one bootstrap weight. Outcomes are unpivoted only after aggregation.
    """
    value_cols = {outcome: f"value_{i}" for i, outcome in enumerate(outcomes)}
    values_df = df.select(
        key,
        "treatment",
        *(finite_or_null(name).alias(alias) for name, alias in value_cols.items()),
    )
    # Input splits can be skewed or empty, and shuffling a row is much cheaper than resampling it.
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        values_df.rdd.getNumPartitions(),
    )
    draws = (
        values_df.repartition(n_partitions, key)
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("draw", xxhash64(lit(seed), key, "resample"))
    )
    # Resample 0 is the original sample.
    resampled = draws.withColumn(
        "times", when(col("resample") == 0, 1).otherwise(_poisson("draw"))
    )

    def sum_outcome(outcome: str) -> Column:
        weight = col("times")
        value = col(value_cols[outcome])
        size = F.sum(when(value.isNotNull(), weight))
        total = F.sum(weight * value.cast("double"))
        return struct(
            lit(outcome).alias("outcome"), size.alias("size"), total.alias("total")
        )

    totals = resampled.groupBy("resample", "treatment").agg(
        array(*map(sum_outcome, outcomes)).alias("outcomes")
    )
    return totals.select("resample", "treatment", inline("outcomes"))


def _lift_from_totals() -> list[Column]:
    sizes = {arm: coalesce(F.sum(in_arm(arm, "size")), lit(0)) for arm in ARMS}
    means = {arm: try_divide(F.sum(in_arm(arm, "total")), sizes[arm]) for arm in ARMS}
    lift = means["treated"] - means["control"]
    return [
        *(size.alias(f"n_{arm}") for arm, size in sizes.items()),
        lift.alias("lift"),
    ]


def _poisson(uniform_col: str) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count using inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(15))
    when_clauses = [
        f"WHEN {uniform_col} < {int((p - 0.5) * 2**64)}L THEN {count}"
        for count, p in enumerate(cdf)
    ]
    return expr(f"CASE {' '.join(when_clauses)} ELSE {len(when_clauses)} END")
