"""Assign value tiers and recommend retention actions based on customer value and churn risk."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, element_at, lit

from holdfast.functions.columns import ColumnOrName
from holdfast.functions.value import VALUE_TIERS, recommend_action, risk_tier
from holdfast.operators.ranking import Ranking, Materializer, global_rank
from holdfast.runtime import materialize

_RANKING_DECIMALS = 6
_RANKING_VALUE_COL = "_ranked_value"


def round_for_ranking(value: ColumnOrName) -> Column:
    """Round a computed value before ranking so floating-point noise does not break ties."""
    return F.round(value, _RANKING_DECIMALS)


def assign_value_tiers(
    df: DataFrame,
    value: str,
    key: str = "customer_id",
    labels: Sequence[str] = VALUE_TIERS,
    store: Materializer = materialize,
) -> Ranking:
    """Rank by ascending ``value`` and split into equal-sized tiers, adding ``<value>_rank`` and ``<value>_tier``.

    Tiers are based on rank rather than value, so they stay equal in size even when most values are tied.
    """
    # Precompute the sort key, since sorting by the expression would re-round both rows in every comparison.
    rounded = df.withColumn(_RANKING_VALUE_COL, round_for_ranking(value))
    ranking = global_rank(
        rounded,
        [_RANKING_VALUE_COL, key],
        f"{value}_rank",
        store=lambda rows: store(rows.drop(_RANKING_VALUE_COL)),
    )
    tier = element_at(lit(list(labels)), ranking.tier(len(labels)))
    return replace(ranking, rows=ranking.rows.withColumn(f"{value}_tier", tier))


def with_actions(
    customers: DataFrame, include_lowest: Column | bool = False
) -> DataFrame:
    """Add ``risk_tier`` and ``action``. Requires the ``churn_prob`` and ``clv_tier`` columns."""
    tiered = customers.withColumn("risk_tier", risk_tier(include_lowest=include_lowest))
    return tiered.withColumn("action", recommend_action())


def priority_matrix(
    customers: DataFrame, key: str = "customer_id", store: Materializer = materialize
) -> Ranking:
    """Rank customers by ``clv`` and add ``clv_tier``, ``risk_tier`` and ``action``."""
    ranking = assign_value_tiers(customers, "clv", key, store=store)
    return replace(ranking, rows=with_actions(ranking.rows))


def action_counts(customers: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_customers`` and ``clv_total`` for each group and action present in the data."""
    return customers.groupBy(*by, "action").agg(
        count("*").alias("n_customers"), F.sum("clv").alias("clv_total")
    )
