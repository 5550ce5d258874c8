"""Uplift modeling: estimate treatment effects and compare uplift targeting with response targeting.

Input rows must have ``unit_id``, ``treatment`` and ``conversion`` columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from holdfast.functions.numbers import ratio_or_zero
from holdfast.operators.encoding import Encoding
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from holdfast.operators.groups import constant_rows
from holdfast.operators.lift import (
    ARMS,
    conversion_counts,
    lift,
    lift_aggregates,
    lift_from_counts,
)
from holdfast.operators.lookups import lookup_join
from holdfast.operators.ranking import global_rank
from holdfast.runtime import run_in_parallel

UNIT_ID_COL = "unit_id"
TARGETED_SHARE = 0.2


def select_arm(df: DataFrame, arm: str) -> DataFrame:
    """Filter to the ``"treated"`` or ``"control"`` arm."""
    return df.filter(F.col("treatment") == ARMS[arm])


def fit_response_model(
    rows: DataFrame, encoding: Encoding, settings: ForestSettings, balanced: bool = True
) -> Forest:
    """Fit a forest that predicts conversion on the given rows, ignoring treatment."""
    return fit_forest(rows, encoding, settings, "conversion", UNIT_ID_COL, balanced)


@dataclass(frozen=True)
class TwoModelLearner:
    """A T-learner (Künzel et al., 2019), with one response model per arm."""

    treated: Forest
    control: Forest

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_treated``, ``p_control`` and their difference ``uplift_score``, regardless of a row's arm."""
        scored = self.control.score(self.treated.score(df, "p_treated"), "p_control")
        return scored.withColumn(
            "uplift_score", F.col("p_treated") - F.col("p_control")
        )


def fit_t_learner(
    rows: DataFrame, encoding: Encoding, settings: ForestSettings
) -> TwoModelLearner:
    """Fit one forest per arm in parallel, balancing the classes within each arm."""
    fits = [
        partial(fit_response_model, select_arm(rows, arm), encoding, settings)
        for arm in ARMS
    ]
    return TwoModelLearner(*run_in_parallel(rows.sparkSession, fits))


def with_cell_scores(rows: DataFrame, cell_cols: Sequence[str]) -> DataFrame:
    """Add model-free scores: the observed lift and conversion rate of each cell defined by ``cell_cols``.

    Cells missing an arm have no lift and are dropped. Scores are rounded so that equal fractions tie.
    """
    cell_scores = rows.groupBy(*cell_cols).agg(
        F.round(lift(), 9).alias("uplift_score"),
        F.round(avg("conversion"), 9).alias("plain_response_score"),
    )
    return lookup_join(
        rows, cell_scores.dropna(subset="uplift_score"), cell_cols, UNIT_ID_COL, "inner"
    )


def compare_targeting(
    scored: DataFrame, top_shares: Sequence[float] = (TARGETED_SHARE,)
) -> DataFrame:
    """Return one row per ``top_share`` with the overlap of uplift and response targeting, and the observed lift.

    ``overlap_share`` is the overlap divided by ``n_top``, the size of each target group. ``lift_top_decile``
    and ``lift_bottom_decile`` are the observed lifts in the top and bottom deciles of the uplift ranking.
    """
    rows = scored.select(
        UNIT_ID_COL, "treatment", "conversion", "uplift_score", "plain_response_score"
    )
    by_uplift = global_rank(rows, [desc("uplift_score"), UNIT_ID_COL], "uplift_rank")
    by_response = global_rank(
        by_uplift.rows, [desc("plain_response_score"), UNIT_ID_COL], "response_rank"
    )

    def compute_overlap(share: float) -> Column:
        n_top = count_if(by_uplift.top(share))
        overlap_count = count_if(by_uplift.top(share) & by_response.top(share))
        return struct(
            lit(share).alias("top_share"),
            n_top.alias("n_top"),
            overlap_count.alias("overlap_count"),
            ratio_or_zero(overlap_count, n_top).alias("overlap_share"),
        )

    conversion = F.col("conversion")
    metrics = by_response.rows.agg(
        array(*map(compute_overlap, top_shares)).alias("overlaps"),
        lift(when(by_uplift.top(0.1), conversion)).alias("lift_top_decile"),
        lift(when(by_uplift.bottom(0.1), conversion)).alias("lift_bottom_decile"),
    )
    return metrics.select(inline("overlaps"), "lift_top_decile", "lift_bottom_decile")


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute ``mean_uplift_score`` and ``lift_aggregates`` per uplift ``decile``. Decile 1 scores highest."""
    by_uplift = global_rank(scored, [desc("uplift_score"), UNIT_ID_COL])
    deciles = by_uplift.rows.groupBy(by_uplift.tier(10).alias("decile"))
    return deciles.agg(
        avg("uplift_score").alias("mean_uplift_score"), *lift_aggregates()
    )


def gain_curve(scored: DataFrame, rankings: dict[str, str]) -> DataFrame:
    """Compute the incremental conversions from targeting the top 1 to 100 percent of each named ranking."""
    scores = [F.col(score_col).alias(name) for name, score_col in rankings.items()]
    unpivoted = scored.unpivot(
        [UNIT_ID_COL, "treatment", "conversion"], scores, "ranking", "score"
    )
    ranked = global_rank(unpivoted, [desc("score"), UNIT_ID_COL], within="ranking")
    depth_bucket = expr("int((100 * rank + size - 1) div size)")
    bucketed = ranked.rows.withColumn("size", ranked.size).withColumn(
        "depth_percent", depth_bucket
    )

    # In a small experiment some depth buckets are empty, but they must still appear in the curve.
    grid = [
        {"ranking": name, "depth_percent": depth}
        for name in rankings
        for depth in range(1, 101)
    ]
    all_depths = constant_rows(
        scored.sparkSession, grid, "ranking string, depth_percent int"
    )
    depth_counts = (
        bucketed.unionByName(all_depths, allowMissingColumns=True)
        .groupBy("ranking", "depth_percent")
        .agg(*conversion_counts())
    )
    cumulative_window = Window.partitionBy("ranking").orderBy("depth_percent")
    curve = depth_counts.withColumns(
        {col: F.sum(col).over(cumulative_window) for col in depth_counts.columns[2:]}
    )
    return curve.withColumn("lift", lift_from_counts()).selectExpr(
        "ranking",
        "depth_percent",
        "n_treated",
        "n_control",
        "lift",
        "lift * (n_treated + n_control) AS extra_conversions",
    )
