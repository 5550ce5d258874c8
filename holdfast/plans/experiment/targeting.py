"""Compare model-free targeting rules based on historical spend and observed conversion rates per customer cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, desc, explode, when

from holdfast.functions.numbers import is_finite
from holdfast.operators.ranking import global_rank
from holdfast.operators.uplift import (
    UNIT_ID_COL,
    compare_targeting,
    gain_curve,
    with_cell_scores,
)
from holdfast.plans.experiment.recipients import has_outcome, load_recipients

CELL_COLUMNS = ("history_segment", "womens", "channel")
BUDGET_SHARES = (0.1, 0.2, 0.5)


def _load_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_cell_scores(
        load_recipients(spark, data_dir).filter(has_outcome()), CELL_COLUMNS
    )


def experiment_top_and_bottom_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20%, top 10% and bottom 10% by historical spend, as a baseline for uplift targeting."""
    spend_history = (
        load_recipients(spark, data_dir)
        .filter(is_finite("history"))
        .select(UNIT_ID_COL, "history")
    )
    spend_ranking = global_rank(
        spend_history, [desc("history"), UNIT_ID_COL], "history_rank"
    )
    list_filters = {
        "top_20": spend_ranking.top(0.2),
        "top_10": spend_ranking.top(0.1),
        "bottom_10": spend_ranking.bottom(0.1),
    }
    memberships = array_compact(
        array(*(when(is_member, name) for name, is_member in list_filters.items()))
    )
    return spend_ranking.rows.select(explode(memberships).alias("list_name"), "*")


def uplift_targeting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the top customers by uplift score and by response score for each budget."""
    comparison = compare_targeting(_load_cell_scores(spark, data_dir), BUDGET_SHARES)
    return comparison.selectExpr(
        "int(round(top_share * 100)) AS top_percent", "* EXCEPT (top_share)"
    )


def uplift_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative incremental conversions by targeting depth for each ranking, to help size a campaign."""
    score_cols = {"uplift": "uplift_score", "response": "plain_response_score"}
    return gain_curve(_load_cell_scores(spark, data_dir), score_cols)
