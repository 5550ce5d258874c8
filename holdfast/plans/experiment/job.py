"""End-to-end uplift analysis and model-based campaign targeting."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest

from holdfast.functions.columns import first_match
from holdfast.operators.figures import flatten_uplift_summaries
from holdfast.operators.forest import Forest, ForestSettings
from holdfast.operators.lift import ARMS
from holdfast.operators.ranking import global_rank, with_surrogate_key
from holdfast.operators.summaries import build_uplift_summary
from holdfast.operators.training import Holdout, hold_out, require_trainable
from holdfast.operators.uplift import (
    UNIT_ID_COL,
    decile_lift,
    fit_response_model,
    fit_t_learner,
)
from holdfast.plans.analysis import Analysis, AnalysisJob, JobSettings
from holdfast.plans.experiment.effects import summarize_experiment
from holdfast.plans.experiment.recipients import (
    ARM_NAMES,
    FEATURES,
    incomplete_recipients,
    is_complete,
    load_recipients,
    with_treatment,
)
from holdfast.runtime import run_in_parallel, materialize, repartition_if_small
from holdfast.sources.files import store_compactly
from holdfast.sources.layouts import RECIPIENTS
from holdfast.sources.reports import UPLIFT, UPLIFT_SUMMARY_SCHEMA
from holdfast.sources.tables import export_csv, require_columns

TITLE = "Mail experiment"
SCORES = ("p_treated", "p_control", "uplift_score", "plain_response_score")
HOLDOUT_SHARE = 0.3
# Keep trees shallow: each arm has only a third of the rows, and probabilities are compared directly across arms.
ARM_FOREST_SETTINGS = ForestSettings(trees=100, depth=6)


def _split_holdout(
    recipients: DataFrame, arm_col: str, arms: dict[str, object], seed: int
) -> Holdout:
    """Validate that each arm is trainable, then make a train/test split of complete rows, stratified by arm."""
    complete_rows = recipients.filter(is_complete()).select(
        UNIT_ID_COL, arm_col, "conversion", *FEATURES.columns
    )
    count_rows = complete_rows.groupBy(arm_col, "conversion").count().collect()
    for name, arm in arms.items():
        class_counts = Counter(
            {
                conversion: count
                for value, conversion, count in count_rows
                if value == arm
            }
        )
        require_trainable(class_counts, f"the {name} arm")
    return hold_out(complete_rows, FEATURES, arm_col, UNIT_ID_COL, HOLDOUT_SHARE, seed)


def analyse_experiment(
    recipients: DataFrame, settings: JobSettings = JobSettings()
) -> Analysis:
    """Score the test set with an uplift model and a baseline response model, and compare the two.

    A surrogate key is generated if the input has no ``unit_id`` column.
    """
    require_columns(recipients, [*FEATURES.columns, "segment", "conversion"], UPLIFT)
    if UNIT_ID_COL not in recipients.columns:
        recipients = with_surrogate_key(recipients, UNIT_ID_COL)
    holdout = _split_holdout(
        with_treatment(recipients), "treatment", ARMS, settings.forest.seed
    )
    fit_tasks = [
        partial(fit_t_learner, holdout.training, holdout.encoding, settings.forest),
        partial(
            fit_response_model, holdout.training, holdout.encoding, settings.forest
        ),
    ]
    t_learner, response_model = run_in_parallel(recipients.sparkSession, fit_tasks)
    scored = store_compactly(
        response_model.score(
            t_learner.score(repartition_if_small(holdout.test, UNIT_ID_COL)),
            "plain_response_score",
        )
    )
    return Analysis(
        scored=scored.select(
            UNIT_ID_COL,
            *holdout.encoding.named_columns(),
            col("treatment").alias("actual_treatment"),
            col("conversion").alias("actual_conversion"),
            *SCORES,
        ),
        summary=build_uplift_summary(TITLE, scored, settings.targeted_share),
        tables={
            "set_aside": incomplete_recipients(recipients),
            "overview": summarize_experiment(with_treatment(recipients)),
        },
    )


UPLIFT_JOB = AnalysisJob(analyse_experiment, RECIPIENTS, "campaign_recipients")


def uplift_targeting_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the uplift analysis and return the scores of the held-out recipients."""
    run = UPLIFT_JOB.run(spark, UPLIFT_JOB.source_in(data_dir), output, settings)
    return run.scored.select(
        UNIT_ID_COL, "actual_treatment", "actual_conversion", *SCORES
    )


def uplift_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Publish the uplift analysis and return its saved summary as a single flattened row."""
    run = UPLIFT_JOB.run(spark, UPLIFT_JOB.source_in(data_dir), output, settings)
    return flatten_uplift_summaries(run.saved_summary(UPLIFT_SUMMARY_SCHEMA))


def uplift_decile_lift(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compare predicted and observed lift per uplift score decile of the test set to validate the ranking."""
    holdout = _split_holdout(
        load_recipients(spark, data_dir), "treatment", ARMS, settings.seed
    )
    scored = fit_t_learner(holdout.training, holdout.encoding, settings).score(
        repartition_if_small(holdout.test, UNIT_ID_COL)
    )
    return decile_lift(
        materialize(
            scored.select(UNIT_ID_COL, "treatment", "conversion", "uplift_score")
        )
    )


def uplift_mailing_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: JobSettings = JobSettings(),
) -> DataFrame:
    """Rank all complete recipients by uplift and export the targeted share as CSV to ``output/mailing_list``."""
    holdout = _split_holdout(
        load_recipients(spark, data_dir), "treatment", ARMS, settings.forest.seed
    )
    t_learner = fit_t_learner(holdout.training, holdout.encoding, settings.forest)
    scores = materialize(
        t_learner.score(repartition_if_small(holdout.rows, UNIT_ID_COL)).select(
            UNIT_ID_COL, "is_test", "uplift_score"
        )
    )
    uplift_ranking = global_rank(
        scores, [desc("uplift_score"), UNIT_ID_COL], "uplift_rank"
    )
    ranked = uplift_ranking.rows.withColumn(
        "selected", uplift_ranking.top(settings.targeted_share)
    )
    export_csv(ranked.filter("selected").drop("selected"), output, "mailing_list")
    return ranked


def uplift_best_mail_per_customer(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ARM_FOREST_SETTINGS
) -> DataFrame:
    """Select the arm (either email or control) with the highest conversion probability per held-out recipient.

    The forests are unweighted, since balancing each arm's classes would hide the differences between arms.
    """
    known_arm_recipients = load_recipients(spark, data_dir).filter(
        col("segment").isin(*ARM_NAMES)
    )
    holdout = _split_holdout(
        known_arm_recipients, "segment", {arm: arm for arm in ARM_NAMES}, settings.seed
    )

    def fit_arm_model(arm: str) -> Forest:
        training_rows = holdout.training.filter(col("segment") == arm)
        return fit_response_model(
            training_rows, holdout.encoding, settings, balanced=False
        )

    prob_cols = dict(zip(ARM_NAMES, ("p_none", "p_mens", "p_womens")))
    scored = repartition_if_small(holdout.test, UNIT_ID_COL)
    for arm, forest in zip(
        ARM_NAMES,
        run_in_parallel(spark, (partial(fit_arm_model, arm) for arm in ARM_NAMES)),
    ):
        scored = forest.score(scored, prob_cols[arm])
    max_prob = greatest(*prob_cols.values())
    return scored.select(
        UNIT_ID_COL,
        col("segment").alias("actual_arm"),
        col("conversion").alias("actual_conversion"),
        *prob_cols.values(),
        first_match(
            {arm: col(prob_col) == max_prob for arm, prob_col in prob_cols.items()}
        ).alias("best_arm"),
    )
