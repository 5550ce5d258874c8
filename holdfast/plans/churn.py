"""Churn pipeline shared by all three businesses: segmentation, scoring, lifetime value, actions and summary.

The input has one complete row per customer, with ``customer_id`` and a 0/1 ``label``. Business-specific
settings are defined in a ``BusinessConfig``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from holdfast.functions.value import lifetime_value
from holdfast.operators.encoding import Features
from holdfast.operators.figures import report_tables
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from holdfast.operators.logistic import Logistic, fit_logistic
from holdfast.operators.metrics import classification_report, predict_label, roc_auc
from holdfast.operators.priority import priority_matrix
from holdfast.operators.segmentation import N_SEGMENTS, Segmentation, fit_segmentation
from holdfast.operators.splitting import SEED
from holdfast.operators.summaries import build_domain_summary
from holdfast.operators.training import Holdout, hold_out, require_trainable
from holdfast.plans.analysis import Analysis, JobSettings, Run
from holdfast.runtime import run_in_parallel, repartition_if_small
from holdfast.sources.files import store_compactly
from holdfast.sources.reports import CHURN_SUMMARY_SCHEMA

# Probability column for each model. Retention actions are based on the random forest score.
MODEL_SCORE_COLUMNS = {
    "logistic_regression": "logistic_prob",
    "random_forest": "churn_prob",
}
# Per-customer output columns of the analysis.
DECISION_COLUMNS = (
    "label",
    "segment",
    "is_test",
    "churn_prob",
    "clv",
    "clv_tier",
    "risk_tier",
    "action",
)


@dataclass(frozen=True)
class BusinessConfig:
    """Churn analysis configuration for one business.

    ``segment_averages`` maps report field names to the segmentation features, and ``segment_value`` is the
    feature used to order the segments. ``monthly_value`` returns an expression for a customer's monthly
    revenue. ``extra_figures`` computes additional summary fields from the scored customers.
    """

    name: str
    title: str
    features: Features
    segment_averages: dict[str, str]
    segment_value: str
    monthly_value: Callable[[], Column]
    extra_figures: Callable[[DataFrame], dict[str, Column]] = lambda scored: {}

    @property
    def segment_features(self) -> list[str]:
        return list(self.segment_averages.values())

    def fit_segments(
        self, customers: DataFrame, k: int = N_SEGMENTS, seed: int = SEED
    ) -> Segmentation:
        """Cluster the customers into ``k`` segments using the configured segmentation features."""
        return fit_segmentation(
            customers, self.segment_features, self.segment_value, k, seed=seed
        )

    def segment_table(self, customers: DataFrame) -> DataFrame:
        """Return each customer's segment, segmentation features and distance to the segment centroid."""
        segmented = self.fit_segments(customers).assign(customers)
        return segmented.select(
            "customer_id", *self.segment_features, "segment", "distance"
        )

    def hold_out(self, customers: DataFrame, seed: int = SEED) -> Holdout:
        """Hold out 25% of the customers as a test set and validate that a model can be trained."""
        holdout = hold_out(customers, self.features.present_in(customers), seed=seed)
        require_trainable(holdout.sizes, f"the {self.name} input")
        return holdout


@dataclass(frozen=True)
class ChurnModels:
    """The random forest and logistic regression churn models, fitted on the same training set."""

    forest: Forest
    logistic: Logistic

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the ``MODEL_SCORE_COLUMNS`` to ``customers``, which should already be materialized."""
        forest_scored = self.forest.score(
            repartition_if_small(customers, "customer_id"),
            MODEL_SCORE_COLUMNS["random_forest"],
        )
        return self.logistic.score(
            forest_scored, MODEL_SCORE_COLUMNS["logistic_regression"]
        )


def train_churn_models(
    holdout: Holdout, settings: ForestSettings = ForestSettings()
) -> ChurnModels:
    """Fit the random forest and logistic regression models in parallel."""
    fit_tasks = [
        partial(
            fit_forest,
            holdout.training,
            holdout.encoding,
            settings,
            sizes=holdout.training_sizes,
        ),
        partial(
            fit_logistic,
            holdout.training,
            holdout.encoding,
            sizes=holdout.training_sizes,
        ),
    ]
    return ChurnModels(*run_in_parallel(holdout.rows.sparkSession, fit_tasks))


def holdout_scores(scored: DataFrame) -> DataFrame:
    """Unpivot the test set scores to one row per customer and ``model``, with ``label`` and ``churn_prob``."""
    score_cols = [
        col(column).alias(model) for model, column in MODEL_SCORE_COLUMNS.items()
    ]
    return scored.filter("is_test").unpivot(
        ["customer_id", "label"], score_cols, "model", "churn_prob"
    )


def analyse_churn(
    customers: DataFrame,
    config: BusinessConfig,
    settings: JobSettings,
    **extra_tables: DataFrame,
) -> Analysis:
    """Compute a segment, churn probability, lifetime value and retention action for each customer.

    75% of the probabilities are in-sample; ``is_test`` flags the out-of-sample rows. Any ``extra_tables``
    are saved with the analysis.
    """
    spark = customers.sparkSession
    holdout = config.hold_out(customers, settings.forest.seed)
    fit_tasks = [
        partial(train_churn_models, holdout, settings.forest),
        partial(
            config.fit_segments, holdout.rows, settings.n_segments, settings.forest.seed
        ),
    ]
    models, segmentation = run_in_parallel(spark, fit_tasks)
    customers_with_clv = segmentation.assign(models.score(holdout.rows)).withColumn(
        "clv",
        lifetime_value(config.monthly_value(), horizon_months=settings.horizon_months),
    )
    scored = store_compactly(customers_with_clv)

    test_scores = holdout_scores(scored)
    rank_task = partial(priority_matrix, scored, store=store_compactly)
    clv_ranking, auc_rows = run_in_parallel(
        spark, [rank_task, roc_auc(test_scores, "churn_prob", ["model"]).collect]
    )
    importances = models.forest.importances(spark)
    auc_by_model = {row.model: row.auc for row in sorted(auc_rows)}
    summary = build_domain_summary(
        config.title, clv_ranking, config.segment_averages, importances, auc_by_model
    )
    return Analysis(
        scored=clv_ranking.rows,
        summary=summary.withColumns(config.extra_figures(scored)),
        tables={
            "class_report": classification_report(
                test_scores, predict_label(), ["model"]
            ),
            "feature_importances": importances,
            **extra_tables,
        },
    )


def summary_metrics(run: Run) -> DataFrame:
    """Return the published churn summary with one row per metric."""
    metrics = report_tables(run.saved_summary(CHURN_SUMMARY_SCHEMA), headlines=True)
    return metrics.select("section", "item", "metric", "value")
