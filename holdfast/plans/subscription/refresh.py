"""Retrain the churn model after updates and promote the challenger only if it outperforms the champion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.operators.encoding import fit_encoding
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from holdfast.operators.groups import union_all
from holdfast.operators.metrics import roc_auc
from holdfast.operators.splitting import stratified_split
from holdfast.plans.subscription.customers import SUBSCRIPTION, complete_subscribers
from holdfast.plans.subscription.models import fit_on_all_subscribers
from holdfast.plans.subscription.updates import latest_updates
from holdfast.runtime import run_in_parallel, materialize, repartition_if_small
from holdfast.sources.files import load_parameters, save_parameters
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table, write_table

MODEL_SELECTION_FILE = "choice.json"
TEST_SHARE = 0.25


def load_champion_model(spark: SparkSession, location: str) -> Forest:
    """Load the model selected by the last completed refresh at ``location``."""
    version = Output(spark, location).current()
    return Forest.load(
        spark,
        version.path(
            load_parameters(spark, version.path(MODEL_SELECTION_FILE))["in_use"]
        ),
    )


def refresh_model(
    champion: Forest, subscribers: DataFrame, output: Output, settings: ForestSettings
) -> DataFrame:
    """Fit a challenger on the current ``subscribers``; publish both models, the selection and the winner's scores.

    The models are compared by ROC AUC on 25% of the rows with an ``update_id``, which neither was trained on.
    """
    spark = subscribers.sparkSession
    key = "customer_id"
    model_input = complete_subscribers(subscribers).select(
        key, "update_id", "label", *SUBSCRIPTION.features.columns
    )
    split_updates = stratified_split(
        model_input.filter("update_id IS NOT NULL"),
        "label",
        key,
        TEST_SHARE,
        settings.seed,
    )
    model_input = materialize(
        split_updates.unionByName(
            model_input.filter("update_id IS NULL").withColumn("is_test", lit(False))
        )
    )
    training_set = model_input.filter("NOT is_test")
    challenger = fit_forest(
        training_set, fit_encoding(training_set, SUBSCRIPTION.features), settings
    )

    scored = challenger.score(
        champion.score(repartition_if_small(model_input, key), "old_prob"), "new_prob"
    )
    scored = materialize(
        scored.select(key, "update_id", "label", "is_test", "old_prob", "new_prob")
    )
    test_scores = scored.filter("is_test").unpivot(
        "label", ["old_prob", "new_prob"], "model", "score"
    )
    auc_by_model = {
        row.model: row.auc for row in roc_auc(test_scores, "score", ["model"]).collect()
    }
    metrics = {
        "old_auc": auc_by_model.get("old_prob"),
        "new_auc": auc_by_model.get("new_prob"),
    }
    promoted = (
        metrics["old_auc"] is not None and metrics["new_auc"] > metrics["old_auc"]
    )
    selected_name = "new" if promoted else "old"
    result = scored.withColumns(
        {name: lit(auc).cast("double") for name, auc in metrics.items()}
        | {"promoted": lit(promoted), "churn_prob": col(f"{selected_name}_prob")}
    )
    with output.publish("refresh") as version:
        write_tasks = [
            partial(champion.save, spark, version.path("old")),
            partial(challenger.save, spark, version.path("new")),
            partial(
                save_parameters,
                spark,
                version.path(MODEL_SELECTION_FILE),
                metrics | {"in_use": selected_name},
            ),
            partial(
                write_table, result.select(key, "churn_prob"), version.path("scores")
            ),
        ]
        run_in_parallel(spark, write_tasks)
    return result


def subscription_model_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare models trained on the original and the updated subscriber data, and rescore all subscribers."""
    subscribers = load_table(spark, data_dir, "subscribers")
    model_store = Output(spark, output)
    champion = fit_on_all_subscribers(subscribers, settings)
    if not model_store.versions():
        with model_store.publish("first_model") as version:
            champion.save(spark, version.path("old"))
            save_parameters(
                spark, version.path(MODEL_SELECTION_FILE), {"in_use": "old"}
            )
    latest_records = materialize(
        latest_updates(load_table(spark, data_dir, "subscriber_updates"))
    )
    return refresh_model(
        champion,
        union_all(
            [latest_records, subscribers.join(latest_records, "customer_id", "anti")]
        ),
        model_store,
        settings,
    )
