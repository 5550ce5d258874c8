"""End-to-end tests for the analysis jobs: results, saved outputs and error handling."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from holdfast import cli
from holdfast.errors import InputError
from holdfast.functions.value import DO_NOT_INVEST, MONITOR, PRIORITIZE, REWARD
from holdfast.plans.experiment.job import (
    analyse_experiment,
    uplift_summary_report,
    uplift_targeting_job,
)
from holdfast.plans.media.customers import media_clean_labels
from holdfast.plans.media.job import (
    analyse_viewers,
    media_retention_job,
    media_summary_report,
)
from holdfast.plans.portfolio.job import portfolio_outcomes, portfolio_report_job
from holdfast.plans.retail.customers import retail_rfm_table
from holdfast.plans.retail.job import (
    analyse_invoices,
    retail_retention_job,
    retail_summary_report,
)
from holdfast.plans.retail.lines import REQUIRED_COLUMNS
from holdfast.plans.subscription.job import (
    analyse_subscribers,
    subscription_retention_job,
    subscription_summary_report,
)
from holdfast.sources.files import list_names
from holdfast.sources.outputs import Output
from holdfast.sources.tables import load_table
from tests.support import SMALL_JOB, as_pandas, pairwise_auc, table, run_concurrently

SMALL_FOREST_OPTIONS = ["--trees", "20", "--depth", "6", "--partitions", "2"]


def read_json(spark, path):
    (line,) = spark.read.text(path).collect()
    return json.loads(line.value)


def assert_decisions_follow_the_rules(scored, monthly_revenue):
    risk = scored.churn_prob
    assert risk.between(0, 1).all()
    np.testing.assert_allclose(scored.clv, monthly_revenue * np.minimum(24, 12 / risk))
    order = (
        scored.assign(clv=scored.clv.round(6)).sort_values(["clv", "customer_id"]).index
    )
    scaled_rank = pd.Series(3 * np.arange(len(scored)), order).sort_index() / (
        len(scored) - 1
    )
    low, high = scaled_rank <= 1, scaled_rank > 2
    assert scored.clv_tier.eq(
        np.select([low, high], ["Low CLV", "High CLV"], "Mid CLV")
    ).all()
    rules = {
        PRIORITIZE: high & (risk > 0.3),
        REWARD: high & (risk > 0),
        DO_NOT_INVEST: low & (risk > 0.6),
    }
    assert scored.action.eq(np.select(list(rules.values()), list(rules), MONITOR)).all()


@pytest.mark.parametrize(
    ("job", "summary_report", "per_month"),
    [
        (
            subscription_retention_job,
            subscription_summary_report,
            lambda df: df.monthly_charges,
        ),
        (media_retention_job, media_summary_report, lambda df: df.monthly_fee),
        (
            retail_retention_job,
            retail_summary_report,
            lambda df: df.monetary / (df.tenure_days / 30).clip(1),
        ),
    ],
    ids=["subscription", "media", "retail"],
)
def test_churn_job_assigns_actions_to_all_customers_and_matches_rerun_summary(
    spark, medium_dir, tmp_path, job, summary_report, per_month
):
    scored, metrics = run_concurrently(
        lambda: as_pandas(job(spark, medium_dir, str(tmp_path), SMALL_JOB)),
        lambda: as_pandas(summary_report(spark, medium_dir, settings=SMALL_JOB)),
    )
    assert_decisions_follow_the_rules(scored, per_month(scored))
    test_df = scored[scored.is_test]
    auc = pairwise_auc(test_df.churn_prob, test_df.label)
    assert len(test_df) == -(-len(scored) // 4)
    assert auc > 0.7

    metrics = metrics.set_index(["section", "metric", "item"]).value.sort_index()
    assert metrics["overview", "n_customers", "all"] == len(scored)
    assert metrics["overview", "churn_rate", "all"] == round(scored.label.mean(), 4)
    assert metrics["model_auc", "auc", "random_forest"] == round(auc, 4)
    assert metrics["model_auc", "auc", "logistic_regression"] > 0.7
    assert len(metrics["top_drivers"]) == 8
    assert list(metrics["segments", "count"]) == list(scored.groupby("segment").size())
    assert (
        metrics["priority_matrix", "count"].to_dict()
        == scored.action.value_counts().to_dict()
    )
    np.testing.assert_allclose(
        metrics["clv_summary"], scored.clv.agg(["mean", "median", "sum"]), atol=0.0051
    )

    published = Output(spark, tmp_path).current()
    exported = spark.read.csv(
        f"{tmp_path}/scored_customers", header=True, multiLine=True, escape='"'
    )
    assert exported.count() == len(scored)
    assert set(exported.columns) > set(scored.columns)
    assert spark.read.parquet(published.path("class_report")).count() == 8
    assert (
        as_pandas(spark.read.parquet(published.path("set_aside"))).reason.notna().all()
    )


def test_default_forest_meets_auc_threshold_and_rerun_overwrites_export(
    spark, medium_dir, tmp_path
):
    first, second = (
        as_pandas(
            subscription_retention_job(spark, medium_dir, str(tmp_path)).orderBy(
                "customer_id"
            )
        )
        for _ in range(2)
    )
    pd.testing.assert_frame_equal(first, second, check_exact=True)
    test_df = first[first.is_test]
    assert pairwise_auc(test_df.churn_prob, test_df.label) > 0.7
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "scored_customers").glob("*.csv"))
    )
    assert sorted(exported.customer_id) == list(first.customer_id)


def test_uplift_job_identifies_persuadables_and_matches_rerun_summary(
    spark, medium_dir
):
    scored, summary = run_concurrently(
        lambda: as_pandas(uplift_targeting_job(spark, medium_dir, settings=SMALL_JOB)),
        lambda: uplift_summary_report(spark, medium_dir, settings=SMALL_JOB).first(),
    )
    assert scored.uplift_score.eq(scored.p_treated - scored.p_control).all()
    by_interest = (
        scored.merge(table(medium_dir, "campaign_recipients"))
        .groupby("womens")
        .uplift_score.mean()
    )
    assert by_interest[1] > by_interest[0]

    def rank_by(score_col):
        return scored.sort_values([score_col, "unit_id"], ascending=[False, True])

    def compute_lift(df):
        return round(
            df.groupby("actual_treatment").actual_conversion.mean().diff()[1], 4
        )

    n = len(scored)
    by_uplift = rank_by("uplift_score")
    overlap = len(
        {*by_uplift.unit_id[: n // 5]}
        & {*rank_by("plain_response_score").unit_id[: n // 5]}
    )
    assert summary[:4] == (n, round(scored.actual_conversion.mean(), 4), 0.2, n // 5)
    assert summary[4:6] == (overlap, round(overlap / (n // 5), 4))
    assert summary[6:] == (
        compute_lift(by_uplift.head(n // 10)),
        compute_lift(by_uplift.tail(n // 10)),
    )


def test_portfolio_handles_edge_case_data_and_reconciles_row_counts(
    spark, odd_dir, tmp_path
):
    outcomes = as_pandas(
        portfolio_report_job(spark, odd_dir, str(tmp_path), SMALL_JOB)
    ).set_index("analysis")
    assert outcomes.error.isna().all() and outcomes.status.eq("ok").all()
    assert outcomes.loc["uplift", "churn_rate":].isna().all()
    assert outcomes.drop("uplift").loc[:, "churn_rate":].notna().all(axis=None)

    published = Output(spark, tmp_path).current()
    for name, source in (("subscription", "subscribers"), ("media", "viewers")):
        n_excluded = spark.read.parquet(published.path(f"{name}/set_aside")).count()
        assert outcomes.n_customers[name] + n_excluded == len(table(odd_dir, source))
    report = read_json(spark, published.path("report"))
    assert report["generated_at"].endswith("+00:00")
    assert report["cross_domain_comparison"]["top_driver_by_domain"] == {
        summary["domain"]: outcomes.top_driver[name]
        for name, summary in report["domains"].items()
    }
    assert "recency" not in [
        entry["feature"] for entry in report["domains"]["retail"]["top_drivers"]
    ]
    assert set(report["domains"]["media"]["churn_by_plan"]) == {
        "Basic",
        "Premium",
        "premium",
    }


def test_cli_reports_failed_skipped_and_successful_analyses(spark, small_dir, tmp_path):
    table(small_dir, "campaign_recipients").drop(columns="unit_id").to_csv(
        tmp_path / "mail.csv", index=False
    )
    table(small_dir, "subscribers").drop(columns="churn").to_csv(
        tmp_path / "unlabelled.csv", index=False
    )
    inputs = {
        "--uplift": "mail.csv",
        "--subscription": "unlabelled.csv",
        "--retail": "nowhere",
        "--output": "out",
    }
    arguments = [f"{option}={tmp_path / name}" for option, name in inputs.items()]
    assert cli.main(["portfolio", *arguments, *SMALL_FOREST_OPTIONS]) == 1

    published = Output(spark, tmp_path / "out").current()
    statuses = {
        row.analysis: row.status
        for row in portfolio_outcomes(spark, published).collect()
    }
    assert statuses == {
        "subscription": "failed",
        "media": "skipped",
        "retail": "failed",
        "uplift": "ok",
    }
    assert list_names(spark, published.folder) == ["report", "uplift"]
    report = read_json(spark, published.path("report"))
    assert report["domains"] == {"subscription": None, "media": None, "retail": None}
    assert (
        "missing required column(s): churn" in report["domain_errors"]["subscription"]
    )
    assert report["cross_domain_comparison"]["auc_by_domain"] == {}


def test_cli_applies_business_settings_and_column_mappings(spark, small_dir, tmp_path):
    mappings = {
        "media": ("viewers", "churned", "churn"),
        "retail": ("invoice_lines", "customer_id", "buyer"),
    }
    mappings["uplift"] = "campaign_recipients", "segment", "arm"
    arguments = [
        "--segments=5",
        "--horizon-months=36",
        "--inactive-after-days=60",
        "--targeted-share=0.1",
    ]
    for name, (source, column, alias) in mappings.items():
        load_table(spark, small_dir, source).withColumnRenamed(
            column, alias
        ).write.parquet(f"{tmp_path}/{source}")
        arguments += [
            f"--{name}={tmp_path}/{source}",
            f"--{name}-column={alias}={column}",
        ]
    assert (
        cli.main(
            ["portfolio", *arguments, f"--output={tmp_path}/out", *SMALL_FOREST_OPTIONS]
        )
        == 0
    )

    report = read_json(spark, Output(spark, tmp_path / "out").current().path("report"))
    assert [
        len(report["domains"][name]["segments"]) for name in ("media", "retail")
    ] == [5, 5]
    assert report["domains"]["retail"]["churn_definition"].startswith(
        "More than 60 days"
    )
    overlap = report["uplift"]["targeting_overlap"]
    assert overlap["top_pct_compared"] == 0.1
    assert (
        overlap["n_customers_in_top_group"]
        == report["uplift"]["n_customers_scored"] // 10
    )
    viewers, shoppers = (
        pd.concat(map(pd.read_csv, tmp_path.glob(f"out/{name}/scored_customers/*.csv")))
        for name in ("media", "retail")
    )
    np.testing.assert_allclose(
        viewers.clv, viewers.monthly_fee * np.minimum(36, 12 / viewers.churn_prob)
    )
    assert (
        shoppers.recency.between(61, 90).any()
        and shoppers.label.eq(shoppers.recency > 60).all()
    )


@pytest.mark.parametrize("splitting", [[], ["--no-multiline"]])
def test_retail_job_on_dirty_latin_1_csv_matches_table_input(
    spark, small_dir, tmp_path, splitting
):
    lines = (
        table(small_dir, "invoice_lines")
        .drop(columns="loaded_at")
        .assign(description='crème, "brûlée"')
    )
    (tmp_path / "in").mkdir()
    lines[::2].to_csv(
        tmp_path / "in/a.csv",
        index=False,
        encoding="latin-1",
        date_format="%d/%m/%Y %H:%M",
    )
    lines.iloc[1::2, ::-1].to_csv(
        tmp_path / "in/b.csv",
        index=False,
        encoding="latin-1",
        date_format="%Y-%m-%dT%H:%M",
    )
    # Synthetic record: an unquoted thousands separator shifts the customer ID into the country column.
    malformed_record = "1,a,2,23/07/2025 09:08,1,250.00,17850,UK"
    (tmp_path / "in/c.csv").write_text(
        f"{','.join(REQUIRED_COLUMNS)}\n{malformed_record}\n"
    )
    arguments = [
        f"--input={tmp_path}/in",
        f"--output={tmp_path}/out",
        "--date-format=dd/MM/yyyy HH:mm",
        *splitting,
    ]
    assert cli.main(["retail", *arguments, *SMALL_FOREST_OPTIONS]) == 0

    columns = ["customer_id", "recency", "frequency", "monetary"]
    scored = pd.concat(map(pd.read_csv, tmp_path.glob("out/scored_customers/*.csv")))
    expected = as_pandas(retail_rfm_table(spark, small_dir).where("frequency > 0"))
    np.testing.assert_allclose(
        *(df[columns].sort_values("customer_id") for df in (scored, expected))
    )
    rejected = spark.read.parquet(
        Output(spark, tmp_path / "out").current().path("unreadable_records")
    )
    assert rejected.select("reason", "record").collect() == [
        ("ragged", malformed_record)
    ]


def test_cli_analyses_csv_without_optional_columns(spark, small_dir, tmp_path, capsys):
    required = [
        "monthly_fee",
        "watch_hours",
        "churned",
        "last_login_days",
        "customer_id",
    ]
    table(small_dir, "viewers")[required].to_csv(tmp_path / "viewers.csv", index=False)
    arguments = [f"--input={tmp_path}/viewers.csv", f"--output={tmp_path}/out"]
    assert cli.main(["media", *arguments, *SMALL_FOREST_OPTIONS]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["churn_by_plan"] == {}
    assert len(summary["top_drivers"]) == 3


@pytest.mark.parametrize(
    ("analyse", "source", "damage", "message"),
    [
        (
            analyse_invoices,
            "invoice_lines",
            lambda df: df.drop("quantity"),
            "missing required.*quantity",
        ),
        (
            analyse_viewers,
            "viewers",
            lambda df: df.drop("watch_hours"),
            "missing required.*watch_hours",
        ),
        (
            analyse_subscribers,
            "subscribers",
            lambda df: df.where("churn = 'No'"),
            "only one class",
        ),
        (analyse_subscribers, "subscribers", lambda df: df.limit(3), "at least 4"),
        (
            analyse_experiment,
            "campaign_recipients",
            lambda df: df.where("segment != 'No E-Mail'"),
            "control arm is empty",
        ),
        (
            analyse_experiment,
            "campaign_recipients",
            lambda df: df.withColumn("conversion", lit(0)),
            "one class",
        ),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, small_dir, analyse, source, damage, message
):
    with pytest.raises(InputError, match=message):
        analyse(damage(load_table(spark, small_dir, source)))


def test_invalid_labels_are_quarantined_or_raise_in_strict_mode(
    spark, odd_dir, tmp_path
):
    with pytest.raises(InputError, match="unreadable"):
        media_clean_labels(spark, odd_dir, str(tmp_path), strict=True)
    assert Output(spark, tmp_path).versions() == []

    statuses = as_pandas(media_clean_labels(spark, odd_dir, str(tmp_path)))
    quarantine = as_pandas(
        spark.read.parquet(Output(spark, tmp_path).current().path("quarantine"))
    )
    assert set(quarantine.customer_id) == set(
        statuses.customer_id[statuses.status != "ok"]
    )
    assert (
        quarantine.churned[quarantine.reason == "bad_label"]
        .isin(["Y", "2", "1.0"])
        .all()
    )
