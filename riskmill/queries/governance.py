"""Model governance queries covering model cards, the registry, monitoring reports and promotions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import LEDGER, LOAN_KEY
from riskmill.models.model import PREDICTION_SCHEMA
from riskmill.models.store import parse_valid_cards
from riskmill.months import month_range, add_months
from riskmill.operators.cards import (
    DEPLOYED_FOLDER,
    auc_trend,
    filter_candidates,
    metrics_by_split,
    extract_baselines,
    top_features,
)
from riskmill.plans.gold import build_gold
from riskmill.plans.inventory import refreshed_months
from riskmill.plans.late_ledger import refresh_late_ledger
from riskmill.plans.monitoring import (
    Monitored,
    monitor,
    performance_by_month,
    stored_reports,
    summarize_reports,
)
from riskmill.plans.promotion import promote, update_registry
from riskmill.plans.scoring import score_loans
from riskmill.plans.silver import load_silver_table
from riskmill.queries.data import (
    BASELINE_CARDS,
    HORIZON,
    LATE_LEDGER,
    PREDICTIONS,
    LendingData,
)
from riskmill.runtime import materialize, run_concurrently
from riskmill.settings import DEFAULTS
from riskmill.sources.tables import needs_rebalance

PROMOTION_RUNS = month_range(date(2024, 4, 1), date(2025, 8, 1))


def model_card_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's hyperparameters and per-split metrics, skipping corrupt model cards."""
    return metrics_by_split(
        filter_candidates(LendingData(spark, data_dir).models.cards())
    ).drop("row_count", "positive_rate")


def candidate_auc_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate AUCs in order of training end date, with the deployed model flagged."""
    return auc_trend(LendingData(spark, data_dir).models.cards())


def candidate_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's top 20 features by importance, and how many candidates rank each in their top 20."""
    return top_features(
        filter_candidates(LendingData(spark, data_dir).models.cards()),
        DEFAULTS.training.top_features,
    )


def model_card_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training deciles of each candidate's top features from its stored model card."""
    baselines_df = extract_baselines(
        filter_candidates(
            parse_valid_cards(LendingData(spark, data_dir).raw(BASELINE_CARDS))
        )
    )
    return baselines_df.select(
        "*", F.posexplode("deciles").alias("place", "decile_value")
    ).selectExpr(
        "folder",
        "feature",
        "place + 1 as decile",
        "model_version",
        "feature_rank",
        "decile_value",
    )


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each candidate's out-of-time metrics into the model registry and return the stored registry."""
    model_store = LendingData(spark, data_dir).models
    update_registry(model_store)
    return model_store.registry()


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each month since deployment and summarize its performance, breach flags and drift."""
    data = LendingData(spark, data_dir)
    features_df = data.monitored_features(data.models.training_end(DEPLOYED_FOLDER))
    label_months = [add_months(month, HORIZON) for month in _get_scoring_months(data)]
    tables = Monitored(data.raw(PREDICTIONS), data.clean(LEDGER), features_df)
    monitor(tables, data.models, data.mart.reports, label_months)
    return summarize_reports(stored_reports(data.mart))


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model by month: initially the best candidate, replaced only after a monitoring breach."""
    return _replay_promotions(spark, data_dir).models.deployments.read()


def promotion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored promotion audit log, with the trigger and reason for each promotion."""
    return (
        _replay_promotions(spark, data_dir)
        .models.promotion_log.read()
        .drop("promoted_at")
    )


def promoted_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's new loans with the model serving that month, using that model's preprocessing."""
    data = _replay_promotions(spark, data_dir)
    serving_months = [
        month
        for month, live_model in data.models.live_models(PROMOTION_RUNS).items()
        if live_model.folder
    ]
    score_loans(
        materialize(data.features(serving_months), "features"),
        data.models,
        data.mart.predictions,
        serving_months,
    )
    deployments_df = data.models.deployments.read().select(
        F.col("run_month").alias("snapshot_date"), "deployed_folder"
    )
    scores_df = data.mart.predictions.read_or_empty(PREDICTION_SCHEMA).join(
        F.broadcast(deployments_df), "snapshot_date"
    )
    return scores_df.select(
        *LOAN_KEY,
        "snapshot_date",
        "deployed_folder",
        "model_version",
        "prediction_score"
    )


def late_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datamart, backfill late-arriving ledger rows, and report monthly row counts and alert changes."""
    data = LendingData(spark, data_dir)
    mart = data.mart
    feeds = data.feeds
    predictions_df = data.raw(PREDICTIONS)
    ledger_df = data.raw(LEDGER)
    ledger_path = data.tables.table(LEDGER).path
    run_concurrently(
        spark,
        lambda: mart.bronze.table(LEDGER).replace_all(
            ledger_df, needs_rebalance(ledger_df, ledger_path)
        ),
        lambda: load_silver_table(LEDGER, data.tables, mart.silver),
        lambda: build_gold(feeds, mart),
    )
    tables = Monitored(
        predictions_df, mart.silver.table(LEDGER).read(), mart.feature_store.read()
    )
    monitor(
        tables,
        data.models,
        mart.reports,
        [add_months(month, HORIZON) for month in _get_scoring_months(data)],
    )
    previous_reports_df = materialize(stored_reports(mart), "reports")
    refresh_late_ledger(
        mart,
        data.models,
        data.raw(LATE_LEDGER),
        feeds=feeds,
        predictions=predictions_df,
    )
    return refreshed_months(mart, previous_reports_df, stored_reports(mart))


def _get_scoring_months(data: LendingData) -> list[date]:
    latest_snapshot_date = data.raw(PREDICTIONS).agg(F.max("snapshot_date")).first()[0]
    return (
        month_range(DEFAULTS.deployment_date, latest_snapshot_date)
        if latest_snapshot_date
        else []
    )


def _replay_promotions(spark: SparkSession, data_dir: str) -> LendingData:
    data = LendingData(spark, data_dir)
    reports_df = performance_by_month(
        data.raw(PREDICTIONS), data.clean(LEDGER), _get_scoring_months(data)
    )
    promote(data.models, reports_df, PROMOTION_RUNS)
    return data
