"""Loan default model training. All results are empty with fewer than nine mature months or no training rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY
from riskmill.models.boosting import FittedModel, TreeSettings, fit_model
from riskmill.models.search import search_model
from riskmill.models.store import ModelStore
from riskmill.months import month_range
from riskmill.operators.cards import metrics_by_split
from riskmill.operators.labels import add_lagged_labels
from riskmill.plans.gold import build_gold, build_monthly_labels
from riskmill.plans.training import backtest, retrain, train_split, version_of
from riskmill.queries.data import HORIZON, TRAINING_DAY, LendingData
from riskmill.runtime import (
    create_empty_df,
    create_local_df,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from riskmill.settings import DEFAULTS

BACKTEST_RUNS = month_range(date(2024, 4, 1), date(2024, 12, 1))
SEARCHED = {
    "n_estimators": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "row_share": "double",
    "column_share": "double",
    "min_leaf": "int",
}
SAVED_SCORES_SCHEMA = (
    "customer_id string, loan_start_date date, snapshot_date date, model_version string,"
    " prediction_score double, score_before_save double"
)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the six training months, then score both the training and holdout months."""
    dataset_df, fitted = _fit_model(LendingData(spark, data_dir))
    if fitted is None:
        return dataset_df.selectExpr(
            *LOAN_KEY, "split", "label", "double(null) as prediction_score"
        ).limit(0)
    return fitted.model.add_score(dataset_df).select(
        *LOAN_KEY, "split", "label", "prediction_score"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by normalized split gain, as candidates for drift monitoring."""
    _, fitted = _fit_model(LendingData(spark, data_dir))
    top_features = (
        fitted.importances[: DEFAULTS.training.top_features] if fitted else []
    )
    return create_local_df(
        spark,
        [
            (rank, feature.name, feature.source_column, gain)
            for rank, (feature, gain) in enumerate(top_features, 1)
        ],
        "feature_rank int, feature string, source_column string, importance double",
    )


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a seeded random search and return each trial's cross-validated AUC. The best trial is flagged and refit."""
    data = LendingData(spark, data_dir)
    train_df = materialize(train_split(data.training_set()), "train-rows")
    search = (
        None
        if train_df.isEmpty()
        else search_model(train_df, version_of(data.training_window), DEFAULTS)
    )
    trials = [
        (
            trial.trial_no,
            *[getattr(trial.trees, name) for name in SEARCHED],
            trial.cv_auc,
            trial is search.best,
        )
        for trial in (search.trials if search else [])
    ]
    params_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in SEARCHED.items()
    )
    return create_local_df(
        spark, trials, f"trial_no int, {params_ddl}, cv_auc double, is_best boolean"
    )


def retrain_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one monthly retraining from the gold tables and return per-split metrics from the saved model card."""
    data = LendingData(spark, data_dir)
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    build_gold(
        data.feeds,
        data.mart,
        [month for month in data.ready_months if month <= TRAINING_DAY],
    )
    retrain(data.mart, model_store, [TRAINING_DAY])
    metrics_df = metrics_by_split(model_store.cards()).filter(F.col("row_count") > 0)
    return metrics_df.drop("folder", "n_estimators", "max_depth", "learning_rate")


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted model, then write both models' scores for all loans since deployment."""
    data = LendingData(spark, data_dir)
    scoring_df = data.features(data.months_since_deployment)
    (_, fitted), features = run_concurrently(
        spark, lambda: _fit_model(data), lambda: materialize(scoring_df, "features")
    )
    if fitted is None:
        return create_empty_df(spark, SAVED_SCORES_SCHEMA)
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    model_store.save(fitted.model.version, fitted.model)
    loaded_model = model_store.load(fitted.model.version)
    scores = loaded_model.add_score(
        fitted.model.add_score(features, "score_before_save")
    )
    version = F.lit(loaded_model.version).alias("model_version")
    data.mart.predictions.replace_partitions(
        scores.select(
            *LOAN_KEY, "snapshot_date", version, "prediction_score", "score_before_save"
        )
    )
    return data.mart.predictions.read()


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine monthly retrainings, scoring each model on its own out-of-time month."""
    data = LendingData(spark, data_dir)
    windows = {
        cutoff: window
        for cutoff, window in data.training_windows.items()
        if cutoff in BACKTEST_RUNS
    }
    features = data.features(
        [month for window in windows.values() for month in window.months]
    )
    labels = build_monthly_labels(
        data.feeds.ledger,
        {month for window in windows.values() for month in window.label_months},
    )
    return backtest(
        materialize(add_lagged_labels(features, labels, HORIZON), "labelled"),
        windows,
        TreeSettings(),
    )


def _fit_model(data: LendingData) -> tuple[DataFrame, FittedModel | None]:
    """Return the materialized dataset and a model fit on its train split with default hyperparameters."""
    dataset_df = materialize(data.training_set(), "training-set")
    if train_split(dataset_df).isEmpty():
        return dataset_df, None
    return dataset_df, fit_model(
        train_split(dataset_df),
        version_of(data.training_window),
        TreeSettings(),
        DEFAULTS,
    )
