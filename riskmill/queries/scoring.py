"""Batch scoring queries that use the stored models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY, SNAPSHOT_KEY
from riskmill.models.inputs import audit_inputs, build_input_vector
from riskmill.models.model import PREDICTION_SCHEMA
from riskmill.operators.cards import DEPLOYED_FOLDER
from riskmill.operators.labels import add_lagged_labels
from riskmill.operators.metrics import rank_metrics
from riskmill.plans.gold import build_monthly_labels
from riskmill.plans.scoring import score_loans
from riskmill.plans.shadow import evaluate_candidates
from riskmill.queries.data import HORIZON, LendingData
from riskmill.runtime import materialize
from riskmill.settings import DEFAULTS

# Unknown metric names are skipped with a warning.
SHADOW_METRICS = ("auc", "ks", "f1", "no_such_metric")


def align_to_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align new loans' features to the deployed model's inputs, handling columns added or dropped since training."""
    data = LendingData(spark, data_dir)
    features_df = data.features(data.months_since_deployment)
    input_vector = build_input_vector(
        data.models.load_inputs(DEPLOYED_FOLDER), features_df
    )
    return features_df.select(*LOAN_KEY, "snapshot_date", input_vector.alias("inputs"))


def score_new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new loans for each month since deployment and write the predictions with the model version."""
    data = LendingData(spark, data_dir)
    months = data.months_since_deployment
    predictions_table = data.mart.predictions
    score_loans(data.features(months), data.models, predictions_table, months)
    return predictions_table.read_or_empty(PREDICTION_SCHEMA)


def model_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the deployed model's inputs per month for missing columns, nulls and unseen categories."""
    data = LendingData(spark, data_dir)
    features_df = data.features(data.months_since_deployment)
    return audit_inputs(
        features_df, data.models.load_inputs(DEPLOYED_FOLDER), "snapshot_date"
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly AUC, Gini and KS of the stored model and the issued scores on the same loans.

    Loans with multiple issued scores are deduplicated by keeping the highest score.
    """
    data = LendingData(spark, data_dir)
    rescored_df = data.models.load(DEPLOYED_FOLDER).add_score(
        data.features(data.months_since_deployment), "stored"
    )
    issued_df = (
        data.scored_outcomes()
        .groupBy(*SNAPSHOT_KEY, "label")
        .agg(F.max("prediction_score").alias("issued"))
    )
    joined_df = rescored_df.join(issued_df, SNAPSHOT_KEY).select(
        "snapshot_date", "label", "stored", "issued"
    )
    scores_df = joined_df.unpivot(
        ["snapshot_date", "label"], None, "scorer", "prediction_score"
    )
    return rank_metrics(
        materialize(scores_df, "compared-scores"), ["snapshot_date", "scorer"]
    )


def candidate_shadow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selected metrics for each stored candidate model on every post-training month with mature labels."""
    data = LendingData(spark, data_dir)
    labels_df = build_monthly_labels(data.feeds.ledger, data.ready_months)
    labelled_df = materialize(
        add_lagged_labels(data.features(data.ready_months), labels_df, HORIZON),
        "labelled",
    )
    settings = replace(
        DEFAULTS, training=replace(DEFAULTS.training, metrics=SHADOW_METRICS)
    )
    return evaluate_candidates(labelled_df, data.models, settings)
