"""Model performance queries that evaluate issued scores against ledger outcomes four months later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import SNAPSHOT_KEY
from riskmill.operators.drift import outcomes_by_score_band
from riskmill.operators.joins import skew_safe_join
from riskmill.operators.metrics import (
    RANKING_METRICS,
    add_breach_flags,
    approximate_rank_metrics,
    compute_auc_intervals,
    compute_calibration,
    compute_confusion_by_cutoff,
    confusion_metrics,
    rank_metrics,
)
from riskmill.queries.data import BASELINE_MONTH, HORIZON, PREDICTIONS, LendingData
from riskmill.runtime import materialize
from riskmill.settings import DEFAULTS

CUTOFFS = tuple(step / 20 for step in range(1, 20))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid score with its loan's label and the month the label was observed."""
    label_snapshot = F.add_months("snapshot_date", HORIZON).alias("label_snapshot")
    outcomes_df = LendingData(spark, data_dir).scored_outcomes()
    return outcomes_df.select(
        *SNAPSHOT_KEY, "prediction_score", "model_version", label_snapshot, "label"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC, Gini and KS per month."""
    return rank_metrics(
        LendingData(spark, data_dir).scored_outcomes(), ["snapshot_date"]
    )


def auc_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly AUC with a 95% confidence interval to separate significant breaches from small-sample noise."""
    intervals_df = compute_auc_intervals(
        LendingData(spark, data_dir).scored_outcomes(), ["snapshot_date"]
    )
    return intervals_df.withColumn(
        "clearly_breached", F.col("auc_high") < DEFAULTS.monitoring.floors.auc
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly calibration of scores as default probabilities, which ranking metrics do not capture."""
    return compute_calibration(
        LendingData(spark, data_dir).scored_outcomes(), ["snapshot_date"]
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly confusion matrix, accuracy, precision, recall and F1 at a cutoff of 0.5."""
    return confusion_metrics(
        LendingData(spark, data_dir).scored_outcomes(), ["snapshot_date"]
    )


def cutoff_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold metrics, approval rate and default rate of approved loans per model version and cutoff."""
    metrics_df = compute_confusion_by_cutoff(
        LendingData(spark, data_dir).scored_outcomes(), CUTOFFS, ["model_version"]
    )
    return metrics_df.selectExpr(
        "*",
        "(fn + tn) / (tp + fp + fn + tn) as pass_rate",
        "try_divide(fn, fn + tn) as passed_default_rate",
    )


def breach_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert policy to every scored month, including months without outcomes."""
    data = LendingData(spark, data_dir)
    metrics_df = rank_metrics(data.scored_outcomes(), ["snapshot_date"]).select(
        "snapshot_date", *RANKING_METRICS
    )
    months_df = data.raw(PREDICTIONS).select("snapshot_date").distinct()
    return add_breach_flags(
        months_df.join(metrics_df, "snapshot_date", "left"),
        "snapshot_date",
        DEFAULTS.monitoring.floors,
    )


def model_lifetime_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact lifetime ranking metrics per model version, with the first and last month covered."""
    outcomes_df = materialize(
        LendingData(spark, data_dir).scored_outcomes().drop("customer_id"),
        "scored-outcomes",
    )
    date_ranges_df = outcomes_df.groupBy("model_version").agg(
        F.min("snapshot_date").alias("first_month"),
        F.max("snapshot_date").alias("last_month"),
    )
    return date_ranges_df.join(
        rank_metrics(outcomes_df, ["model_version"]), "model_version"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC, Gini and KS per model version from sketches, for when a full sort is too expensive."""
    return approximate_rank_metrics(
        LendingData(spark, data_dir).scored_outcomes(), ["model_version"]
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics per model version and credit mix. Conflicting mixes resolve to the minimum value."""
    data = LendingData(spark, data_dir)
    segments_df = (
        data.financial_figures()
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("credit_mix").alias("segment"))
    )
    outcomes_df = skew_safe_join(
        data.scored_outcomes(), segments_df, SNAPSHOT_KEY, "left"
    ).fillna({"segment": "Unknown"})
    return rank_metrics(outcomes_df, ["model_version", "segment"])


def score_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual default rates per month, binned by the baseline month's score deciles."""
    data = LendingData(spark, data_dir)
    baseline_df = data.raw(PREDICTIONS).filter(F.col("snapshot_date") == BASELINE_MONTH)
    return outcomes_by_score_band(data.scored_outcomes(), baseline_df, "snapshot_date")
