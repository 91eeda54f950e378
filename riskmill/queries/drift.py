"""Queries that measure feature and score drift against the baseline month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import CLICK_MEASURES, CLICKSTREAM, SNAPSHOT_KEY
from riskmill.functions.dates import in_months, month_start
from riskmill.models.store import parse_valid_cards
from riskmill.operators import drift
from riskmill.operators.cards import DEPLOYED_FOLDER, extract_baselines
from riskmill.operators.density import compute_density_curves
from riskmill.operators.features import feature_columns
from riskmill.operators.ordering import approximate_quantiles_by_group
from riskmill.plans.monitoring import drift_by_month
from riskmill.plans.training import train_split
from riskmill.queries.data import (
    BASELINE_CARDS,
    BASELINE_MONTH,
    PREDICTIONS,
    LendingData,
)
from riskmill.runtime import materialize
from riskmill.settings import DEFAULTS

FIGURES = ("delay_from_due_date", "credit_utilization_ratio", "monthly_inhand_salary")
CATEGORICAL = ("credit_mix", "payment_of_min_amount", "payment_behaviour")


def psi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) for all 20 clickstream measures."""
    clicks_df = _load_monthly_clicks(spark, data_dir)
    bin_edges = drift.fit_bin_edges(
        clicks_df.filter(in_months("snapshot_date", [BASELINE_MONTH])), CLICK_MEASURES
    )
    return drift.numeric_psi(
        clicks_df, CLICK_MEASURES, "snapshot_month", BASELINE_MONTH, bin_edges
    )


def csi_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clickstream measure's monthly mean shift in baseline standard deviations, with its severity."""
    shifts_df = drift.mean_shift(
        _load_monthly_clicks(spark, data_dir),
        CLICK_MEASURES,
        "snapshot_month",
        BASELINE_MONTH,
    )
    return shifts_df.withColumn(
        "csi_category", drift.classify_severity("csi", DEFAULTS.monitoring.csi_limits)
    )


def approx_monthly_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly deciles for each clickstream measure in a single pass."""
    deciles_df = approximate_quantiles_by_group(
        _load_monthly_clicks(spark, data_dir), CLICK_MEASURES, 10, ["snapshot_month"]
    )
    return deciles_df.selectExpr(
        "variable",
        "snapshot_month",
        "cut_no as decile",
        "quantile as decile_value",
        "value_count",
    )


def approx_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI for numeric financial features using approximate baseline deciles, returned as ``edges``."""
    financials_df = _load_dated_financials(spark, data_dir)
    variables = [*FIGURES, "total_emi_per_month"]
    bin_edges = drift.fit_approximate_bin_edges(
        financials_df.filter(F.col("snapshot_date") == BASELINE_MONTH), variables
    )
    edges_col = F.coalesce(
        *[
            F.when(F.col("variable") == name, F.lit(bin_edges.get(name)))
            for name in variables
        ]
    )
    return (
        drift.numeric_psi(
            financials_df, variables, "snapshot_date", BASELINE_MONTH, bin_edges
        )
        .filter(F.col("variable").isin(list(bin_edges)))
        .select(
            "variable",
            "snapshot_date",
            "row_count",
            edges_col.cast("array<double>").alias("edges"),
            "psi",
        )
    )


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI for prediction scores, an early warning signal that requires no labels."""
    scores_df = LendingData(spark, data_dir).raw(PREDICTIONS)
    psi_df = drift.numeric_psi(
        scores_df, ["prediction_score"], "snapshot_date", BASELINE_MONTH
    ).drop("variable")
    return psi_df.withColumn(
        "psi_category", drift.classify_severity("psi", DEFAULTS.monitoring.psi_limits)
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly share with its baseline share to show which categories drive drift."""
    return _compute_category_drift(spark, data_dir).filter(
        F.col("category").isNotNull()
    )


def psi_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI for categorical financial features, including categories that appear or disappear."""
    return drift.categorical_psi(
        _compute_category_drift(spark, data_dir), "snapshot_date"
    ).filter("value_count > 0")


def csi_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the characteristic stability index (CSI) for numeric financial features across model score bands."""
    data = LendingData(spark, data_dir)
    scores_df = data.raw(PREDICTIONS)
    financials_df = data.financial_figures()
    return drift.score_band_csi(
        scores_df, financials_df, SNAPSHOT_KEY, FIGURES, "snapshot_date", BASELINE_MONTH
    )


def density_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly kernel density estimates for numeric financial features, to plot against the baseline."""
    curves_df = compute_density_curves(
        _load_dated_financials(spark, data_dir), FIGURES, "snapshot_date"
    )
    is_baseline = (F.col("snapshot_date") == BASELINE_MONTH).alias("is_baseline")
    return curves_df.select(
        "variable", "snapshot_date", "point_no", is_baseline, "x", "density"
    )


def stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly PSI, CSI and severity for monitored features against the deployed model's last training month."""
    data = LendingData(spark, data_dir)
    baseline_month = data.models.training_end(DEPLOYED_FOLDER)
    return drift_by_month(
        data.monitored_features(baseline_month),
        baseline_month,
        data.months_since_deployment,
    )


def active_book_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``stability_report`` over all active loans. Nulls and zeros from older loans dilute measured drift."""
    data = LendingData(spark, data_dir)
    baseline_month = data.models.training_end(DEPLOYED_FOLDER)
    return drift_by_month(
        data.monitored_features(baseline_month, "active"),
        baseline_month,
        data.months_since_deployment,
    )


def card_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly PSI for each model's top features from its card's training deciles, without training data."""
    data = LendingData(spark, data_dir)
    baselines_df = materialize(
        extract_baselines(parse_valid_cards(data.raw(BASELINE_CARDS))), "baselines"
    )
    psi_df = drift.saved_decile_psi(
        data.features(data.months_since_deployment), baselines_df, "snapshot_date"
    )
    return psi_df.withColumn(
        "psi_category", drift.classify_severity("psi", DEFAULTS.monitoring.psi_limits)
    )


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's information value (IV) for predicting default on the training split."""
    train_df = materialize(
        train_split(LendingData(spark, data_dir).training_set()), "train-rows"
    )
    numeric_columns = [
        name
        for name in feature_columns(train_df)
        if name not in DEFAULTS.features.categorical
    ]
    return drift.information_value(train_df, numeric_columns).withColumnRenamed(
        "variable", "feature"
    )


def _load_monthly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks_df = LendingData(spark, data_dir).raw(CLICKSTREAM)
    valid_df = clicks_df.filter(
        F.col("customer_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    return valid_df.withColumn("snapshot_month", month_start("snapshot_date"))


def _load_dated_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        LendingData(spark, data_dir)
        .financial_figures()
        .filter(F.col("snapshot_date").isNotNull())
    )


def _compute_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.category_drift(
        _load_dated_financials(spark, data_dir),
        CATEGORICAL,
        "snapshot_date",
        BASELINE_MONTH,
    )
