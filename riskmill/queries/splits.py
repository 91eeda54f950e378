"""Training set and data split queries."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.feeds import LEDGER, LOAN_KEY
from riskmill.operators.features import distinct_loans, filter_new_loans
from riskmill.operators.labels import get_loan_outcomes
from riskmill.operators.splits import add_stratified_folds, compute_split_sizes
from riskmill.plans.model_ready import (
    build_model_ready,
    decode_indicators,
    write_split_labels,
)
from riskmill.queries.data import HORIZON, LendingData, with_click_arrays
from riskmill.settings import DEFAULTS


def calendar_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled loans to disjoint splits by start month, counting back from the latest start date."""
    data = LendingData(spark, data_dir)
    write_split_labels(data.clean(LEDGER), data.mart.split_labels)
    return data.mart.split_labels.read()


def model_ready_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history as imputed, encoded splits. ``hot_columns`` lists each row's active one-hot columns."""
    data = LendingData(spark, data_dir)
    build_model_ready(data.feeds, data.mart)
    features = with_click_arrays(
        decode_indicators(data.mart.split_features.read(), "hot_columns")
    )
    # Use a shuffle hash join with labels as the build side to avoid sorting or spilling the wide feature rows.
    return (
        data.mart.split_labels.read()
        .hint("shuffle_hash")
        .join(features, [*LOAN_KEY, "split"])
    )


def mature_training_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest nine months with mature labels, and their splits, for each retraining date."""
    return LendingData(spark, data_dir).rolling_windows()


def rolling_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and default rate per split for each monthly retraining."""
    data = LendingData(spark, data_dir)
    ledger = data.clean(LEDGER)
    loans_with_features = distinct_loans(filter_new_loans(ledger, data.ready_months))
    return compute_split_sizes(
        data.rolling_windows(),
        get_loan_outcomes(ledger, HORIZON).join(loans_with_features, LOAN_KEY),
    )


def lagged_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time training set: monthly features joined to labels from four months later, split by time."""
    return with_click_arrays(LendingData(spark, data_dir).training_set())


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mature loan to one of two stratified folds using a seeded shuffle."""
    search_settings = DEFAULTS.training.search
    outcomes = get_loan_outcomes(LendingData(spark, data_dir).clean(LEDGER), HORIZON)
    return add_stratified_folds(
        outcomes, LOAN_KEY, search_settings.folds, search_settings.seed
    )
