"""Queries for loan default labels."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.feeds import FEEDS, LEDGER
from riskmill.operators.cleaning import clean
from riskmill.operators.labels import build_ever_overdue_labels, get_restated_labels
from riskmill.operators.profiling import compute_value_shares
from riskmill.plans.gold import build_label_store, build_monthly_labels
from riskmill.queries.data import HORIZON, LATE_LEDGER, LendingData
from riskmill.settings import DEFAULTS


def gold_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store monthly labels indicating whether each loan is overdue at four months on book."""
    data = LendingData(spark, data_dir)
    build_label_store(data.clean(LEDGER), data.mart.label_store, data.ready_months)
    return data.mart.label_store.read()


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each label per month of the label store, to help detect anomalous months."""
    data = LendingData(spark, data_dir)
    return compute_value_shares(
        build_monthly_labels(data.clean(LEDGER), data.ready_months),
        "label",
        ["snapshot_date"],
    )


def label_ever_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each loan after the warm-up period by whether it was ever overdue."""
    return build_ever_overdue_labels(
        LendingData(spark, data_dir).clean(LEDGER), DEFAULTS.history.warmup_end
    )


def label_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-month labels added or changed by late-arriving ledger rows, identifying months to reprocess."""
    data = LendingData(spark, data_dir)
    return get_restated_labels(
        data.clean(LEDGER),
        clean(data.raw(LATE_LEDGER), FEEDS[LEDGER].cleaning),
        HORIZON,
    )
