"""Queries that run each streaming job until it has processed all available input files."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import CLICKSTREAM, FEEDS, FINANCIALS, LEDGER, LOAN_KEY
from riskmill.operators.cards import DEPLOYED_FOLDER
from riskmill.operators.features import click_window
from riskmill.queries.data import BASELINE_MONTH, LATE_LEDGER, PREDICTIONS, LendingData
from riskmill.queries.drift import CATEGORICAL
from riskmill.runtime import new_scratch_path
from riskmill.settings import DEFAULTS
from riskmill.streaming.arrivals import StreamConfig, read_feed_stream
from riskmill.streaming.clicks import update_click_features
from riskmill.streaming.ledger import append_to_silver, upsert_labels
from riskmill.streaming.monitoring import (
    update_category_drift,
    update_confusion_metrics,
)
from riskmill.streaming.scoring import score_loan_stream


def stream_silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming row to the silver ledger exactly once and return the table."""
    data = LendingData(spark, data_dir)
    silver = data.live.ledger
    append_to_silver(
        _read_feed_stream(data, LEDGER), silver, _create_stream_config(spark)
    ).awaitTermination()
    return silver.read()


def stream_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each loan's ever-overdue label from on-time and late-arriving ledger rows."""
    data = LendingData(spark, data_dir)
    labels = data.live.labels
    ledger = _read_feed_stream(data, LEDGER).unionByName(
        _read_feed_stream(data, LEDGER, LATE_LEDGER)
    )
    upsert_labels(ledger, labels, _create_stream_config(spark)).awaitTermination()
    return labels.read().drop("start_month")


def stream_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each loan's three-month activity averages and sums as clicks arrive."""
    data = LendingData(spark, data_dir)
    activity = data.live.activity
    update_click_features(
        _read_feed_stream(data, CLICKSTREAM),
        data.raw(LEDGER),
        activity,
        _create_stream_config(spark),
    ).awaitTermination()
    window = click_window(DEFAULTS.features)
    return activity.read().selectExpr(
        *LOAN_KEY, "click_rows", *window.averages, *window.sums
    )


def stream_loan_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new loan once with the deployed model when its opening ledger row arrives."""
    data = LendingData(spark, data_dir)
    model = data.models.load(DEPLOYED_FOLDER)
    feeds = replace(data.feeds, ledger=_read_feed_stream(data, LEDGER))
    score_loan_stream(
        feeds, model, data.live.predictions, _create_stream_config(spark)
    ).awaitTermination()
    return data.live.predictions.read().drop("snapshot_date")


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each scoring month's confusion matrix counts and rates as ledger outcomes arrive."""
    data = LendingData(spark, data_dir)
    ledger = _read_feed_stream(data, LEDGER)
    metrics = data.live.confusion
    update_confusion_metrics(
        ledger, data.raw(PREDICTIONS), metrics, _create_stream_config(spark)
    ).awaitTermination()
    return metrics.read()


def stream_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the PSI of categorical financial features against the baseline month as applications arrive."""
    data = LendingData(spark, data_dir)
    drift = data.live.drift
    baseline = data.financial_figures().filter(F.col("snapshot_date") == BASELINE_MONTH)
    update_category_drift(
        _read_feed_stream(data, FINANCIALS),
        baseline,
        CATEGORICAL,
        drift,
        _create_stream_config(spark),
    ).awaitTermination()
    return drift.read()


def _read_feed_stream(
    data: LendingData, feed: str, table_name: str | None = None
) -> DataFrame:
    # File streams require a directory or glob. Wrap the name in braces so that single-file tables also work.
    path = re.sub(r"[^/]+$", r"{\g<0>}", data.tables.table(table_name or feed).path)
    return read_feed_stream(data.spark, path, FEEDS[feed])


def _create_stream_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_scratch_path(spark, "stream"))
