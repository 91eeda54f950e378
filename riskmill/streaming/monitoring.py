"""Incrementally update model performance and drift metrics from streaming feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskmill.feeds import LOAN_KEY
from riskmill.functions.dates import in_dates
from riskmill.operators.drift import (
    categorical_psi,
    compare_categories,
    classify_severity,
)
from riskmill.operators.encoding import category_counts
from riskmill.operators.joins import semi_join
from riskmill.operators.labels import add_outcomes, is_horizon_row
from riskmill.operators.metrics import THRESHOLD_METRIC_EXPRS, confusion_metrics
from riskmill.runtime import collect_distinct_dates, scratch_table
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Table
from riskmill.streaming.arrivals import StreamConfig
from riskmill.streaming.merge import MergedTable

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")
CONFUSION_MATRIX_SCHEMA = (
    "snapshot_date date, tp bigint, fp bigint, fn bigint, tn bigint"
)
CATEGORY_DRIFT_SCHEMA = "variable string, snapshot_date date, value_count bigint, psi double, psi_category string"


def update_confusion_metrics(
    ledger: DataFrame,
    predictions: DataFrame,
    metrics: MergedTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Update each scoring month's confusion matrix counts and rates as outcomes arrive in a ledger stream.

    A later row can flip a loan's label from 0 to 1, so labels are stored with the checkpoint. Each micro-batch counts
    only the predictions for loans with new or flipped labels, and retracts the previous counts for flipped labels.
    """
    outcomes = MergedTable(
        metrics.spark, f"{run.checkpoint}/outcomes", "loan_start_date"
    )

    def compute_signed_counts(
        scores: DataFrame, labels_df: DataFrame, sign: int
    ) -> DataFrame:
        counts = confusion_metrics(add_outcomes(scores, labels_df), ["snapshot_date"])
        return counts.select(
            "snapshot_date",
            *[(sign * F.col(name)).alias(name) for name in CONFUSION_COUNT_COLUMNS],
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = collect_distinct_dates(batch_df, "loan_start_date")
        incoming_labels = batch_df.groupBy(*LOAN_KEY).agg(F.max("label").alias("label"))
        existing_labels = semi_join(
            outcomes.read(months, before_batch=batch_id), batch_df.select(*LOAN_KEY)
        )
        joined_df = incoming_labels.join(
            existing_labels.withColumnRenamed("label", "old_label"), LOAN_KEY, "left"
        )
        with scratch_table(
            joined_df.filter("old_label is null or label > old_label"), "changed-labels"
        ) as changed_labels:
            loans = changed_labels.select(
                "customer_id", F.col("loan_start_date").alias("snapshot_date")
            )
            scores = semi_join(
                predictions.filter(in_dates("snapshot_date", months)), loans
            )
            retracted_labels = changed_labels.filter(
                "old_label is not null"
            ).withColumn("label", F.col("old_label"))
            grouped_deltas = (
                compute_signed_counts(scores, changed_labels, 1)
                .union(compute_signed_counts(scores, retracted_labels, -1))
                .groupBy("snapshot_date")
            )
            metrics.merge(
                grouped_deltas.agg(
                    *[F.sum(name).alias(name) for name in CONFUSION_COUNT_COLUMNS]
                ),
                batch_id,
            )
            outcomes.merge(changed_labels.drop("old_label"), batch_id)

    labels = ledger.filter(is_horizon_row(settings.horizon_months)).select(
        *LOAN_KEY, F.col("dpd_flag").alias("label")
    )
    outcomes.declare(labels.schema, {"label": "max"})
    metrics.declare(
        StructType.fromDDL(CONFUSION_MATRIX_SCHEMA),
        dict.fromkeys(CONFUSION_COUNT_COLUMNS, "sum"),
        ["*", *THRESHOLD_METRIC_EXPRS],
    )
    return run.start(labels.writeStream.foreachBatch(process_batch))


def update_category_drift(
    stream_df: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str],
    drift: Table,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Update the PSI of a stream's categorical columns against a static ``baseline``, per snapshot date.

    Category counts are stored with the checkpoint, and PSI is recomputed for the dates in each micro-batch.
    """
    period_col = "snapshot_date"
    baseline_counts = Table(drift.spark, f"{run.checkpoint}/baseline", "variable")
    baseline_counts.replace_all(category_counts(baseline, columns))
    counts = MergedTable(drift.spark, f"{run.checkpoint}/counts")
    counts.declare(
        category_counts(baseline, columns, [period_col]).schema, {"count": "sum"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.merge(category_counts(batch_df, columns, [period_col]), batch_id)
        comparison_df = compare_categories(
            counts.read(collect_distinct_dates(batch_df, period_col)),
            baseline_counts.read(),
            period_col,
        )
        psi = categorical_psi(comparison_df, period_col).filter("value_count > 0")
        drift.replace_partitions(
            psi.withColumn(
                "psi_category", classify_severity("psi", settings.monitoring.psi_limits)
            )
        )

    drift.declare(CATEGORY_DRIFT_SCHEMA)
    valid_df = stream_df.filter(F.col(period_col).isNotNull()).select(
        period_col, *columns
    )
    return run.start(valid_df.writeStream.foreachBatch(process_batch))
