"""Incremental refresh of the tables affected by late-arriving ledger rows."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import LEDGER
from riskmill.models.store import ModelStore
from riskmill.months import add_months
from riskmill.operators.cleaning import cast_to_declared_types, clean
from riskmill.operators.features import CleanFeeds, is_new_loan
from riskmill.operators.labels import is_horizon_row, is_label_row
from riskmill.plans.gold import build_feature_store, build_label_store, get_ready_months
from riskmill.plans.monitoring import Monitored, monitor, stored_reports
from riskmill.plans.silver import DELIVERY, late_table, load_silver_table, read_silver
from riskmill.runtime import (
    MAX_DISTINCT_DATES,
    collect_bounded,
    collect_distinct_dates,
    run_concurrently,
)
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Datamart

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The rebuilt silver ledger dates (None for undated rows), gold months and report label months."""

    ledger_dates: list[date | None]
    feature_months: list[date]
    label_months: list[date]
    report_months: list[date]


def refresh_late_ledger(
    mart: Datamart,
    models: ModelStore,
    late_df: DataFrame,
    settings: Settings = DEFAULTS,
    feeds: CleanFeeds | None = None,
    predictions: DataFrame | None = None,
) -> RefreshResult:
    """Append raw late-arriving rows to the ledger and refresh silver, gold and the reports to match a full rebuild.

    Late rows do not replace existing rows. They are stored alongside the bronze ledger, keyed by a content hash, so
    the refresh is idempotent, even after a failure, and later silver reruns include them. The other ``feeds`` and the
    ``predictions`` are read from the datamart unless provided.
    """
    late_df = cast_to_declared_types(late_df, {"snapshot_date": "date"})
    content_hash = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    delivery_id = "d{}_{}".format(*late_df.agg(F.count("*"), content_hash).first())
    ledger_rows = late_df.drop("received_at")
    late_table(mart.bronze, LEDGER).replace_partitions(
        ledger_rows.withColumn(DELIVERY, F.lit(delivery_id))
    )

    horizon = settings.horizon_months
    impact_flags = (
        clean(ledger_rows, settings.feeds[LEDGER].cleaning)
        .groupBy("snapshot_date")
        .agg(
            F.bool_or(
                is_new_loan() | F.lit(settings.features.population == "active")
            ).alias("features"),
            F.bool_or(is_label_row(horizon)).alias("labels"),
            F.bool_or(is_horizon_row(horizon)).alias("outcomes"),
        )
    )
    impact_flags = collect_bounded(impact_flags, MAX_DISTINCT_DATES, "distinct dates")

    def get_affected_months(flag: str) -> list[date]:
        return sorted(
            row[0] for row in impact_flags if row[flag] and row[0] and row[0].day == 1
        )

    ledger_dates = [row.snapshot_date for row in impact_flags]
    load_silver_table(LEDGER, mart.bronze, mart.silver, ledger_dates, settings)
    feeds = (
        replace(feeds, ledger=mart.silver.table(LEDGER).read())
        if feeds
        else read_silver(mart.silver)
    )
    ready = set(
        get_ready_months(
            feeds,
            sorted({*get_affected_months("features"), *get_affected_months("labels")}),
            settings,
        )
    )
    feature_months, label_months = (
        sorted(ready.intersection(get_affected_months(flag)))
        for flag in ("features", "labels")
    )
    run_concurrently(
        mart.spark,
        lambda: build_feature_store(
            feeds, mart.feature_store, feature_months, settings
        ),
        lambda: build_label_store(
            feeds.ledger, mart.label_store, label_months, settings
        ),
    )

    report_months = _find_stale_report_months(
        mart, models, feature_months, get_affected_months("outcomes"), horizon
    )
    tables = Monitored.in_datamart(mart)
    tables = tables if predictions is None else replace(tables, predictions=predictions)
    monitor(tables, models, mart.reports, report_months, settings)
    result = RefreshResult(ledger_dates, feature_months, label_months, report_months)
    logger.info("Late ledger rows taken in: %s.", result)
    return result


def _find_stale_report_months(
    mart: Datamart,
    models: ModelStore,
    feature_months: Collection[date],
    outcome_months: Collection[date],
    horizon: int,
) -> list[date]:
    """Return the label months of stored reports that depend on changed months.

    A report depends on the outcomes of its label month and of the previous month (for the KS rule), and on the
    features of its scoring month and of the live model's baseline month.
    """
    stale_months = []
    for folder, months in models.months_by_live_folder(
        collect_distinct_dates(stored_reports(mart), "label_snapshot")
    ).items():
        baseline_changed = models.training_end(folder) in feature_months
        stale_months += [
            month
            for month in months
            if baseline_changed
            or add_months(month, -horizon) in feature_months
            or month in outcome_months
            or add_months(month, -1) in outcome_months
        ]
    return sorted(stale_months)
