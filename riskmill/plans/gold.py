"""Gold layer: the monthly feature store and label store."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from riskmill.functions.dates import in_dates
from riskmill.operators.features import CleanFeeds, build_feature_store_rows
from riskmill.operators.labels import build_snapshot_labels
from riskmill.operators.readiness import ready_months
from riskmill.runtime import run_concurrently, working_tables
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Datamart, Table

logger = logging.getLogger(__name__)


def build_gold(
    feeds: CleanFeeds,
    mart: Datamart,
    months: Sequence[date] | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Build both stores for the given months (all by default), overwriting only the months built.

    All months are processed in one query plan per store, with the same result as building them individually.
    """
    target_months = get_ready_months(feeds, months, settings)
    run_concurrently(
        mart.spark,
        lambda: build_feature_store(feeds, mart.feature_store, target_months, settings),
        lambda: build_label_store(
            feeds.ledger, mart.label_store, target_months, settings
        ),
    )


def build_feature_store(
    feeds: CleanFeeds,
    store: Table,
    months: Sequence[date],
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite the feature partitions for the given ready ``months``, clearing any that no longer have rows."""
    with working_tables():
        store.rebuild(
            build_feature_store_rows(feeds, months, settings.features), months
        )


def build_label_store(
    ledger: DataFrame,
    store: Table,
    months: Sequence[date],
    settings: Settings = DEFAULTS,
) -> None:
    """Overwrite the label partitions for the given ready ``months``, clearing any that no longer have rows."""
    store.rebuild(build_monthly_labels(ledger, months, settings), months)


def get_ready_months(
    feeds: CleanFeeds, months: Sequence[date] | None, settings: Settings = DEFAULTS
) -> list[date]:
    """Return the months with complete click history. Other months are skipped for both features and labels."""
    ready = ready_months(feeds.click_dates, settings.features.lookback_months, months)
    if skipped := sorted(set(months or ()) - set(ready)):
        logger.warning(
            "No gold for %s: the click history is incomplete.",
            ", ".join(map(str, skipped)),
        )
    return ready


def build_monthly_labels(
    ledger: DataFrame, months: Iterable[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the label store rows whose ``snapshot_date`` is in ``months``."""
    return build_snapshot_labels(
        ledger.filter(in_dates("snapshot_date", months)), settings.horizon_months
    )
