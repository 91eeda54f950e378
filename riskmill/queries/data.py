"""Access to a directory of lending tables and the derived views shared by the queries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskmill.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LEDGER
from riskmill.functions.sql import quoted
from riskmill.models.store import ImportedModelStore, ModelStore
from riskmill.operators.cleaning import CleaningRules, clean
from riskmill.operators.features import (
    CleanFeeds,
    click_window,
    filter_new_loans,
    build_feature_store_rows,
)
from riskmill.operators.labels import add_outcomes, get_loan_outcomes
from riskmill.operators.readiness import ready_months
from riskmill.operators.splits import (
    TrainingWindow,
    rolling_windows,
    get_window_as_of,
    collect_windows_by_cutoff,
)
from riskmill.plans.gold import build_monthly_labels
from riskmill.runtime import map_concurrently, materialize, new_scratch_path
from riskmill.settings import DEFAULTS
from riskmill.sources.tables import Datamart, Layer
from riskmill.streaming.merge import LiveTables

LATE_LEDGER = "lms_loan_late"
PREDICTIONS = "model_predictions"
FEED_LINES = "feed_lines"
BASELINE_CARDS = "baseline_cards"

# Reference dates for single-month runs, one-off training runs, and the drift baseline.
RUN_MONTH = date(2024, 6, 1)
TRAINING_DAY = date(2024, 5, 1)
BASELINE_MONTH = date(2024, 1, 1)

HORIZON = DEFAULTS.horizon_months
LOOKBACK = DEFAULTS.features.lookback_months


class LendingData:
    """Reader for the ``<name>.parquet`` tables in a directory. Each table is a file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = Layer(spark, str(data_dir), ".parquet")
        self._opened: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Read a table without cleaning it."""
        if name not in self._opened:
            self._opened[name] = self.tables.table(name).read()
        return self._opened[name]

    def clean(self, name: str) -> DataFrame:
        """Read a feed and apply its silver-layer cleaning rules."""
        return clean(self.raw(name), FEEDS[name].cleaning)

    @cached_property
    def feeds(self) -> CleanFeeds:
        """All four feeds, cleaned."""
        cleaned_dfs = map_concurrently(
            self.spark, self.clean, [ATTRIBUTES, FINANCIALS, CLICKSTREAM, LEDGER]
        )
        return CleanFeeds(
            *cleaned_dfs, click_dates=self.raw(CLICKSTREAM).select("snapshot_date")
        )

    @cached_property
    def mart(self) -> Datamart:
        """An initially empty datamart in a scratch directory."""
        return Datamart(self.spark, new_scratch_path(self.spark, "datamart"))

    @cached_property
    def live(self) -> LiveTables:
        """The streaming tables in ``mart``."""
        return LiveTables(self.mart)

    @cached_property
    def models(self) -> ModelStore:
        """A model store that reads the directory's exported models and writes new records to a scratch directory."""
        return ImportedModelStore(
            self.spark, new_scratch_path(self.spark, "models"), self.tables
        )

    @cached_property
    def ready_months(self) -> list[date]:
        """The months with a complete clickstream lookback window."""
        return ready_months(self.raw(CLICKSTREAM), LOOKBACK)

    @property
    def months_since_deployment(self) -> list[date]:
        """The ready months on or after the deployment date, when scoring starts."""
        return [
            month for month in self.ready_months if month >= DEFAULTS.deployment_date
        ]

    def financial_figures(self) -> DataFrame:
        """Return financials that have a customer ID, with junk values set to null and source precision preserved."""
        return clean(
            self.raw(FINANCIALS), CleaningRules(junk=FEEDS[FINANCIALS].cleaning.junk)
        )

    def features(self, months: Sequence[date], population: str = "new") -> DataFrame:
        """Build feature store rows for ``months``, skipping months that are not ready."""
        eligible_months = sorted(set(months) & set(self.ready_months))
        return build_feature_store_rows(
            self.feeds,
            eligible_months,
            replace(DEFAULTS.features, population=population),
        )

    def monitored_features(
        self, baseline_month: date | None, population: str = "new"
    ) -> DataFrame:
        """Materialize the features monitored for drift, for the baseline month and the months since deployment."""
        features_df = self.features(
            [baseline_month, *self.months_since_deployment], population
        )
        monitored_columns = [
            *DEFAULTS.monitoring.numeric,
            *DEFAULTS.monitoring.categorical,
        ]
        return materialize(
            features_df.select("snapshot_date", *monitored_columns),
            "monitored-features",
        )

    def rolling_windows(self) -> DataFrame:
        """Derive the months of each retraining window from the ledger, without building features."""
        ledger_df = self.clean(LEDGER)
        loans_df = filter_new_loans(ledger_df, self.ready_months)
        labels_df = build_monthly_labels(ledger_df, self.ready_months)
        return rolling_windows(loans_df, labels_df, HORIZON, DEFAULTS.training.splits)

    @cached_property
    def training_windows(self) -> dict[date, TrainingWindow]:
        """The training windows, keyed by cutoff date."""
        return collect_windows_by_cutoff(self.rolling_windows(), HORIZON)

    @property
    def training_window(self) -> TrainingWindow:
        """The training window as of ``TRAINING_DAY``, which is empty if too few months have mature labels."""
        return get_window_as_of(self.training_windows, TRAINING_DAY) or TrainingWindow(
            {}, HORIZON
        )

    def training_set(self) -> DataFrame:
        """Return the feature rows for ``training_window`` with their labels and split assignments."""
        window = self.training_window
        return window.training_set(
            self.features(window.months),
            build_monthly_labels(self.feeds.ledger, window.label_months),
        )

    def scored_outcomes(self) -> DataFrame:
        """Return the predictions that have a known outcome, with the outcome in ``label``."""
        return add_outcomes(
            self.raw(PREDICTIONS), get_loan_outcomes(self.clean(LEDGER), HORIZON)
        )


def with_click_arrays(df: DataFrame) -> DataFrame:
    """Replace the 60 click feature columns with three array columns for readability."""
    window = click_window(DEFAULTS.features)
    column_groups = {
        "click_avgs": window.averages,
        "click_sums": window.sums,
        "click_last_month": window.last_month,
    }
    array_exprs = {
        columns[0]: f"array({', '.join(columns)}) as {name}"
        for name, columns in column_groups.items()
    }
    dropped_columns = set(window.columns) - set(array_exprs)
    return df.selectExpr(
        *[
            array_exprs.get(name, quoted(name))
            for name in df.columns
            if name not in dropped_columns
        ]
    )
