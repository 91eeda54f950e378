"""Build imputed and encoded train, validation, test and out-of-time sets from the full history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY
from riskmill.functions.dates import month_start
from riskmill.functions.sql import quoted
from riskmill.operators.encoding import fit_frequent_indicators, indicator_columns
from riskmill.operators.features import (
    CleanFeeds,
    add_loan_features,
    prune_feeds_for_start_months,
    unknown_loan_types,
)
from riskmill.operators.imputation import fill_nulls, fit_fill_rules
from riskmill.operators.labels import build_ever_overdue_labels
from riskmill.operators.splits import split_by_calendar
from riskmill.runtime import (
    collect_distinct_dates,
    run_concurrently,
    working_table,
    working_tables,
)
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Datamart, Table

logger = logging.getLogger(__name__)

INDICATOR_NAME = "indicator"


def build_model_ready(
    feeds: CleanFeeds, mart: Datamart, settings: Settings = DEFAULTS
) -> None:
    """Overwrite the features and labels of all four splits. Medians and indicators are fitted on train rows only.

    Out-of-vocabulary loan types do not drop any rows; they are reported in the gold table ``unknown_loan_types``.
    """
    write_split_labels(feeds.ledger, mart.split_labels, settings)

    def write_split_features() -> None:
        loans = mart.split_labels.read().select(*LOAN_KEY, "split")
        pruned_feeds = prune_feeds_for_start_months(
            feeds,
            collect_distinct_dates(loans, month_start("loan_start_date")),
            settings.features,
        )
        with working_tables():
            features = working_table(
                add_loan_features(loans, pruned_feeds, settings.features),
                "history-features",
            )
            mart.split_features.replace_all(
                impute_and_encode(features, settings), rebalance=False
            )

    run_concurrently(
        mart.spark,
        write_split_features,
        lambda: _report_unknown_loan_types(feeds, mart, settings),
    )


def write_split_labels(
    ledger: DataFrame, table: Table, settings: Settings = DEFAULTS
) -> None:
    """Write each loan after the warm-up period with its calendar ``split`` and its ever-overdue ``default_flag``."""
    labels = build_ever_overdue_labels(ledger, settings.history.warmup_end)
    split_labels = split_by_calendar(
        labels, "loan_start_date", settings.history.splits, days=ledger
    )
    table.replace_all(
        split_labels.select(*LOAN_KEY, "split", "default_flag"), rebalance=False
    )


def impute_and_encode(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Impute nulls using the configured fill rules, then replace each categorical column with indicator columns."""
    is_train = F.col("split") == "train"
    categorical_cols = [
        name for name in settings.features.categorical if name in features.columns
    ]
    imputed = fill_nulls(
        features, fit_fill_rules(features.filter(is_train), settings.history.fill)
    )
    fitted_indicators = fit_frequent_indicators(
        imputed.filter(is_train), categorical_cols, settings.features.max_categories
    )
    indicators = indicator_columns(fitted_indicators, imputed.columns)
    encoded_cols = [
        indicator.is_set()
        .cast("double")
        .alias(name, metadata={INDICATOR_NAME: indicator.name})
        for name, indicator in indicators.items()
    ]
    return imputed.select("*", *encoded_cols).drop(*categorical_cols)


def decode_indicators(df: DataFrame, output_col: str) -> DataFrame:
    """Replace the indicator columns with a human-readable array of the active indicators' names, in column order."""
    indicator_names = {
        column.name: column.metadata.get(INDICATOR_NAME) for column in df.schema
    }
    indicator_cols = [column for column, name in indicator_names.items() if name]
    active_names = [
        F.when(F.col(quoted(column)) == 1, F.lit(indicator_names[column]))
        for column in indicator_cols
    ]
    return df.withColumn(
        output_col, F.array_compact(F.array(*active_names).cast("array<string>"))
    ).drop(*indicator_cols)


def _report_unknown_loan_types(
    feeds: CleanFeeds, mart: Datamart, settings: Settings
) -> None:
    mart.unknown_loan_types.replace_all(
        unknown_loan_types(feeds.financials, settings.features)
    )
    if unknown_count := mart.unknown_loan_types.read().count():
        logger.warning(
            "%d loan types are outside the vocabulary; see %s.",
            unknown_count,
            mart.unknown_loan_types.path,
        )
