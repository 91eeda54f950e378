"""Point-in-time features: customer data as of each loan's start date.

A loan is a distinct ``(customer_id, loan_start_date)``. Every input is reduced to one row per key before it is
joined, so duplicates cause no fan-out, there are no hot keys, and the joins share one partitioning.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import ATTRIBUTES_FEED, FINANCIALS_FEED, LOAN_KEY, SNAPSHOT_KEY
from riskmill.functions.dates import in_months, month_start, in_dates
from riskmill.functions.numbers import to_flag
from riskmill.functions.sql import quoted
from riskmill.functions.text import default_if_empty
from riskmill.months import preceding_months
from riskmill.operators.clicks import RUN_COLUMN, ClickWindow, join_lookback, loan_keys
from riskmill.operators.joins import fits_broadcast, union_by_name
from riskmill.runtime import collect_distinct_dates, working_table
from riskmill.settings import FeatureSettings

LOAN_TYPE_LIST = "type_of_loan_list"
NON_FEATURES = (
    *LOAN_KEY,
    "snapshot_date",
    "label",
    "label_def",
    "default_flag",
    "split",
)
# Up to this row count, a full sort is cheaper than an extra pass to find duplicate keys.
MAX_SORTED_ROWS = 100_000


@dataclass(frozen=True)
class CleanFeeds:
    """The four cleaned feeds. ``click_dates`` holds the ``snapshot_date`` of every click row received."""

    attributes: DataFrame
    financials: DataFrame
    clicks: DataFrame
    ledger: DataFrame
    click_dates: DataFrame


def click_window(settings: FeatureSettings) -> ClickWindow:
    """Build the click feature window from the settings."""
    return ClickWindow(settings.click_measures, settings.lookback_months)


def loan_type_columns(settings: FeatureSettings) -> dict[str, str]:
    """Map each known loan type to its flag column, e.g. "Auto Loan" to ``loantype_auto_loan``."""
    known_types = (*settings.loan_types, settings.no_loan_type)
    return {
        loan_type: "loantype_" + re.sub(r"\W", "_", loan_type.lower())
        for loan_type in known_types
    }


def non_nullable_features(settings: FeatureSettings) -> list[str]:
    """Return the features that default to 0 instead of null when their source data is missing."""
    return [*click_window(settings).columns, *loan_type_columns(settings).values()]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the model input columns: everything except keys, dates, labels and the split."""
    return [name for name in df.columns if name not in NON_FEATURES]


def distinct_loans(ledger: DataFrame) -> DataFrame:
    """Return the distinct non-null loan keys."""
    has_loan_key = (
        F.col("customer_id").isNotNull() & F.col("loan_start_date").isNotNull()
    )
    return ledger.filter(has_loan_key).select(*LOAN_KEY).distinct()


def is_new_loan() -> Column:
    """Return a predicate for ledger or feature rows whose snapshot date is the loan's start date."""
    return F.col("loan_start_date") == F.col("snapshot_date")


def filter_new_loans(df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Filter ledger or feature rows to new loans that start in ``months``."""
    return df.filter(in_dates("snapshot_date", months) & is_new_loan())


def smallest_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate deterministically, keeping the first row per key in ascending order, nulls first.

    Rows are compared by the ``order_by`` columns and then by the remaining columns.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name in df.columns
    ]
    struct_fields = ", ".join(quoted(name) for name in sort_columns if name not in keys)
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"min(struct({struct_fields})) as kept"))
        .select(*keys, "kept.*")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``smallest_row_per_key``, optimized for a materialized table with mostly unique keys.

    That function sorts every full row both before and after the shuffle. This one scans the keys for duplicates and
    compares only those rows. Rows with unique keys skip the sort and do not need the columns used only as tiebreakers.
    """
    if df.count() <= MAX_SORTED_ROWS:
        return smallest_row_per_key(df, keys, order_by)
    key_hash = F.xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count()
    duplicate_hashes = working_table(
        key_counts.filter("count > 1").select("key_hash"), "repeated-keys"
    )
    if not fits_broadcast(duplicate_hashes):
        return smallest_row_per_key(df, keys, order_by)
    unique_df = df.join(
        F.broadcast(duplicate_hashes),
        key_hash == duplicate_hashes["key_hash"],
        "left_anti",
    )
    # Unlike a semi-join, a filter is pushed down below the cleaning step, so each row is cleaned about once.
    duplicates_df = df.filter(key_hash.isin(F.broadcast(duplicate_hashes)))
    # Without the hint, Spark uses the compressed size of the selected columns and may broadcast millions of rows.
    return (
        smallest_row_per_key(duplicates_df, keys, order_by)
        .unionByName(unique_df)
        .hint("merge")
    )


def add_application_features(
    loans: DataFrame, feeds: CleanFeeds, settings: FeatureSettings
) -> DataFrame:
    """Join the attributes and financials whose snapshot date equals the loan's start date.

    All added columns are null unless both feeds have a matching row. There is no fallback to another snapshot.
    """
    attributes = deduplicate_by_key(
        feeds.attributes, SNAPSHOT_KEY, list(ATTRIBUTES_FEED.columns)
    )
    financials = deduplicate_by_key(
        feeds.financials, SNAPSHOT_KEY, list(FINANCIALS_FEED.columns)
    )
    applications = attributes.select(*SNAPSHOT_KEY, *settings.attributes).join(
        financials.select(*SNAPSHOT_KEY, *settings.financials), SNAPSHOT_KEY
    )
    join_keys = loan_keys(loans)
    keyed_df = applications.withColumns(
        {key: F.col("snapshot_date") for key in join_keys if key != "customer_id"}
    )
    return loans.join(keyed_df.drop("snapshot_date"), join_keys, "left")


def add_loan_type_flags(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Replace the loan type list with a 0/1 flag per known type (multi-hot encoding). Unknown types are ignored."""
    filled_df = df.withColumn(
        LOAN_TYPE_LIST, default_if_empty(F.col(LOAN_TYPE_LIST), settings.no_loan_type)
    )
    flags = {
        name: to_flag(F.array_contains(LOAN_TYPE_LIST, loan_type))
        for loan_type, name in loan_type_columns(settings).items()
    }
    return filled_df.withColumns(flags).drop(LOAN_TYPE_LIST)


def unknown_loan_types(financials: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Summarize the types that ``add_loan_type_flags`` ignores: occurrences, distinct customers and first-seen date."""
    return (
        financials.select(*SNAPSHOT_KEY, F.explode(LOAN_TYPE_LIST).alias("loan_type"))
        .filter(~F.col("loan_type").isin(list(loan_type_columns(settings))))
        .groupBy("loan_type")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("snapshot_date").alias("first_seen"),
        )
    )


def add_loan_features(
    loans: DataFrame, feeds: CleanFeeds, settings: FeatureSettings
) -> DataFrame:
    """Add application, clickstream and loan type features to a table with one row per loan."""
    window = click_window(settings)
    df = add_application_features(
        window.add_features(loans, feeds.clicks), feeds, settings
    )
    df = df.selectExpr(
        *map(
            quoted,
            [
                *loans.columns,
                *settings.attributes,
                *settings.financials,
                *window.columns,
            ],
        )
    )
    return add_loan_type_flags(df, settings) if LOAN_TYPE_LIST in df.columns else df


def prune_feeds_for_start_months(
    feeds: CleanFeeds, months: Sequence[date], settings: FeatureSettings
) -> CleanFeeds:
    """Prune the feeds to the months needed by loans that start on any day in ``months``."""
    application_filter = in_months("snapshot_date", months)
    click_filter = in_months(
        "snapshot_date", [*months, *preceding_months(months, settings.lookback_months)]
    )
    attributes = feeds.attributes.filter(application_filter)
    financials = feeds.financials.filter(application_filter)
    return replace(
        feeds,
        attributes=attributes,
        financials=financials,
        clicks=feeds.clicks.filter(click_filter),
    )


def new_loan_features(
    feeds: CleanFeeds, months: Sequence[date], settings: FeatureSettings
) -> DataFrame:
    """Build feature store rows for loans that start in ``months``, reading only the required months."""
    clicks = feeds.clicks.filter(
        in_months("snapshot_date", preceding_months(months, settings.lookback_months))
    )
    loans = distinct_loans(filter_new_loans(feeds.ledger, months)).withColumn(
        "snapshot_date", F.col("loan_start_date")
    )
    return add_loan_features(
        loans,
        replace(_filter_application_feeds(feeds, months), clicks=clicks),
        settings,
    )


def active_loan_features(
    feeds: CleanFeeds, months: Sequence[date], settings: FeatureSettings
) -> DataFrame:
    """Build features for every loan in each month's ledger, using only the snapshots that month's run loads.

    A run loads that month's applications and the first-of-month click snapshots of the preceding months. Older loans
    therefore have no application data and at most a partial lookback window. A month is skipped if any of the click
    snapshots it needs is missing.
    """
    click_filter = in_dates(
        "snapshot_date", preceding_months(months, settings.lookback_months)
    )
    available_dates = set(
        collect_distinct_dates(feeds.click_dates.filter(click_filter), "snapshot_date")
    )
    complete_months = [
        month
        for month in months
        if available_dates.issuperset(
            preceding_months([month], settings.lookback_months)
        )
    ]
    active_ledger = feeds.ledger.filter(in_dates("snapshot_date", complete_months))
    loans = (
        active_ledger.select(*LOAN_KEY, F.col("snapshot_date").alias(RUN_COLUMN))
        .dropna()
        .distinct()
    )
    filtered_feeds = replace(
        _filter_application_feeds(feeds, complete_months),
        clicks=feeds.clicks.filter(click_filter),
    )
    return add_loan_features(loans, filtered_feeds, settings).withColumnRenamed(
        RUN_COLUMN, "snapshot_date"
    )


def build_feature_store_rows(
    feeds: CleanFeeds, months: Sequence[date], settings: FeatureSettings
) -> DataFrame:
    """Build feature store rows for the configured loan population in ``months``."""
    return {"new": new_loan_features, "active": active_loan_features}[
        settings.population
    ](feeds, months, settings)


def coverage_by_cohort(feeds: CleanFeeds, lookback_months: int) -> DataFrame:
    """Count the loans per start month, and how many of them have data in each feature source."""

    def flag_presence(df: DataFrame, date_column: str, flag_name: str) -> DataFrame:
        return df.select(
            "customer_id",
            F.col(date_column).alias("loan_start_date"),
            F.lit(True).alias(flag_name),
        )

    loans = distinct_loans(feeds.ledger)
    lookback_clicks = join_lookback(
        loans, feeds.clicks.select(*SNAPSHOT_KEY).distinct(), lookback_months
    )
    presence_flags = union_by_name(
        [
            flag_presence(loans, "loan_start_date", "loan"),
            flag_presence(feeds.attributes, "snapshot_date", "attributes"),
            flag_presence(feeds.financials, "snapshot_date", "financials"),
            lookback_clicks.select(
                *LOAN_KEY,
                F.lit(True).alias("clicks"),
                F.col("is_last_month").alias("last_month"),
            ),
        ]
    )
    return (
        presence_flags.groupBy(*LOAN_KEY)
        .agg(
            *[
                F.bool_or(name).alias(name)
                for name in presence_flags.columns
                if name not in LOAN_KEY
            ]
        )
        .filter("loan")
        .groupBy(month_start("loan_start_date").alias("start_month"))
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if("attributes").alias("with_attributes"),
            F.count_if("financials").alias("with_financials"),
            F.count_if(F.col("attributes") & F.col("financials")).alias("with_both"),
            F.count_if("clicks").alias("with_clicks"),
            F.count_if("last_month").alias("with_last_month"),
        )
    )


def _filter_application_feeds(feeds: CleanFeeds, months: Sequence[date]) -> CleanFeeds:
    date_filter = in_dates("snapshot_date", months)
    return replace(
        feeds,
        attributes=feeds.attributes.filter(date_filter),
        financials=feeds.financials.filter(date_filter),
    )
