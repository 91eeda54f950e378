"""Data quality checks on the source feeds, to review before a load or backfill."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.feeds import ATTRIBUTES, CLICKSTREAM, FEEDS, FINANCIALS, LEDGER
from riskmill.operators.cleaning import count_number_rule_outcomes
from riskmill.operators.features import coverage_by_cohort, unknown_loan_types
from riskmill.operators.joins import prepend_literal_columns, union_by_name
from riskmill.operators.profiling import profile_date_coverage, repeated_keys
from riskmill.operators.readiness import check_monthly_readiness
from riskmill.queries.data import FEED_LINES, LOOKBACK, LendingData
from riskmill.settings import DEFAULTS
from riskmill.sources.csv_lines import audit_files


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each branch file's header against its schema and report its ragged lines, undated lines and date range."""
    return audit_files(LendingData(spark, data_dir).raw(FEED_LINES), FEEDS.values())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each feed, distinguishing exact duplicates from conflicting rows."""
    data = LendingData(spark, data_dir)
    duplicates = union_by_name(
        prepend_literal_columns(repeated_keys(data.raw(name), feed.key), feed=name)
        for name, feed in FEEDS.items()
    )
    return duplicates.select("feed", *FEEDS[LEDGER].key, "row_count", "distinct_rows")


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values the silver rules keep, cap or set to null per month, for numeric columns with stray underscores."""
    data = LendingData(spark, data_dir)

    def count_outcomes(feed_name: str) -> DataFrame:
        rules = FEEDS[feed_name].cleaning
        number_rules = {
            column: rule
            for column, rule in rules.numbers.items()
            if rule.underscores == "all"
        }
        return count_number_rule_outcomes(
            data.raw(feed_name).dropna(subset=list(rules.required)),
            number_rules,
            "snapshot_date",
        )

    return union_by_name(map(count_outcomes, (ATTRIBUTES, FINANCIALS)))


def feed_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, null count and number of missing months for each date column of each feed."""
    data = LendingData(spark, data_dir)
    return union_by_name(
        prepend_literal_columns(
            profile_date_coverage(data.raw(name), column), feed=name, column_name=column
        )
        for name, feed in FEEDS.items()
        for column, data_type in feed.columns.items()
        if data_type == "date"
    )


def gold_month_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ledger month has the click history required for gold, and which months are missing."""
    data = LendingData(spark, data_dir)
    return check_monthly_readiness(data.raw(LEDGER), data.raw(CLICKSTREAM), LOOKBACK)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans with application data and click history per cohort. Other loans get null or zero features."""
    return coverage_by_cohort(LendingData(spark, data_dir).feeds, LOOKBACK)


def unexpected_loan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary loan types, which the loan type flags silently ignore."""
    return unknown_loan_types(
        LendingData(spark, data_dir).clean(FINANCIALS), DEFAULTS.features
    )
