"""Feed ingestion and cleaning queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LEDGER,
)
from riskmill.functions.dates import in_dates
from riskmill.operators.joins import prepend_literal_columns, union_by_name
from riskmill.operators.profiling import profile_types
from riskmill.plans.bronze import read_branch_files
from riskmill.plans.silver import load_silver, load_silver_table
from riskmill.queries.data import FEED_LINES, LATE_LEDGER, RUN_MONTH, LendingData

RERUN_MONTHS = (date(2024, 6, 1), date(2024, 10, 1), date(2026, 1, 1))
# Some branches report an extra measure that is not in the lender's own clickstream schema.
BRANCH_MEASURES = (*CLICK_MEASURES, "fe_21")


def silver_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one month of all four feeds into silver and return each column's type, row count and null count."""
    data = LendingData(spark, data_dir)
    load_silver(data.tables, data.mart.silver, [RUN_MONTH])
    silver_dfs = {
        name: data.mart.silver.table(name).read([RUN_MONTH]) for name in FEEDS
    }
    return union_by_name(
        prepend_literal_columns(profile_types(df), feed=name)
        for name, df in silver_dfs.items()
    )


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver applicant attributes: bound and flag age, and null out invalid SSNs and placeholder occupations."""
    return _build_silver_table(spark, data_dir, ATTRIBUTES)


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver financials with parsed and capped numbers, credit history in months and an array of loan types."""
    return _build_silver_table(spark, data_dir, FINANCIALS)


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver clickstream table with measures cast to float."""
    return _build_silver_table(spark, data_dir, CLICKSTREAM)


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver ledger with months on book, an overdue flag and calendar month columns."""
    return _build_silver_table(spark, data_dir, LEDGER)


def financials_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw branch financials CSVs with the declared schema, tolerating varying headers and malformed lines."""
    data = LendingData(spark, data_dir)
    feed = FEEDS[FINANCIALS]
    return read_branch_files(
        data.raw(FEED_LINES), feed.file_name, feed.columns, data.mart.bronze
    )


def clickstream_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union branch clickstream files by column name into one typed table, filling missing columns with nulls."""
    columns = {
        "customer_id": "string",
        "snapshot_date": "date",
        **dict.fromkeys(BRANCH_MEASURES, "float"),
    }
    data = LendingData(spark, data_dir)
    return read_branch_files(
        data.raw(FEED_LINES), FEEDS[CLICKSTREAM].file_name, columns, data.mart.bronze
    )


def ledger_month_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, backfill selected months with late-arriving rows and return overdue totals per snapshot date.

    The partition overwrite runs twice to simulate a retry after a failure, and must be idempotent.
    """
    data = LendingData(spark, data_dir)
    ledger_table = data.mart.bronze.table(LEDGER)
    ledger_table.replace_all(data.raw(LEDGER))
    full_ledger_df = data.raw(LEDGER).unionByName(
        data.raw(LATE_LEDGER).drop("received_at")
    )
    for _ in range(2):
        ledger_table.replace_partitions(
            full_ledger_df.filter(in_dates("snapshot_date", RERUN_MONTHS))
        )
    overdue_amount = F.when(F.col("overdue_amt") > 0, F.col("overdue_amt"))
    return (
        ledger_table.read()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count(overdue_amount).alias("overdue_rows"),
            F.coalesce(F.sum(overdue_amount), F.lit(0.0)).alias("overdue_total"),
        )
    )


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    data = LendingData(spark, data_dir)
    load_silver_table(name, data.tables, data.mart.silver)
    return data.mart.silver.table(name).read()
