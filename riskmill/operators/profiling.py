"""Data profiling: row counts, nulls, date coverage and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions.dates import month_start
from riskmill.functions.sql import quoted


def count_rows_and_customers(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` and the exact ``customer_count`` per group. Customers are distributed across all tasks."""
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a share of its group's total. Intended for summaries with few rows per group."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def compute_value_shares(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``share`` per group for each non-null value of a low-cardinality column."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.withColumn("share", share_of_group("row_count", *by))


def profile_values(df: DataFrame) -> DataFrame:
    """Return ``row_count``, non-null ``filled_count`` and exact ``distinct_count`` per column.

    An empty table produces no rows.
    """

    def cast_to_string(name: str, data_type: str) -> str:
        # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
        value = (
            f"{quoted(name)} + 0" if data_type in ("float", "double") else quoted(name)
        )
        return f"string({value}) as {quoted(name)}"

    return (
        df.selectExpr(
            *[cast_to_string(name, data_type) for name, data_type in df.dtypes]
        )
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(
                F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
            ).alias("filled_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Return ``data_type``, ``row_count`` and ``null_count`` per column. An empty table produces no rows."""
    summary_exprs = [
        f"struct('{data_type}' as data_type, count(*) as row_count, count(*) - count({quoted(name)}) as null_count)"
        f" as {quoted(name)}"
        for name, data_type in df.dtypes
    ]
    column_stats = df.selectExpr(*summary_exprs).unpivot(
        [], None, "column_name", "summary"
    )
    return column_stats.select("column_name", "summary.*").filter(
        F.col("row_count") > 0
    )


def profile_date_coverage(df: DataFrame, column: str) -> DataFrame:
    """Summarize a date column in one row: its range, row and null counts, and counts of covered and missing months."""
    date_col = F.col(column)
    month_span = (
        F.months_between(month_start("last_date"), month_start("first_date")).cast(
            "bigint"
        )
        + 1
    )
    return (
        df.groupBy(column)
        .count()
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.coalesce(
                F.sum(F.when(date_col.isNull(), F.col("count"))), F.lit(0)
            ).alias("null_count"),
            F.count_distinct(month_start(date_col)).alias("month_count"),
        )
        .withColumn(
            "gap_count", F.coalesce(month_span - F.col("month_count"), F.lit(0))
        )
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate non-null keys. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )
