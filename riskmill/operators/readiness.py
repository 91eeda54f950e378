"""Readiness checks for the clickstream history that each month's features require."""

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions.dates import in_months, month_start
from riskmill.months import preceding_months, add_months
from riskmill.runtime import collect_distinct_dates


def ready_months(
    clicks: DataFrame, lookback_months: int, among: Sequence[date] | None = None
) -> list[date]:
    """Return the months with click data in every month of their lookback window, optionally limited to ``among``."""
    if among is not None:
        clicks = clicks.filter(
            in_months("snapshot_date", preceding_months(among, lookback_months))
        )
    click_months = {
        add_months(day, 0)
        for day in collect_distinct_dates(clicks, "snapshot_date")
        if MINYEAR < day.year < MAXYEAR
    }
    candidates = sorted(
        {add_months(month, 1) for month in click_months} if among is None else among
    )
    return [
        month
        for month in candidates
        if click_months.issuperset(preceding_months([month], lookback_months))
    ]


def check_monthly_readiness(
    ledger: DataFrame, clicks: DataFrame, lookback_months: int
) -> DataFrame:
    """Report readiness, missing lookback months and the lookback click count for each monthly ledger snapshot."""
    snapshots = (
        ledger.select("snapshot_date")
        .distinct()
        .filter(F.dayofmonth("snapshot_date") == 1)
    )
    required_months = F.array(
        *[F.add_months("snapshot_date", -lag) for lag in range(1, lookback_months + 1)]
    )
    monthly_counts = (
        clicks.groupBy("snapshot_date")
        .count()
        .groupBy(month_start("snapshot_date").alias("month"))
        .agg(F.sum("count").alias("rows"))
    )
    is_missing = F.col("rows").isNull()
    return (
        snapshots.withColumn("month", F.explode(required_months))
        .join(monthly_counts, "month", "left")
        .groupBy("snapshot_date")
        .agg(
            F.bool_and(~is_missing).alias("ready"),
            F.sort_array(F.collect_list(F.when(is_missing, F.col("month")))).alias(
                "missing_months"
            ),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("click_rows"),
        )
    )
