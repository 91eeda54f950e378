"""Clickstream features over a lookback window before each loan.

The window runs from ``months`` calendar months before the loan start date (inclusive) to the start date (exclusive).

Clicks are joined to loans on customer and month, never on customer alone, using one of three strategies:

- If the loans fit the broadcast limit, as in a single month's run, they are broadcast to avoid shuffling the clicks.
- Otherwise, only the start dates and a Bloom filter of the loan keys are broadcast. Each click is paired with every
  start date whose window contains it, checked against the filter, and pre-aggregated within its partition. The join
  back to the loans drops the false positives.
- If the filter is also too large, the clicks are shuffled without pre-aggregation: most customers have one row per
  month, so aggregating would only widen the rows. However, a broker's ID can account for a third of all rows and many
  loans, so these hot keys are first aggregated to one row per customer and date.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY, SNAPSHOT_KEY
from riskmill.functions.dates import month_start
from riskmill.functions.sql import quoted
from riskmill.operators.joins import detect_hot_keys, fits_broadcast, skew_safe_join
from riskmill.operators.key_filter import KeyFilter, key_filter
from riskmill.runtime import working_table

# Optional column for loans whose features are recomputed in every monthly run. When present, it becomes part of
# the loan key, and clicks outside the run month's own lookback window are excluded.
RUN_COLUMN = "run_month"
# Allows for daily start dates over four months. If a click could match more than this, fall back to a shuffle join.
MAX_STARTS_PER_CLICK = 128


def loan_keys(loans: DataFrame) -> list[str]:
    """Return the key columns that identify a row in ``loans``."""
    return [name for name in (*LOAN_KEY, RUN_COLUMN) if name in loans.columns]


def join_lookback(
    loans: DataFrame, events: DataFrame, months: int, broadcast_loans: bool = False
) -> DataFrame:
    """Join each loan to its customer's ``events`` within the lookback window.

    ``is_last_month`` flags rows dated exactly one month before the loan start date.
    """
    loan_months = _explode_window_months(loans.select(*loan_keys(loans)), months)
    if broadcast_loans:
        loan_months = F.broadcast(loan_months)
    joined = skew_safe_join(
        loan_months,
        events.withColumn("month", month_start("snapshot_date")),
        ["customer_id", "month"],
    )
    return _filter_to_window(joined.drop("month"), months, RUN_COLUMN in loans.columns)


@dataclass(frozen=True)
class LoanSieve:
    """What stands in for loans that are too many to broadcast: their starts by ``month``, and a filter of the keys."""

    start_months: DataFrame
    loans: KeyFilter
    months: int

    @classmethod
    def of(cls, loans: DataFrame, clicks: DataFrame, months: int) -> "LoanSieve | None":
        """Build a prefilter from materialized loans, or return None if no broadcastable one is selective enough."""
        # Equal IDs hash differently when their data types differ.
        if (
            loans.schema["customer_id"].dataType
            != clicks.schema["customer_id"].dataType
        ):
            return None
        keys = loans.select(*loan_keys(loans))
        start_months = working_table(
            _explode_window_months(keys.drop("customer_id").distinct(), months),
            "loan-starts",
        )
        starts_per_click = (
            start_months.groupBy("month").count().agg(F.max("count")).first()[0] or 1
        )
        if starts_per_click > MAX_STARTS_PER_CLICK or not fits_broadcast(start_months):
            return None
        bloom_filter = key_filter(keys, starts_per_click)
        return cls(start_months, bloom_filter, months) if bloom_filter else None

    def lookback(self, events: DataFrame) -> DataFrame:
        """Return the rows of ``join_lookback`` plus a few Bloom filter false positives, without a shuffle."""
        joined = events.withColumn("month", month_start("snapshot_date")).join(
            F.broadcast(self.start_months), "month"
        )
        return self.loans.sift(
            _filter_to_window(
                joined.drop("month"), self.months, RUN_COLUMN in self.loans.keys
            )
        )


@dataclass(frozen=True)
class ClickWindow:
    """Click features and their column names for a set of ``measures`` over a lookback window of ``months`` months."""

    measures: Sequence[str]
    months: int

    @property
    def averages(self) -> list[str]:
        return self._named("avg")

    @property
    def sums(self) -> list[str]:
        return self._named("sum")

    @property
    def counts(self) -> list[str]:
        return self._named("count")

    @property
    def last_month(self) -> list[str]:
        return [f"{measure}_lm" for measure in self.measures]

    @property
    def columns(self) -> list[str]:
        """The feature column names, in feature store order."""
        return self.averages + self.sums + self.last_month

    def add_features(self, loans: DataFrame, clicks: DataFrame) -> DataFrame:
        """Add each measure's mean and sum over the window, and its value one month before the loan start date.

        Nulls are ignored and missing features default to 0. If several rows share last month's date, the smallest row
        is used. The loans are materialized first so that their source is read only once.
        """
        last_month_exprs = [
            f"coalesce(float(last_month.{quoted(measure)}), float(0)) as {quoted(name)}"
            for measure, name in zip(self.measures, self.last_month)
        ]
        staged_loans = working_table(loans, "loans")
        join_keys = loan_keys(staged_loans)
        broadcast_loans = self._are_few(staged_loans)
        sieve = (
            None if broadcast_loans else LoanSieve.of(staged_loans, clicks, self.months)
        )
        enriched = staged_loans.join(
            self._totals(staged_loans, clicks, broadcast_loans, sieve),
            join_keys,
            "left",
        )
        enriched = enriched.join(
            self._last_month_rows(staged_loans, clicks, broadcast_loans, sieve),
            join_keys,
            "left",
        )
        return enriched.selectExpr(
            *map(quoted, loans.columns), *self.averages_and_sums(), *last_month_exprs
        )

    def totals(self, loans: DataFrame, clicks: DataFrame) -> DataFrame:
        """Compute ``click_rows`` and each measure's sum and count for every loan with clicks in its window."""
        return self._totals(loans, clicks, self._are_few(loans), sieve=None)

    def averages_and_sums(self) -> list[str]:
        """Return SQL expressions that compute the mean and sum features from the output of ``totals``."""
        averages = [
            f"coalesce(try_divide({quoted(sum_col)}, {quoted(count_col)}), 0d) as {quoted(name)}"
            for name, sum_col, count_col in zip(self.averages, self.sums, self.counts)
        ]
        return averages + [
            f"coalesce({name}, 0d) as {name}" for name in map(quoted, self.sums)
        ]

    def _are_few(self, loans: DataFrame) -> bool:
        return fits_broadcast(loans.select(*loan_keys(loans)), copies=self.months + 1)

    def _totals(
        self,
        loans: DataFrame,
        clicks: DataFrame,
        broadcast_loans: bool,
        sieve: LoanSieve | None,
    ) -> DataFrame:
        def aggregate_by_loan(events: DataFrame, aggs: list[Column]) -> DataFrame:
            return (
                join_lookback(loans, events, self.months, broadcast_loans)
                .groupBy(*loan_keys(loans))
                .agg(*aggs)
            )

        if broadcast_loans:
            return aggregate_by_loan(clicks, self._totals_of_rows())
        if sieve:
            return (
                sieve.lookback(clicks)
                .groupBy(*loan_keys(loans))
                .agg(*self._totals_of_rows())
            )
        hot_keys = working_table(
            detect_hot_keys(clicks, "customer_id"), "busy-customers"
        )
        if hot_keys.isEmpty():
            return aggregate_by_loan(clicks, self._totals_of_rows())
        hot_keys = F.broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys
        hot_totals = (
            clicks.join(hot_keys, "customer_id", "left_semi")
            .groupBy(*SNAPSHOT_KEY)
            .agg(*self._totals_of_rows())
        )
        merge_aggs = [
            F.expr(f"sum({name}) as {name}")
            for name in map(quoted, ["click_rows", *self.sums, *self.counts])
        ]
        non_hot_clicks = clicks.join(hot_keys, "customer_id", "left_anti")
        return aggregate_by_loan(non_hot_clicks, self._totals_of_rows()).union(
            aggregate_by_loan(hot_totals, merge_aggs)
        )

    def _last_month_rows(
        self,
        loans: DataFrame,
        clicks: DataFrame,
        broadcast_loans: bool,
        sieve: LoanSieve | None,
    ) -> DataFrame:
        """Return each loan's smallest row on last month's date. Kept separate from the sums because it needs a sort."""
        lag_date = F.add_months("loan_start_date", -1)
        lookup = loans.select(*loan_keys(loans), lag_date.alias("snapshot_date"))
        if RUN_COLUMN in loans.columns:
            lookup = lookup.filter(
                (lag_date >= F.add_months(RUN_COLUMN, -self.months))
                & (lag_date < F.col(RUN_COLUMN))
            )
        min_row = F.expr(
            f"min(struct({', '.join(map(quoted, self.measures))})) as last_month"
        )
        if broadcast_loans:
            return (
                clicks.join(F.broadcast(lookup), SNAPSHOT_KEY)
                .groupBy(*loan_keys(loans))
                .agg(min_row)
            )
        if sieve:
            return (
                sieve.lookback(clicks)
                .filter("is_last_month")
                .groupBy(*loan_keys(loans))
                .agg(min_row)
            )
        return lookup.join(
            clicks.groupBy(*SNAPSHOT_KEY).agg(min_row), SNAPSHOT_KEY
        ).drop("snapshot_date")

    def _totals_of_rows(self) -> list[Column]:
        measures = list(map(quoted, self.measures))
        sums = [
            f"sum(double({measure})) as {quoted(name)}"
            for measure, name in zip(measures, self.sums)
        ]
        counts = [
            f"count({measure}) as {quoted(name)}"
            for measure, name in zip(measures, self.counts)
        ]
        return list(map(F.expr, ["count(*) as click_rows", *sums, *counts]))

    def _named(self, statistic: str) -> list[str]:
        return [f"{statistic}_{measure}_l{self.months}m" for measure in self.measures]


def _explode_window_months(df: DataFrame, months: int) -> DataFrame:
    """Explode each row into one row per calendar ``month`` overlapping the window before its ``loan_start_date``."""
    window_months = F.array(
        *[
            F.add_months(month_start("loan_start_date"), -offset)
            for offset in range(months + 1)
        ]
    )
    return df.withColumn("month", F.explode(window_months)).filter(
        F.col("month") < F.col("loan_start_date")
    )


def _filter_to_window(df: DataFrame, months: int, has_run_month: bool) -> DataFrame:
    start_date = F.col("loan_start_date")
    snapshot_date = F.col("snapshot_date")

    def is_in_window(end_date: Column) -> Column:
        return (snapshot_date >= F.add_months(end_date, -months)) & (
            snapshot_date < end_date
        )

    if has_run_month:
        df = df.filter(is_in_window(F.col(RUN_COLUMN)))
    return df.filter(is_in_window(start_date)).withColumn(
        "is_last_month", snapshot_date == F.add_months(start_date, -1)
    )
