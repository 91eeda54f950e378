"""Chronological train, validation, test and out-of-time splits, and cross-validation folds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions.dates import month_start, in_dates
from riskmill.months import add_months
from riskmill.operators.labels import add_lagged_labels
from riskmill.runtime import MAX_DISTINCT_DATES, collect_bounded
from riskmill.settings import SplitMonths

FOLD_BUCKETS = 4096


def split_by_calendar(
    df: DataFrame,
    date_col: str,
    split_months: SplitMonths,
    days: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` by counting calendar months back from the latest ``date_col``. Rows before all splits are dropped.

    ``days`` is an optional table with the same latest date that is cheaper to scan than ``df``.
    """
    latest_date = (df if days is None else days).agg(F.max(date_col)).scalar()
    months_back = F.months_between(
        month_start(latest_date), month_start(date_col)
    ).cast("int")
    reversed_splits = F.lit(split_months.by_month()[::-1])
    return df.withColumn("split", F.get(reversed_splits, months_back)).filter(
        F.col("split").isNotNull()
    )


def rolling_windows(
    features: DataFrame, labels: DataFrame, horizon: int, split_months: SplitMonths
) -> DataFrame:
    """Return the latest mature feature months and their splits, using each label month as a cutoff.

    A feature month is mature once its label month, ``horizon`` months later, is available. Gaps are allowed, and a
    cutoff with too few mature months produces no rows. Only the distinct ``snapshot_date`` values of each input are
    used, so the unpartitioned window function runs over one row per month.

    Columns: ``cutoff, feature_month, label_month, month_no, split``.
    """
    splits = split_months.by_month()
    cutoffs = labels.select(F.col("snapshot_date").alias("cutoff")).distinct()
    feature_months = features.select(
        F.col("snapshot_date").alias("feature_month")
    ).distinct()
    mature_months = F.collect_list("feature_month").over(Window.orderBy("cutoff"))
    return (
        cutoffs.join(
            feature_months,
            F.add_months("feature_month", horizon) == F.col("cutoff"),
            "left",
        )
        .select("cutoff", F.sort_array(mature_months).alias("mature"))
        .filter(F.size("mature") >= len(splits))
        .select(
            "cutoff",
            F.posexplode(F.slice("mature", -len(splits), len(splits))).alias(
                "index", "feature_month"
            ),
        )
        .select(
            "cutoff",
            "feature_month",
            F.add_months("feature_month", horizon).alias("label_month"),
            (F.col("index") + 1).alias("month_no"),
            F.get(F.lit(splits), "index").alias("split"),
        )
    )


@dataclass(frozen=True)
class TrainingWindow:
    """The feature months of one retraining run and their split assignments."""

    splits: Mapping[date, str]
    horizon: int

    @property
    def months(self) -> list[date]:
        return sorted(self.splits)

    @property
    def label_months(self) -> list[date]:
        return [add_months(month, self.horizon) for month in self.months]

    @property
    def first(self) -> date:
        return min(self.splits)

    @property
    def last(self) -> date:
        return max(self.splits)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``snapshot_date`` is one of the window's months and add ``split``."""
        cases = " ".join(
            f"when date'{month}' then '{split}'" for month, split in self.splits.items()
        )
        split = (
            F.expr(f"case snapshot_date {cases} end")
            if cases
            else F.lit(None).cast("string")
        )
        return df.filter(in_dates("snapshot_date", self.months)).withColumn(
            "split", split
        )

    def training_set(self, features: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the window's labelled feature rows with ``label`` and ``split``. No other months are read."""
        window_labels = labels.filter(in_dates("snapshot_date", self.label_months))
        return self.select(add_lagged_labels(features, window_labels, self.horizon))


def collect_windows_by_cutoff(
    windows: DataFrame, horizon: int
) -> dict[date, TrainingWindow]:
    """Collect the output of ``rolling_windows`` into one ``TrainingWindow`` per cutoff."""
    splits: dict[date, dict[date, str]] = {}
    for row in collect_bounded(windows, MAX_DISTINCT_DATES, "training months"):
        splits.setdefault(row.cutoff, {})[row.feature_month] = row.split
    return {
        cutoff: TrainingWindow(splits[cutoff], horizon) for cutoff in sorted(splits)
    }


def get_window_as_of(
    windows: Mapping[date, TrainingWindow], as_of_date: date
) -> TrainingWindow | None:
    """Return the window with the latest cutoff on or before ``as_of_date``, or None if there is none."""
    return windows.get(
        max((cutoff for cutoff in windows if cutoff <= as_of_date), default=None)
    )


def positive_rate(positive_count: Column, row_count: Column) -> Column:
    """Return the positive rate to three decimals, using integer arithmetic for exact half-up rounding."""
    return F.when(
        row_count > 0,
        F.call_function("div", positive_count * 2000 + row_count, row_count * 2) / 1000,
    )


def compute_split_sizes(windows: DataFrame, labelled_loans: DataFrame) -> DataFrame:
    """Return the month range, loan count, and positive count and rate per cutoff and split of ``rolling_windows``."""
    monthly_counts = labelled_loans.groupBy(
        F.col("loan_start_date").alias("feature_month")
    ).agg(F.count("*").alias("rows"), F.sum("label").alias("positives"))
    return (
        windows.join(monthly_counts, "feature_month", "left")
        .fillna(0, ["rows", "positives"])
        .groupBy("cutoff", "split")
        .agg(
            F.min("feature_month").alias("first_month"),
            F.max("feature_month").alias("last_month"),
            F.sum("rows").alias("row_count"),
            F.sum("positives").alias("positive_count"),
        )
        .withColumn(
            "positive_rate", positive_rate(F.col("positive_count"), F.col("row_count"))
        )
    )


def add_stratified_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Assign a zero-based ``fold`` round-robin within each binary ``label``, ordered by a seeded hash of the keys.

    Assignment is deterministic, and fold sizes within a label differ by at most one. Rows are numbered within
    evenly sized hash buckets; only the bucket counts are gathered and broadcast.
    """
    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucketed = df.withColumn("bucket", F.pmod(key_hash, F.lit(FOLD_BUCKETS)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("label").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("label", "bucket")
        .count()
        .select("label", "bucket", bucket_offset.alias("offset"))
    )
    row_number = F.col("offset") + F.row_number().over(
        Window.partitionBy("label", "bucket").orderBy(key_hash, *keys)
    )
    return bucketed.join(F.broadcast(offsets), ["label", "bucket"]).select(
        *df.columns, (row_number % num_folds).cast("int").alias("fold")
    )
