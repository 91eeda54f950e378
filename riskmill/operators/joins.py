"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.runtime import warn_if_aqe_disabled

BUSY_ROWS = 50_000
PROBE_SHARE = 0.002
MAX_BROADCAST_BYTES = 128 * 2**20
# Size of a row with a few key columns in a broadcast hash table, excluding string data.
KEY_ROW_BYTES = 72


def detect_hot_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` estimated from a small sample to occur in at least ``BUSY_ROWS`` rows.

    The result only selects the execution strategy for each key, so sampling error affects performance, not correctness.
    """
    sample_counts = (
        df.select(column).dropna().sample(PROBE_SHARE, seed=0).groupBy(column).count()
    )
    return sample_counts.filter(F.col("count") >= BUSY_ROWS * PROBE_SHARE).select(
        column
    )


def fits_broadcast(keys: DataFrame, copies: int = 1) -> bool:
    """Check whether a table of keys is small enough to broadcast with each row replicated ``copies`` times."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in keys.dtypes
        if dtype == "string"
    ]
    size_bytes = (
        keys.agg(F.sum(sum(string_sizes, F.lit(KEY_ROW_BYTES)))).first()[0] or 0
    )
    return size_bytes * copies <= MAX_BROADCAST_BYTES


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi-join on all columns of ``keys``. Small key sets are broadcast to avoid shuffling ``df``."""
    unique_keys = keys.distinct()
    return df.join(
        F.broadcast(unique_keys) if fits_broadcast(unique_keys) else unique_keys,
        keys.columns,
        "left_semi",
    )


def skew_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. An upstream or downstream aggregation on the same keys would prevent that. Adding the key hash
    to the join keys forces dedicated shuffles, and lets the sorts compare a number before any strings.
    """
    warn_if_aqe_disabled(left_df.sparkSession)
    left_hashed, right_hashed = (
        df.withColumn("key_hash", F.xxhash64(*keys)) for df in (left_df, right_df)
    )
    return left_hashed.join(right_hashed, ["key_hash", *keys], how).drop("key_hash")


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def prepend_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )
