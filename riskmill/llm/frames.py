"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_BYTES = 32 << 20
HASH_RANGE = 1 << 62


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Spark may inline a plain column into an array loop."""
    return F.transform(F.array(value), func)[0]


def document_key(id_col: str, text_col: str) -> Column:
    """Build a compact key that sorts by id and distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is at most ``BROADCAST_BYTES``.

    Otherwise add a sort-merge hint, since Spark estimates from compressed size and might still broadcast it.
    """
    total_bytes = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df.hint("merge")


def hash_sample(
    df: DataFrame, size: int, *key_cols: Column | str, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample: the ``size`` rows with the smallest ``key_cols`` hashes, in hash order.

    Rows are prefiltered, so the final top-k processes about ``2 * size`` rows regardless of the input size.
    """
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(HASH_RANGE))
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash <= int(fraction * HASH_RANGE)).orderBy(row_hash).limit(size)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, so AQE does not coalesce small but compute-heavy ones."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def salt_bucket_count(weight: Column, limit: int) -> Column:
    """Return the number of salt buckets a group needs to keep each bucket's weight at roughly ``limit`` or less."""
    return F.greatest(F.ceil(weight / limit), F.lit(1)).cast("int")


def explode_salts(count: Column | str) -> Column:
    """Generate one row for each salt value from 0 to ``count - 1``."""
    return F.explode(
        F.sequence(F.lit(0), (F.col(count) if isinstance(count, str) else count) - 1)
    )
