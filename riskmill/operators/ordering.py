"""Exact running totals and quantiles that avoid sorting a whole group in one task.

Rows are first counted per distinct value, which removes any skew from ties. The distinct values are then
assigned to range buckets on a logarithmic scale. Values are sorted only within a bucket, and the totals of the
preceding buckets provide the offset. Buckets depend only on the values, so no sampling is needed and a retried
task sees the same buckets.

There are 1,024 buckets per power of two, so a bucket holds up to about 11,000 floats or 1.5 million ints.
64-bit values get a second, finer level, which limits each sort to about four million values. These fine buckets
mostly hold a single value, so running totals use them only where a count detects skew, and use sixteen wide
buckets per power of two elsewhere. Constants and intermediate columns refer to range buckets as "bands".
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskmill.functions.numbers import is_not_null_or_nan
from riskmill.functions.sql import known_double, quoted

BAND_BITS = 10
FINER_BITS = 21
WIDE_BITS = 4
MAX_WIDE_BAND_VALUES = 1 << 20
# Shifts the base-2 logarithm of the smallest double above 0, so a bucket ID has the same sign as its values.
EXPONENT_OFFSET = 1100
NARROW_TYPES = ("tinyint", "smallint", "int", "float")
KLL_SIZE = 2000


def add_running_totals(
    counts: DataFrame, by: Sequence[str], value: str, sum_cols: Sequence[str]
) -> DataFrame:
    """For each of ``sum_cols``, add ``<name>_below`` (group sum over smaller values) and ``<name>_total`` (group sum).

    ``counts`` must have one row per group and ``value``, which must not be null or NaN. Group keys may be null.
    """
    if dict(counts.dtypes)[value] in NARROW_TYPES:
        return _banded_totals(
            counts, by, value, sum_cols, [_range_bucket(value, BAND_BITS)]
        )
    fine_bucket = _range_bucket(value, BAND_BITS + FINER_BITS)
    shift_bits = BAND_BITS + FINER_BITS - WIDE_BITS
    wide_bucket = F.shiftleft(F.shiftright(fine_bucket, shift_bits), shift_bits)
    flagged = _flag_skewed_buckets(
        counts, F.struct(*by, wide_bucket.alias("band")), sum_cols
    )
    bucket_levels = [
        F.when(F.col("crowded"), fine_bucket).otherwise(wide_bucket),
        F.shiftright("band", FINER_BITS),
    ]
    return _banded_totals(flagged, by, value, sum_cols, bucket_levels).drop("crowded")


def add_small_group_running_totals(
    counts: DataFrame, by: Sequence[str], value: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Like ``add_running_totals``, for groups known to be small enough to sort in one task."""
    group_window = Window.partitionBy(*by)
    return counts.select(
        "*",
        *[
            _exclusive_running_sum(name, group_window.orderBy(value)).alias(
                f"{name}_below"
            )
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], parts: int, weight: str | None = None
) -> DataFrame:
    """Compute the cut points that divide each column into ``parts`` equal parts: 2 for the median, 10 for deciles.

    Cut point ``k`` of ``n`` values is at zero-based position ``(n - 1) * k / parts`` and is interpolated between
    the values ``lower`` and ``upper``. Null and NaN are ignored; a column with no other value produces no rows.
    ``weight`` names a column of integer frequency weights.

    Only buckets that contain a cut point are refined. There are at most two per cut point and column, which
    bounds the broadcast size.

    Columns: ``variable, cut_no, quantile, lower, upper, value_count``.
    """
    weight_cols = [weight] if weight else []
    counts = (
        rows.selectExpr(
            *weight_cols,
            *[f"double({name}) as {name}" for name in map(quoted, columns)],
        )
        .unpivot(weight_cols, None, "variable", "value")
        .filter(is_not_null_or_nan(F.col("value")))
        .groupBy("variable", "value")
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    )
    dtypes = dict(rows.dtypes)
    bucket_levels = [
        _range_bucket("value", BAND_BITS),
        _range_bucket("value", BAND_BITS + FINER_BITS),
        F.col("value"),
    ]
    if all(dtypes[name] in NARROW_TYPES for name in columns):
        del bucket_levels[1]

    lower_rank = f"(value_count - 1) * cut_no div {parts}"
    upper_rank = f"((value_count - 1) * cut_no + {parts - 1}) div {parts}"
    is_in_bucket = f"{upper_rank} >= below and {lower_rank} < below + n"
    cuts_in_bucket = F.expr(
        f"filter(sequence(1, {parts - 1}), cut_no -> {is_in_bucket})"
    )

    variable_window = Window.partitionBy("variable")
    buckets = (
        counts.groupBy("variable", bucket_levels[0].alias("cell"))
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "below": _exclusive_running_sum("n", variable_window.orderBy("cell")),
                "value_count": F.sum("n").over(variable_window),
            }
        )
    )
    for parent_bucket, child_bucket in zip(bucket_levels, bucket_levels[1:]):
        target_buckets = buckets.filter(F.size(cuts_in_bucket) > 0).selectExpr(
            "variable", "cell as parent", "below", "value_count"
        )
        parent_window = Window.partitionBy("variable", "parent").orderBy("cell")
        buckets = (
            counts.withColumn("parent", parent_bucket)
            .join(F.broadcast(target_buckets), ["variable", "parent"])
            .groupBy(
                "variable", "parent", "below", "value_count", child_bucket.alias("cell")
            )
            .agg(F.sum("n").alias("n"))
            .withColumn(
                "below", F.col("below") + _exclusive_running_sum("n", parent_window)
            )
        )

    remainder = f"(value_count - 1) * cut_no % {parts}"
    quantile_expr = f"if(lower = upper, lower, (lower * ({parts} - {remainder}) + upper * ({remainder})) / {parts}) as quantile"
    return (
        buckets.withColumn("cut_no", F.explode(cuts_in_bucket))
        .groupBy("variable", "cut_no", "value_count")
        .agg(F.min("cell").alias("lower"), F.max("cell").alias("upper"))
        .selectExpr(
            "variable", "cut_no", quantile_expr, "lower", "upper", "value_count"
        )
    )


def approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], parts: int, rank_error: float = 0.002
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass that shuffles only sketches.

    Each quantile is an observed value with a relative rank error of at most ``rank_error``.

    Columns: ``variable, cut_no, quantile, value_count``.
    """

    def build_quantiles_sql(value: str, probabilities: str) -> str:
        return f"percentile_approx({value}, {probabilities}, {int(1 / rank_error)})"

    return _compute_sketch_quantiles(rows, columns, parts, (), build_quantiles_sql)


def approximate_quantiles_by_group(
    rows: DataFrame, columns: Sequence[str], parts: int, by: Sequence[str]
) -> DataFrame:
    """Compute approximate quantiles per group of a large table using KLL sketches (Karnin, Lang and Liberty, 2016).

    KLL sketches are several times faster to build than those in ``approximate_quantiles``, but are randomized:
    99% of ranks are within 0.15%, and results may vary by that much between runs.
    """

    def build_quantiles_sql(value: str, probabilities: str) -> str:
        sketch = f"kll_sketch_agg_double({value}, {KLL_SIZE})"
        return f"if(count({value}) > 0, kll_sketch_get_quantile_double({sketch}, {probabilities}), null)"

    return _compute_sketch_quantiles(rows, columns, parts, by, build_quantiles_sql)


def compute_bin_edges(
    rows: DataFrame, array_col: str, parts: int
) -> dict[int, list[float]]:
    """Return up to ``parts`` ascending edges of roughly equal-frequency bins for each position in an array column.

    Each edge is the maximum of a bucket that contains a quantile, or of the lowest bucket, which separates a rare
    minimum from the other values. This needs one aggregation and, unlike a sketch, does not depend on row order.
    """
    values = rows.select(F.posexplode(array_col).alias("position", "value")).filter(
        is_not_null_or_nan(F.col("value"))
    )
    grouped = values.groupBy("position", _range_bucket("value", BAND_BITS))
    buckets = grouped.agg(F.count("*").alias("n"), F.max("value").alias("top"))
    is_edge = f"n_below = 0 or n_below * {parts} div n_total < least((n_below + n) * {parts} div n_total, {parts - 1})"
    edges = add_small_group_running_totals(buckets, ["position"], "top", ["n"]).filter(
        is_edge
    )
    return dict(
        edges.groupBy("position").agg(F.sort_array(F.collect_list("top"))).collect()
    )


def collect_quantiles(quantiles: DataFrame) -> dict[str, list[float]]:
    """Collect exact or approximate quantiles into one ascending list per variable."""
    by_variable: dict[str, list[float]] = {}
    for row in sorted(quantiles.select("variable", "cut_no", "quantile").collect()):
        by_variable.setdefault(row.variable, []).append(row.quantile)
    return by_variable


def _compute_sketch_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    parts: int,
    by: Sequence[str],
    build_quantiles_sql: Callable[[str, str], str],
) -> DataFrame:
    probabilities = (
        "array(" + ", ".join(f"{cut_no} / {parts}" for cut_no in range(1, parts)) + ")"
    )
    summary_exprs = [
        F.expr(
            f"struct({build_quantiles_sql(value, probabilities)} as cuts, count({value}) as value_count) as {quoted(name)}"
        )
        for name, value in zip(columns, map(known_double, columns))
    ]
    return (
        rows.groupBy(*by)
        .agg(*summary_exprs)
        .unpivot(list(by), None, "variable", "summary")
        .select(
            *by,
            "variable",
            F.posexplode("summary.cuts").alias("cut_no", "quantile"),
            "summary.value_count",
        )
        .withColumn("cut_no", F.col("cut_no") + 1)
    )


def _flag_skewed_buckets(
    counts: DataFrame, bucket_key: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``crowded``, true for buckets too large to sort in one task. Only those few buckets are broadcast."""
    # Reference sum_cols to prevent column pruning, so this pass reuses the shuffle that produced the counts.
    has_amount = F.coalesce(*sum_cols).isNotNull()
    row_count = F.count_if(has_amount) + F.count_if(~has_amount)
    skewed = (
        counts.groupBy(bucket_key.alias("cell"))
        .agg((row_count > MAX_WIDE_BAND_VALUES).alias("crowded"))
        .filter("crowded")
    )
    return (
        counts.withColumn("cell", bucket_key)
        .join(F.broadcast(skewed), "cell", "left")
        .drop("cell")
    )


def _banded_totals(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    sum_cols: Sequence[str],
    bands: Sequence[Column],
) -> DataFrame:
    """Compute running totals within the finest bucket level of ``bands``, offset by the sums of preceding buckets."""
    if not bands:
        return add_small_group_running_totals(counts, by, value, sum_cols)
    # Use one struct as both the join key and the window partition key: it is null-safe and lets them share a shuffle.
    bucketed = counts.withColumn("cell", F.struct(*by, bands[0].alias("band")))
    bucket_sums = bucketed.groupBy("cell").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = _banded_totals(
        bucket_sums.select("cell.*", *sum_cols), by, "band", sum_cols, bands[1:]
    )
    offsets = offsets.withColumn("cell", F.struct(*by, "band")).drop(
        *by, "band", *sum_cols
    )
    bucket_window = Window.partitionBy("cell").orderBy(value)
    running_totals = {
        f"{name}_below": F.col(f"{name}_below")
        + _exclusive_running_sum(name, bucket_window)
        for name in sum_cols
    }
    return bucketed.join(offsets, "cell").withColumns(running_totals).drop("cell")


def _range_bucket(value: str, bits: int) -> Column:
    """Return an integer bucket ID, non-decreasing in ``value``. Buckets with more ``bits`` nest in those with fewer."""
    double_expr = f"double({quoted(value)})"
    return F.expr(
        f"coalesce(floor(sign({double_expr}) * (log2(abs({double_expr})) + {EXPONENT_OFFSET}) * {2**bits}d), 0)"
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)
