"""Gaussian kernel density estimation (KDE) that avoids the O(rows * grid points) cost of direct evaluation.

Values are binned into cells half a bandwidth wide, and each cell stores only the coefficients of a power series
(Greengard and Strain, "The Fast Gauss Transform", 1991). For a value at distance ``d`` and a grid point at
distance ``u`` from the cell's centre, both measured in bandwidths,

    exp(-(u - d)^2 / 2) = exp(-u^2 / 2) * sum over k of  u^k * d^k * exp(-d^2 / 2) / k!

The factors involving ``d`` are simple per-cell sums, which Spark partially aggregates before the shuffle. No sampling
is used. Since ``|d| <= 1/4``, the truncated series matches the direct sum to about twelve digits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions.sql import double_literal, known_double, quoted
from riskmill.runtime import materialize

CELLS_PER_BANDWIDTH = 2
SERIES_TERMS = 20
# Beyond this many bandwidths the kernel is below 1e-31 of its peak.
KERNEL_RADIUS = 12
NEGLIGIBLE_DENSITY = 1e-12


def compute_density_curves(
    df: DataFrame, columns: Sequence[str], period: str, num_points: int = 200
) -> DataFrame:
    """Compute a KDE curve per variable and non-null period using Scott's rule. Null and NaN values are ignored.

    Each curve has ``num_points`` evenly spaced points from three bandwidths below the minimum to three above the
    maximum. A constant variable produces a single row with its value as ``x`` and a null density. Only one row per
    variable and period is broadcast.

    Columns: ``variable, <period>, point_no, x, density``.
    """
    group_keys = ["variable", period]
    values = (
        df.selectExpr(
            period, *[f"{known_double(name)} as {quoted(name)}" for name in columns]
        )
        .unpivot(period, None, "variable", "value")
        .filter(F.col("value").isNotNull() & F.col(period).isNotNull())
    )
    grids = (
        values.groupBy(*group_keys)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)).alias("scott"),
        )
        .withColumn("bandwidth", F.expr("if(low < high, scott, null)"))
        .selectExpr(
            *group_keys,
            "n",
            "bandwidth",
            "coalesce(low - 3 * bandwidth, low) as origin",
            f"(high - low + 6 * bandwidth) / {num_points - 1} as step",
        )
    )
    # Materialize so that cells and grid points use identical statistics; floating-point sums vary with task order.
    grids = materialize(grids, "density-grids")
    kernel_sums = _kernel_sums(values, F.broadcast(grids), group_keys, num_points)
    density = F.coalesce("kernel_sum", F.lit(0.0)) / (
        F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn(
            "point_no",
            F.expr(f"explode(sequence(0, if(bandwidth is null, 0, {num_points - 1})))"),
        )
        .join(kernel_sums, [*group_keys, "point_no"], "left")
        .select(
            *group_keys,
            "point_no",
            F.expr("origin + coalesce(point_no * step, 0) as x"),
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )


def _kernel_sums(
    values: DataFrame, grids: DataFrame, group_keys: Sequence[str], num_points: int
) -> DataFrame:
    """Sum the kernel contributions at each grid point within the kernel radius of a non-empty cell."""
    moments = [
        F.expr(f"sum({' * '.join(['weight'] + ['d'] * k)}) as moment_{k}")
        for k in range(SERIES_TERMS)
    ]
    cells = (
        values.join(grids, group_keys)
        .selectExpr(
            *group_keys,
            "step / bandwidth as stride",
            "(value - origin) / bandwidth as position",
        )
        .withColumn(
            "centre",
            F.expr(f"rint(position * {CELLS_PER_BANDWIDTH}) / {CELLS_PER_BANDWIDTH}"),
        )
        .withColumn("d", F.expr("position - centre"))
        .withColumn("weight", F.expr("exp(-d * d / 2)"))
        .groupBy(*group_keys, "stride", "centre")
        .agg(*moments)
        .filter(F.col("centre").isNotNull())
    )
    series = "0d"
    for k in reversed(range(SERIES_TERMS)):
        series = (
            f"moment_{k} * {double_literal(1 / math.factorial(k))} + u * ({series})"
        )
    first_point = f"int(greatest(floor((centre - {KERNEL_RADIUS}) / stride), 0))"
    last_point = (
        f"int(least(ceil((centre + {KERNEL_RADIUS}) / stride), {num_points - 1}))"
    )
    return (
        cells.withColumn(
            "point_no", F.expr(f"explode(sequence({first_point}, {last_point}))")
        )
        .withColumn("u", F.expr("point_no * stride - centre"))
        .groupBy(*group_keys, "point_no")
        .agg(F.expr(f"sum(exp(-u * u / 2) * ({series})) as kernel_sum"))
    )
