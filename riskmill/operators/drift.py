"""Data drift metrics that compare each period with a baseline period.

PSI is the population stability index and CSI is the characteristic stability index. All variables and periods are
processed in a single pass, with partial aggregation before the shuffle. Window functions run only on the aggregated
data, which has one row per period or bin of each variable.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskmill.functions.numbers import ratio_or_zero
from riskmill.functions.sql import double_literal, known_double, quoted
from riskmill.operators.encoding import category_counts
from riskmill.operators.joins import fits_broadcast, skew_safe_join, union_by_name
from riskmill.operators.ordering import (
    approximate_quantiles,
    exact_quantiles,
    collect_quantiles,
)
from riskmill.runtime import create_local_df
from riskmill.settings import DriftLimits, MonitoringSettings

BINS = 10
# Avoids log(0) and division by zero when a share or standard deviation is 0.
EPSILON = 1e-6
# Rounding can make an interpolated edge slightly too low. This tolerance keeps values on the edge in the lower bin.
EDGE_TOLERANCE = 1e-15
ROUNDING_TOLERANCE = 1e-12

BinEdges = Mapping[str, Sequence[float]]


def fit_bin_edges(
    baseline: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, list[float]]:
    """Compute the nine exact deciles that split each column into ten bins. Columns with no values get no edges."""
    tolerance = F.expr(
        f"if(lower = upper, 0, {EDGE_TOLERANCE} * greatest(abs(lower), abs(upper)))"
    )
    deciles = exact_quantiles(baseline, columns, BINS, weight)
    return collect_quantiles(
        deciles.withColumn("quantile", F.col("quantile") + tolerance)
    )


def fit_approximate_bin_edges(
    baseline: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Approximate ``fit_bin_edges`` in a single pass. Each edge is an observed baseline value."""
    return collect_quantiles(approximate_quantiles(baseline, columns, BINS))


def bin_number(column: str, edges: Sequence[float]) -> Column:
    """Return the value's 1-based bin number, with inclusive upper edges. Null and NaN go to the last bin."""
    return _assign_bin(quoted(column), list(map(double_literal, edges)))


def classify_severity(index: Column | str, thresholds: DriftLimits) -> Column:
    """Classify a drift index as "Stable", "Moderate" or "Significant". A null or NaN index is "Significant"."""
    index = F.col(index) if isinstance(index, str) else index
    return (
        F.when(index < thresholds.stable, "Stable")
        .when(index < thresholds.moderate, "Moderate")
        .otherwise("Significant")
    )


def numeric_psi(
    df: DataFrame,
    columns: Sequence[str],
    period: str,
    baseline: date | int,
    edges: BinEdges | None = None,
) -> DataFrame:
    """Compute PSI using the baseline's decile bins or the given ``edges``. PSI is null for columns without edges.

    Columns: ``variable, <period>, row_count, psi``.
    """
    if edges is None:
        edges = fit_bin_edges(df.filter(F.col(period) == baseline), columns)
    # A single CASE expression over an array of all edges keeps the generated code small enough for the JVM to compile.
    edges_sql = ", ".join(
        double_literal(edge)
        for name in columns
        for edge in edges.get(name, [None] * (BINS - 1))
    )
    variable_edges = [
        f"get(edges, variable_no * {BINS - 1} + {offset})" for offset in range(BINS - 1)
    ]
    shares_sql = ", ".join(
        f"sum(if(bin = {bin_no}, count, 0)) / sum(count)"
        for bin_no in range(1, BINS + 1)
    )
    psi = F.aggregate(
        F.zip_with("shares", "baseline_shares", _psi_term),
        F.lit(0.0),
        lambda acc, term: acc + term,
    )
    return (
        _unpivot_values(df, columns, period)
        .withColumn("edges", F.expr(f"array({edges_sql})"))
        .groupBy(
            period, "variable_no", _assign_bin("value", variable_edges).alias("bin")
        )
        .count()
        .groupBy(_variable_name(columns), period)
        .agg(
            F.sum("count").alias("row_count"), F.expr(f"array({shares_sql}) as shares")
        )
        .withColumn("baseline_shares", _baseline_value("shares", period, baseline))
        .select(
            "variable",
            period,
            "row_count",
            F.when(F.col("variable").isin(list(edges)), psi).alias("psi"),
        )
    )


def saved_decile_psi(df: DataFrame, baselines: DataFrame, period: str) -> DataFrame:
    """Compute PSI against saved deciles. The baseline data is unavailable, so each bin's expected share is 10%.

    ``baselines`` is a materialized table of ``folder, feature, deciles``; features that are not numeric columns of
    ``df`` are skipped. Null and NaN values are dropped, and the rest are compared as floats. Values tied with a decile
    are split across that edge so that the cumulative share is as close as possible to the expected share.

    Columns: ``folder, feature, <period>, value_count, psi``.
    """
    numeric_cols = [
        column.name for column in df.schema if isinstance(column.dataType, NumericType)
    ]
    baselines = baselines.filter(F.col("feature").isin(numeric_cols))
    features = (
        sorted(row.feature for row in baselines.select("feature").distinct().collect())
        or numeric_cols[:1]
    )
    sorted_deciles = F.sort_array(F.col("deciles").cast("array<float>"))
    edge_numbers = range(1, BINS)
    edges = baselines.select(
        "folder",
        (F.array_position(F.lit(features), F.col("feature")) - 1)
        .cast("int")
        .alias("variable_no"),
        *[sorted_deciles[i - 1].alias(f"edge_{i}") for i in edge_numbers],
    )
    counts = [
        F.expr(f"count_if(float(value) {op} edge_{i}) as {name}_{i}")
        for i in edge_numbers
        for name, op in (("below", "<"), ("up_to", "<="))
    ]
    cumulative_shares = [
        f"least(greatest({i} / {BINS}, below_{i} / value_count), up_to_{i} / value_count)"
        for i in edge_numbers
    ]
    shares = [
        F.expr(f"{upper} - {lower}")
        for lower, upper in zip(["0d", *cumulative_shares], [*cumulative_shares, "1d"])
    ]
    terms = F.transform(
        F.array(*shares), lambda share: _psi_term(share, F.lit(1 / BINS))
    )
    psi = F.when(
        F.col("value_count") > 0,
        F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term),
    )
    return (
        _unpivot_values(df, features, period)
        .join(
            F.broadcast(edges) if fits_broadcast(edges, copies=2) else edges,
            "variable_no",
        )
        .groupBy("folder", "variable_no", period)
        .agg(F.count("value").alias("value_count"), *counts)
        .select(
            "folder",
            _variable_name(features).alias("feature"),
            period,
            "value_count",
            psi.alias("psi"),
        )
        .withColumn(
            "psi",
            F.when(F.col("psi") < ROUNDING_TOLERANCE, 0.0).otherwise(F.col("psi")),
        )
    )


def information_value(
    df: DataFrame, columns: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute each numeric column's information value: the PSI between the two classes, or null if either is absent.

    Bins are fitted on all rows. Null gets its own bin, as does each value of a column with at most ten distinct values.
    Other columns are binned by decile, with a separate bin for any value that equals more than one decile.
    ``df`` is read several times, so it should be materialized.

    Columns: ``variable, information_value``.
    """
    edges = fit_bin_edges(df, columns)
    edges_df = create_local_df(
        df.sparkSession,
        enumerate(edges.get(name, []) for name in columns),
        "variable_no int, edges array<double>",
    )
    counts = (
        _unpivot_values(df, columns, label)
        .groupBy("variable_no", "value")
        .agg(
            F.count_if(F.col(label) == 1).alias("bad"),
            F.count_if(F.col(label) == 0).alias("good"),
        )
    )
    totals = counts.groupBy("variable_no").agg(
        F.count("value").alias("values"),
        F.sum("bad").alias("all_bad"),
        F.sum("good").alias("all_good"),
    )
    has_own_bin = F.expr(
        f"values <= {BINS} or size(filter(edges, edge -> edge = value)) > 1"
    )
    bin_index = F.expr("size(filter(edges, edge -> edge < value))")
    term = _psi_term(F.try_divide("bad", "all_bad"), F.try_divide("good", "all_good"))
    return (
        counts.join(F.broadcast(totals.join(edges_df, "variable_no")), "variable_no")
        .withColumn(
            "bin",
            F.struct(F.isnull("value"), F.when(has_own_bin, F.col("value")), bin_index),
        )
        .groupBy("variable_no", "all_bad", "all_good", "bin")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .groupBy(_variable_name(columns))
        .agg(F.sum(term).alias("information_value"))
    )


def mean_shift(
    df: DataFrame, columns: Sequence[str], period: str, baseline: date
) -> DataFrame:
    """Compute CSI as the absolute difference in means divided by the baseline's population standard deviation.

    Columns: ``variable, <period>, baseline_mean, baseline_sd, current_mean, csi``.
    """
    return (
        _unpivot_values(df, columns, period)
        .groupBy(period, "variable_no")
        .agg(F.avg("value").alias("current_mean"), F.stddev_pop("value").alias("sd"))
        .withColumn("variable", _variable_name(columns))
        .select(
            "variable",
            period,
            _baseline_value("current_mean", period, baseline).alias("baseline_mean"),
            _baseline_value("sd", period, baseline).alias("baseline_sd"),
            "current_mean",
        )
        .withColumn(
            "csi",
            F.abs(F.col("current_mean") - F.col("baseline_mean"))
            / (F.col("baseline_sd") + EPSILON),
        )
    )


def compare_categories(
    counts: DataFrame, baseline_counts: DataFrame, period: str
) -> DataFrame:
    """Compare each period's categories with the baseline, using 0 for count and share where a category is missing.

    Both inputs come from ``category_counts``. Nulls are excluded from the totals but kept as a category with both
    shares 0, so that an all-null period still has a row. The totals, one per variable and period, are broadcast.

    Columns: ``variable, <period>, category, baseline_count, current_count, baseline_share, current_share``.
    """
    non_null_count = F.when(F.col("category").isNotNull(), F.col("count")).otherwise(0)
    current = counts.select(
        "variable", period, "category", non_null_count.alias("current_count")
    )
    baseline = baseline_counts.select(
        "variable", "category", non_null_count.alias("baseline_count")
    )
    totals = current.groupBy("variable", period).agg(
        F.sum("current_count").alias("current_total")
    )
    baseline_totals = baseline.groupBy("variable").agg(
        F.sum("baseline_count").alias("baseline_total")
    )
    combined = union_by_name(
        [
            current.join(F.broadcast(totals), ["variable", period]),
            baseline.join(F.broadcast(baseline_totals), "variable").join(
                F.broadcast(totals), "variable"
            ),
        ]
    )
    return combined.groupBy("variable", period, "category").agg(
        F.coalesce(F.sum("baseline_count"), F.lit(0)).alias("baseline_count"),
        F.coalesce(F.sum("current_count"), F.lit(0)).alias("current_count"),
        ratio_or_zero(F.sum("baseline_count"), F.max("baseline_total")).alias(
            "baseline_share"
        ),
        ratio_or_zero(F.sum("current_count"), F.max("current_total")).alias(
            "current_share"
        ),
    )


def category_drift(
    df: DataFrame, columns: Sequence[str], period: str, baseline: date
) -> DataFrame:
    """Run ``compare_categories`` on the category counts of a DataFrame that includes the baseline period."""
    baseline_counts = category_counts(df.filter(F.col(period) == baseline), columns)
    return compare_categories(
        category_counts(df, columns, [period]), baseline_counts, period
    )


def categorical_psi(comparison: DataFrame, period: str) -> DataFrame:
    """Compute PSI from the output of ``compare_categories``. Columns: ``variable, <period>, value_count, psi``."""

    def replace_zero(share: Column) -> Column:
        return F.when(share > 0, share).otherwise(EPSILON)

    current = F.col("current_share")
    baseline = F.col("baseline_share")
    return comparison.groupBy("variable", period).agg(
        F.sum("current_count").alias("value_count"),
        F.sum(
            (current - baseline) * F.ln(replace_zero(current) / replace_zero(baseline))
        ).alias("psi"),
    )


def score_band_csi(
    scores: DataFrame,
    features: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    period: str,
    baseline: date,
) -> DataFrame:
    """Compute CSI as the change in a feature's profile across the baseline's score deciles.

    The profile is the feature's mean per bin, normalized to sum to 1. Each score is weighted by the number of feature
    rows with the same join key. Features are pre-aggregated by key to avoid a many-to-many join.

    Columns: ``variable, <period>, bin_count, csi``.
    """

    def sum_and_count(value_expr: str, count_expr: str, name: str) -> Column:
        return F.expr(
            f"struct(sum({value_expr}) as total, {count_expr} as n) as {quoted(name)}"
        )

    feature_totals = features.groupBy(*keys).agg(
        F.count("*").alias("pairs"),
        *[
            sum_and_count(known_double(name), f"count({known_double(name)})", name)
            for name in columns
        ],
    )
    joined = skew_safe_join(
        scores.select(*keys, "prediction_score"), feature_totals, keys
    )
    edges = fit_bin_edges(
        joined.filter(F.col(period) == baseline), ["prediction_score"], "pairs"
    ).get("prediction_score")
    profile = F.try_divide(
        "mean", F.sum("mean").over(Window.partitionBy("variable", period))
    )
    term = _psi_term(F.col("profile"), F.col("baseline_profile"))
    return (
        joined.filter(F.lit(edges is not None))
        .groupBy(period, bin_number("prediction_score", edges or ()).alias("bin"))
        .agg(
            *[
                sum_and_count(f"{quoted(name)}.total", f"sum({quoted(name)}.n)", name)
                for name in columns
            ]
        )
        .unpivot([period, "bin"], None, "variable", "summary")
        .withColumn("mean", F.try_divide("summary.total", "summary.n"))
        .withColumn("profile", profile)
        .withColumn(
            "baseline_profile", _baseline_value("profile", period, baseline, "bin")
        )
        .groupBy("variable", period)
        .agg(
            F.count(term).cast("int").alias("bin_count"),
            F.coalesce(F.sum(term), F.lit(0.0)).alias("csi"),
        )
    )


def outcomes_by_score_band(
    outcomes: DataFrame, baseline_scores: DataFrame, period: str
) -> DataFrame:
    """Compare predicted and actual default rates by period and baseline score decile."""
    edges = fit_bin_edges(baseline_scores, ["prediction_score"]).get("prediction_score")
    return (
        outcomes.filter(F.lit(edges is not None))
        .groupBy(period, bin_number("prediction_score", edges or ()).alias("bin"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("label").alias("positive_count"),
            F.avg("label").alias("default_rate"),
            F.avg("prediction_score").alias("mean_score"),
        )
    )


def feature_stability(
    features: DataFrame, baseline: date, settings: MonitoringSettings
) -> DataFrame:
    """Compute PSI, CSI and their severities for each monitored feature and ``snapshot_date``.

    ``features`` must include the baseline month. It is read several times, so it should be materialized.
    """
    period = "snapshot_date"
    results = []
    if settings.numeric:
        psi = numeric_psi(features, settings.numeric, period, baseline)
        csi = mean_shift(features, settings.numeric, period, baseline)
        results.append(
            psi.join(csi, ["variable", period]).withColumn(
                "variable_type", F.lit("numeric")
            )
        )
    if settings.categorical:
        psi = categorical_psi(
            category_drift(features, settings.categorical, period, baseline), period
        )
        results.append(
            psi.withColumns(
                {"csi": F.abs("psi"), "variable_type": F.lit("categorical")}
            )
        )
    return union_by_name(results).select(
        "variable",
        F.col(period).alias("curr_snapshot"),
        "variable_type",
        F.lit(baseline).alias("ref_snapshot"),
        "psi",
        "csi",
        classify_severity("psi", settings.psi_limits).alias("psi_category"),
        classify_severity("csi", settings.csi_limits).alias("csi_category"),
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Unpivot to one row per ``value``. Columns are identified by index, which is much cheaper to group by than name."""
    packed = df.selectExpr(
        period, f"array({', '.join(map(known_double, columns))}) as packed"
    )
    return packed.select(
        period, F.posexplode_outer("packed").alias("variable_no", "value")
    )


def _variable_name(columns: Sequence[str]) -> Column:
    return F.get(F.lit(list(columns)), "variable_no").alias("variable")


def _assign_bin(value_expr: str, edges: Sequence[str]) -> Column:
    cases = " ".join(
        f"when {value_expr} <= {edge} then {bin_no}"
        for bin_no, edge in enumerate(edges, 1)
    )
    return F.expr(f"case {cases} else {BINS} end") if cases else F.lit(BINS)


def _psi_term(current: Column, baseline: Column) -> Column:
    return (current - baseline) * F.ln(
        F.try_divide(current + EPSILON, baseline + EPSILON)
    )


def _baseline_value(
    column: str, period: str, baseline: date | int, *extra_keys: str
) -> Column:
    """Return the baseline period's value of ``column`` for the same variable and ``extra_keys``."""
    return F.max(F.when(F.col(period) == baseline, F.col(column))).over(
        Window.partitionBy("variable", *extra_keys)
    )
