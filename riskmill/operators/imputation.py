"""Null imputation and feature scaling, using statistics fitted on training data only.

Each ``fit_`` function returns one value per column; nothing else is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.functions.sql import known_double, quoted
from riskmill.operators.encoding import category_counts
from riskmill.operators.ordering import approximate_quantiles, exact_quantiles
from riskmill.settings import FillRules


@dataclass(frozen=True)
class ScalerParams:
    """Parameters for scaling a column as ``(x - center) / spread``. The result is null if ``center`` is None."""

    center: float | None = 0.0
    spread: float = 1.0


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double and replace NaN with null."""
    return df.withColumns({name: F.expr(known_double(name)) for name in columns})


def fit_medians(
    train_df: DataFrame, columns: Sequence[str], exact: bool = True
) -> dict[str, float]:
    """Compute the median of each non-empty column. The approximate median takes one pass and is an observed value."""
    if not columns:
        return {}
    medians = (exact_quantiles if exact else approximate_quantiles)(
        train_df, columns, parts=2
    )
    return {row.variable: row.quantile for row in medians.collect()}


def fit_modes(train_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute the mode of each string column that has non-null values. Ties go to the smallest value."""
    counts = category_counts(train_df, columns).filter(F.col("category").isNotNull())
    modes = counts.groupBy("variable").agg(
        F.min_by("category", F.struct(-F.col("count"), "category")).alias("mode")
    )
    return {row.variable: row["mode"] for row in modes.collect()}


def fit_fill_rules(train_df: DataFrame, rules: FillRules) -> dict[str, float | str]:
    """Return the fill value for each column with a rule: its approximate training median or the configured constant."""
    medians = fit_medians(
        train_df,
        [name for name in rules.medians if name in train_df.columns],
        exact=False,
    )
    return {
        **{
            name: value
            for name, value in rules.constants.items()
            if name in train_df.columns
        },
        **medians,
    }


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls with each column's fill value, preserving column types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.coalesce(quoted(name), F.lit(value).cast(dtypes[name]))
            for name, value in fill_values.items()
        }
    )


def fit_scales(train_df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Compute each column's mean and population standard deviation. Constant columns are centered but not scaled."""
    stat_exprs = [
        f"struct(avg({name}), stddev_pop({name})) as {name}"
        for name in map(quoted, columns)
    ]
    stats = train_df.selectExpr(*stat_exprs).first().asDict() if columns else {}
    return {
        name: ScalerParams(mean, stddev or 1.0)
        for name, (mean, stddev) in stats.items()
    }


def standardize(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Standardize columns using their fitted scaler parameters."""
    scaled = {
        name: (F.col(quoted(name)) - F.lit(scaler.center)) / scaler.spread
        for name, scaler in scalers.items()
    }
    return df.withColumns(scaled)


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``kind`` (categorical or numeric) and its count of null or NaN values, in one pass."""
    dtypes = dict(df.dtypes)

    def build_summary_expr(name: str) -> str:
        kind, value_sql = (
            ("categorical", quoted(name))
            if dtypes[name] == "string"
            else ("numeric", known_double(name))
        )
        return f"struct('{kind}' as kind, count(*) - count({value_sql}) as null_count) as {quoted(name)}"

    return (
        df.selectExpr("count(*) as row_count", *map(build_summary_expr, columns))
        .unpivot("row_count", None, "column_name", "summary")
        .select("column_name", "summary.kind", "row_count", "summary.null_count")
    )
