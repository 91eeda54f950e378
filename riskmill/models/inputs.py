"""A model's fitted preprocessing: the ordered list of numeric inputs derived from a feature row.

The list is saved with the model and used for both training and scoring, which prevents training-serving skew.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions.sql import double_literal, quoted
from riskmill.operators.encoding import Indicator, fit_sorted_indicators
from riskmill.operators.features import feature_columns, non_nullable_features
from riskmill.operators.imputation import (
    ScalerParams,
    fill_nulls,
    fit_medians,
    fit_scales,
    missing_counts,
    nan_as_null,
)
from riskmill.runtime import run_concurrently
from riskmill.settings import Settings

IMPUTED = "imputed"
INDICATOR = "indicator"
PLAIN = "plain"


@dataclass(frozen=True)
class ModelInput:
    """One element of the input vector.

    An "imputed" input fills a numeric column's nulls with ``fill_value``, then applies ``(x - center) / spread``.
    An "indicator" is 1 where a string column equals ``category`` (null-safe). Any other kind passes the numeric
    column through. A column missing from the features is treated as null, or as 0 for a plain input.
    """

    input_no: int
    source_column: str
    input_kind: str
    fill_value: float | None = None
    category: str | None = None
    center: float = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        """The source column name, suffixed with the category for an indicator."""
        return (
            f"{self.source_column}_{self.category}"
            if self.input_kind == INDICATOR
            else self.source_column
        )

    def value(self, available_columns: Collection[str]) -> Column:
        """Return this input as a double column for a DataFrame with ``available_columns``."""
        present = self.source_column in available_columns
        if self.input_kind == INDICATOR:
            is_set = (
                Indicator(self.source_column, self.category).is_set()
                if present
                else F.lit(self.category is None)
            )
            return is_set.cast("double")
        cast_sql = (
            f"try_cast({quoted(self.source_column) if present else 'null'} as double)"
        )
        if self.input_kind != IMPUTED:
            return F.expr(cast_sql if present else "0d")
        imputed_sql = (
            f"coalesce(nanvl({cast_sql}, null), {double_literal(self.fill_value)})"
        )
        if (self.center, self.spread) == (0, 1):
            return F.expr(imputed_sql)
        return F.expr(
            f"({imputed_sql} - {double_literal(self.center)}) / {double_literal(self.spread)}"
        )


def fit_inputs(train: DataFrame, settings: Settings) -> list[ModelInput]:
    """Fit the model inputs on the training data, which is scanned several times and should be materialized.

    The configured numeric columns and any others with nulls in training come first, then the indicators, then
    the remaining numeric columns. Every nullable column gets its exact training median as a fill value (0 if it has
    no training values), even if no nulls were seen in training.
    """
    features = feature_columns(train)
    string_columns = [
        name
        for name, data_type in train.dtypes
        if name in features and data_type == "string"
    ]
    categorical = _ordered_unique_names(
        features, settings.features.categorical, string_columns
    )
    numeric = [name for name in features if name not in categorical]
    non_nullable = set(non_nullable_features(settings.features)) - set(
        settings.training.imputed
    )
    nullable = [name for name in numeric if name not in non_nullable]

    medians, indicators, columns_with_nulls = run_concurrently(
        train.sparkSession,
        lambda: fit_medians(train, nullable),
        lambda: fit_sorted_indicators(
            train, categorical, settings.features.max_categories
        ),
        lambda: _find_columns_with_nulls(train, nullable),
    )
    fills = {name: medians.get(name, 0.0) for name in nullable}
    leading = _ordered_unique_names(
        numeric, settings.training.imputed, columns_with_nulls
    )
    scalers = (
        fit_scales(fill_nulls(nan_as_null(train, nullable), fills), leading)
        if settings.training.scale
        else {}
    )

    input_numbers = count()

    def build_numeric_input(name: str) -> ModelInput:
        if name not in fills:
            return ModelInput(next(input_numbers), name, PLAIN)
        scaler = scalers.get(name, ScalerParams())
        return ModelInput(
            next(input_numbers),
            name,
            IMPUTED,
            fills[name],
            None,
            scaler.center or 0.0,
            scaler.spread,
        )

    return [
        *[build_numeric_input(name) for name in leading],
        *[
            ModelInput(
                next(input_numbers), ind.column, INDICATOR, category=ind.category
            )
            for ind in indicators
        ],
        *[build_numeric_input(name) for name in numeric if name not in leading],
    ]


def build_input_vector(inputs: Sequence[ModelInput], df: DataFrame) -> Column:
    """Assemble the inputs for each row of ``df`` into an array of doubles, ordered by ``input_no``."""
    available_columns = set(feature_columns(df))
    sorted_inputs = sorted(inputs, key=lambda inp: inp.input_no)
    return F.array(*[inp.value(available_columns) for inp in sorted_inputs]).cast(
        "array<double>"
    )


def audit_inputs(
    df: DataFrame, inputs: Sequence[ModelInput], period_col: str
) -> DataFrame:
    """Report the data quality issues that preprocessing silently masks, per period and source column.

    ``in_store`` is false for a column missing from ``df``, ``missing_count`` counts nulls, and ``unseen_count`` counts
    categorical values for which the model has no indicator.
    """
    available_columns = set(feature_columns(df))

    def summarize_column(name: str) -> Column:
        categories = [
            inp.category
            for inp in inputs
            if inp.source_column == name and inp.input_kind == INDICATOR
        ]
        value = F.col(quoted(name)) if name in available_columns else F.lit(None)
        is_unseen = value.isNotNull() & ~value.isin(
            [category for category in categories if category is not None]
        )
        return F.struct(
            F.lit(name in available_columns).alias("in_store"),
            F.count_if(value.isNull()).alias("missing_count"),
            F.count_if(is_unseen if categories else F.lit(False)).alias("unseen_count"),
        )

    source_columns = list(dict.fromkeys(inp.source_column for inp in inputs))
    summaries = F.map_from_arrays(
        F.lit(source_columns), F.array(*map(summarize_column, source_columns))
    )
    return (
        df.groupBy(period_col)
        .agg(F.count("*").alias("row_count"), summaries.alias("summaries"))
        .select(
            period_col,
            "row_count",
            F.explode("summaries").alias("source_column", "summary"),
        )
        .select("source_column", period_col, "row_count", "summary.*")
    )


def _find_columns_with_nulls(train: DataFrame, columns: Sequence[str]) -> list[str]:
    counts = missing_counts(train, columns).collect() if columns else []
    columns_with_nulls = {row.column_name for row in counts if row.null_count}
    return [name for name in columns if name in columns_with_nulls]


def _ordered_unique_names(
    allowed: Collection[str], *groups: Sequence[str]
) -> list[str]:
    return list(
        dict.fromkeys(name for group in groups for name in group if name in allowed)
    )
