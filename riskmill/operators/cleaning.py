"""Rule-based data cleaning. Invalid values become null; rows are dropped only when a required key is null."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions.numbers import parse_decimal, apply_bounds
from riskmill.functions.sql import quoted
from riskmill.functions.text import null_if_junk, null_unless_matching

UNDERSCORE_REMOVERS: Mapping[str, Callable[[Column], Column]] = {
    "all": lambda text: F.replace(text, F.lit("_")),
    "outer": lambda text: F.btrim(text, F.lit("_")),
    "none": lambda text: text,
}
WHOLE_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class NumberRule:
    """Rule for parsing a column of dirty numeric strings.

    ``underscores`` selects which underscores to strip first: "all", "outer" or "none". Values below ``minimum`` become
    null, values above ``maximum`` are capped, and the result is rounded half up to ``decimals`` places.
    """

    underscores: Literal["all", "outer", "none"] = "all"
    minimum: float | None = None
    maximum: float | None = None
    decimals: int | None = None
    read_as: str = "float"

    def read(self, raw: Column, number_type: str | None = None) -> Column:
        """Parse the raw value as a number, without applying bounds."""
        text = UNDERSCORE_REMOVERS[self.underscores](raw.cast("string"))
        return parse_decimal(text, number_type or self.read_as)

    def adjust(self, number: Column) -> Column:
        """Apply the bounds and round to the configured number of decimals."""
        bounded = apply_bounds(number, self.minimum, self.maximum)
        return bounded if self.decimals is None else F.round(bounded, self.decimals)


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from cleaned columns or previously derived columns."""

    name: str
    sources: tuple[str, ...]
    compute: Callable[..., Column]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for a raw table, listed in the order they are applied."""

    required: tuple[str, ...] = ("customer_id",)
    numbers: Mapping[str, NumberRule] = field(default_factory=dict)
    junk: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    derived: tuple[DerivedColumn, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)


def clean(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the rules to a batch or streaming DataFrame without a shuffle.

    Rules for missing columns are skipped, and columns without a rule pass through unchanged.
    """
    df = raw_df
    for key in rules.required:
        df = df.filter(F.col(key).isNotNull())
    df = _apply_column_rules(df, rules.numbers, lambda column, rule: rule.read(column))
    df = _apply_column_rules(
        df, rules.numbers, lambda column, rule: rule.adjust(column)
    )
    df = _apply_column_rules(df, rules.junk, null_if_junk)
    df = _apply_column_rules(df, rules.formats, null_unless_matching)
    for derived in rules.derived:
        if set(derived.sources) <= set(df.columns):
            df = df.withColumn(
                derived.name, derived.compute(*map(F.col, derived.sources))
            )
    return cast_to_declared_types(df, rules.types)


def cast_to_declared_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types. Failed casts produce null, and integer casts truncate fractions."""

    def build_cast_expr(name: str, current_type: str) -> str:
        expr = quoted(name)
        target_type = types.get(name, current_type)
        if target_type == current_type:
            return expr
        if current_type == "string" and target_type in WHOLE_NUMBER_TYPES:
            expr = f"try_cast({expr} as decimal(38, 18))"
        return f"try_cast({expr} as {target_type}) as {quoted(name)}"

    return df.selectExpr(
        *[build_cast_expr(name, current_type) for name, current_type in df.dtypes]
    )


def count_number_rule_outcomes(
    raw_df: DataFrame, rules: Mapping[str, NumberRule], period: str
) -> DataFrame:
    """Count the raw values that are missing, unparseable, below the minimum, capped or kept, by variable and period."""

    def classify_outcome(name: str, rule: NumberRule) -> Column:
        number = F.col(f"number.{quoted(name)}")
        return (
            F.when(F.col(name).isNull(), "missing")
            .when(number.isNull(), "unreadable")
            .when(number < F.lit(rule.minimum), "below_min")
            .when(number > F.lit(rule.maximum), "capped")
            .otherwise("kept")
            .alias(name)
        )

    parsed = F.struct(
        *[rule.read(F.col(name), "double").alias(name) for name, rule in rules.items()]
    )
    outcomes = ("missing", "unreadable", "below_min", "capped", "kept")
    return (
        raw_df.withColumn("number", parsed)
        .select(period, *[classify_outcome(name, rule) for name, rule in rules.items()])
        .unpivot(period, list(rules), "variable", "outcome")
        .groupBy("variable", period)
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
                for outcome in outcomes
            ],
        )
    )


def _apply_column_rules(
    df: DataFrame, rules: Mapping, apply_rule: Callable
) -> DataFrame:
    updates = {
        name: apply_rule(F.col(quoted(name)), rule)
        for name, rule in rules.items()
        if name in df.columns
    }
    return df.withColumns(updates) if updates else df
