"""Numeric helpers for parsing, bounds and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast would also accept "NaN", "Infinity", "1f" and hexadecimal, none of which are valid numbers in a feed.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number, allowing surrounding whitespace and an exponent. Return null for invalid input."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def apply_bounds(col: Column, minimum: float | None, maximum: float | None) -> Column:
    """Set values below ``minimum`` (invalid) to null and cap values above ``maximum`` (outliers)."""
    capped = col if maximum is None else F.when(col > maximum, maximum).otherwise(col)
    return capped if minimum is None else F.when(col >= minimum, capped)


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_not_null_or_nan(col: Column) -> Column:
    """Return whether the value is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
