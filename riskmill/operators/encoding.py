"""One-hot encoding with vocabularies fitted on training data only. Unseen categories are encoded as all zeros."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.functions.sql import quoted
from riskmill.runtime import collect_bounded
from riskmill.settings import FeatureSettings

# Characters replaced with underscores in indicator column names.
NAME_SEPARATORS = "[ /-]"


@dataclass(frozen=True)
class Indicator:
    """A one-hot indicator for one category of a column. A category of None represents null."""

    column: str
    category: str | None

    @property
    def name(self) -> str:
        """The indicator's column name, e.g. ``occupation_Shop_Clerk``."""
        return f"{self.column}_{re.sub(NAME_SEPARATORS, '_', str(self.category))}"

    def is_set(self) -> Column:
        """Check whether the column's value matches the category, using null-safe equality."""
        return F.expr(f"string({quoted(self.column)})").eqNullSafe(self.category)


def category_counts(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` per ``variable`` and ``category``, including nulls, in a single pass over all columns."""
    values = df.selectExpr(
        *group_keys, *[f"string({name}) as {name}" for name in map(quoted, columns)]
    )
    return (
        values.unpivot(list(group_keys), None, "variable", "category")
        .groupBy("variable", *group_keys, "category")
        .count()
    )


def fit_sorted_indicators(
    train: DataFrame,
    columns: Sequence[str],
    max_categories: int = FeatureSettings.max_categories,
) -> list[Indicator]:
    """Fit indicators for each column, ordered by code point, with null last if it occurs in the training data."""
    counts = _collect_category_counts(train, columns, max_categories)
    return sorted(
        counts,
        key=lambda ind: (columns.index(ind.column), ind.category is None, ind.category),
    )


def fit_frequent_indicators(
    train: DataFrame,
    columns: Sequence[str],
    max_categories: int = FeatureSettings.max_categories,
) -> list[Indicator]:
    """Fit indicators for each column's non-null categories, ordered by descending frequency, then by code point."""
    counts = _collect_category_counts(train, columns, max_categories)
    non_null_indicators = [ind for ind in counts if ind.category is not None]
    return sorted(
        non_null_indicators,
        key=lambda ind: (columns.index(ind.column), -counts[ind], ind.category),
    )


def indicator_array(indicators: Sequence[Indicator], element_type: str) -> Column:
    """Encode a row's indicators as an array of zeros and ones."""
    return F.array(*[indicator.is_set() for indicator in indicators]).cast(
        f"array<{element_type}>"
    )


def indicator_columns(
    indicators: Iterable[Indicator], reserved_names: Iterable[str] = ()
) -> dict[str, Indicator]:
    """Assign a unique column name to each indicator.

    Spark column names are case-insensitive, so "Courier" collides with "courier", and "Shop Clerk" and "Shop-Clerk"
    normalize to the same name. Duplicates get a suffix (``-2``, ``-3``, ...) that no category can produce.
    """
    name_counts = Counter(name.lower() for name in reserved_names)
    columns = {}
    for indicator in indicators:
        name_counts[indicator.name.lower()] += 1
        occurrence = name_counts[indicator.name.lower()]
        columns[
            indicator.name if occurrence == 1 else f"{indicator.name}-{occurrence}"
        ] = indicator
    return columns


def _collect_category_counts(
    train: DataFrame, columns: Sequence[str], limit: int
) -> dict[Indicator, int]:
    counts = (
        collect_bounded(
            category_counts(train, columns), limit, "categories (max_categories)"
        )
        if columns
        else []
    )
    return {Indicator(row.variable, row.category): row["count"] for row in counts}
