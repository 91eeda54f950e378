"""String helpers for placeholder values, format validation, and parsing free-text lists and durations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-text lists look like "A, B, and C": remove the conjunction, then split on commas.
CONJUNCTION_PATTERN = r"\band\s+"
SEPARATOR_PATTERN = r",\s*"


def null_if_junk(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace values that exactly match one of ``placeholders`` with null."""
    return F.when(~text.isin(list(placeholders)), text)


def null_unless_matching(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches ``pattern``, otherwise null."""
    return F.when(text.rlike(rf"^(?:{pattern})\z"), text)


def extract_unit_count(text: Column, unit: str) -> Column:
    """The first whole number that stands before ``unit``: 9 for "Months" in "10 Years and 9 Months"."""
    return F.nullif(
        F.regexp_extract(text, rf"(\d+)\s+\Q{unit}\E", 1), F.lit("")
    ).try_cast("int")


def split_prose_list(text: Column) -> Column:
    """Split a free-text list into an array, keeping duplicates and empty strings. Null becomes an empty array."""
    entries = F.split(
        F.regexp_replace(text, CONJUNCTION_PATTERN, ""), SEPARATOR_PATTERN
    )
    return F.coalesce(entries, F.array().cast("array<string>"))


def default_if_empty(entries: Column, default: str) -> Column:
    """Replace a null or empty array with ``[default]``."""
    return F.when(F.size(entries) > 0, entries).otherwise(F.array(F.lit(default)))
