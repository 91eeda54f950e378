"""Date helpers for strict parsing, month truncation and partition filters."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmill.functions.sql import quoted
from riskmill.months import add_months

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIME_PATTERN = (
    r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?"
)


def month_start(col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(col, "month")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a space and a time. Return null for invalid input."""
    is_well_formed = text.rlike(rf"^{DATE_PATTERN}(?: {TIME_PATTERN})?\z")
    return F.when(is_well_formed, F.substring(text, 1, 10).try_cast("date"))


def parse_date_tag(text: Column) -> Column:
    """Parse an underscore- or hyphen-separated date, as used in directory names and model cards."""
    return parse_date(F.translate(text, "_", "-"))


def in_dates(col_name: str, dates: Iterable[date | None]) -> Column:
    """Build a filter on ``dates`` that supports partition pruning and predicate pushdown. None matches null."""
    dates = list(dates)
    literals = ", ".join(f"date'{day.isoformat()}'" for day in dates if day)
    predicates = [f"{quoted(col_name)} in ({literals})"] * bool(literals) + [
        f"{quoted(col_name)} is null"
    ] * (None in dates)
    return F.expr(" or ".join(predicates)) if predicates else F.lit(False)


def in_months(col_name: str, months: Iterable[date]) -> Column:
    """Build a filter matching any date in ``months``, using date ranges to allow predicate pushdown."""
    month_set = set(months)
    starts = sorted(
        month for month in month_set if add_months(month, -1) not in month_set
    )
    ends = sorted(
        add_months(month, 1)
        for month in month_set
        if add_months(month, 1) not in month_set
    )
    column = quoted(col_name)
    predicates = [
        f"({column} >= date'{start}' and {column} < date'{end}')"
        for start, end in zip(starts, ends)
    ]
    return F.expr(" or ".join(predicates)) if predicates else F.lit(False)
