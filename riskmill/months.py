"""Pure-Python calendar month helpers. A month is represented by the date of its first day."""

from collections.abc import Iterable
from datetime import date

TAG_FORMAT = "%Y_%m_%d"


def add_months(day: date, months: int) -> date:
    """Add ``months`` months to ``day`` and truncate to the start of the month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return every month start date between ``start`` and ``end``, inclusive."""
    span = (end.year - start.year) * 12 + end.month - start.month
    return [
        month
        for offset in range(span + 1)
        if (month := add_months(start, offset)) >= start
    ]


def preceding_months(months: Iterable[date], lookback: int) -> list[date]:
    """Return the ``lookback`` months before each of ``months``, sorted and deduplicated."""
    return sorted(
        {
            add_months(month, -offset)
            for month in months
            for offset in range(1, lookback + 1)
        }
    )


def format_tag(month: date) -> str:
    """Format a month as the date tag used in model cards, e.g. ``2024_01_01``."""
    return month.strftime(TAG_FORMAT)
