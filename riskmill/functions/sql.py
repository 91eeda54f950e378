"""Helpers for building SQL fragments.

Projections with dozens of generated columns are written as SQL fragments because each ``Column`` call is a
JVM round trip. Only identifiers and numbers are interpolated; string values from the data go through ``lit``.
"""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def known_double(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), null)"
