"""Column cleaning for staged customers and products (built-in expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove outer space characters; tabs and inner spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def normalize_email(c: Column | str) -> Column:
    """Outer spaces removed, lower case."""
    return F.lower(strip_spaces(c))


def phone_digits(c: Column | str) -> Column:
    """Keep only digits and '+', wherever they occur; null stays null."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "[^0-9+]", "")
