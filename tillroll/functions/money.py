"""Money arithmetic with exact decimals.

Ratios divide exact decimals, round half up and then fix the result type;
a zero or null divisor gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: int, precision: int) -> Column:
    """``round(n / d, scale)`` half up as ``decimal(precision, scale)``; null when d is 0 or null.

    A ratio too large for the type is null rather than a failed job.
    """
    q = F.try_divide(_c(numerator), F.nullif(_c(denominator), F.lit(0)))
    return F.round(q, scale).try_cast(f"decimal({precision},{scale})")


def add(*cols: Column | str) -> Column:
    """Sum of the operands; any null operand gives null."""
    out = _c(cols[0])
    for c in cols[1:]:
        out = out + _c(c)
    return out
