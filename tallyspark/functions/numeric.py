"""Numeric expressions: half-even rounding on the binary value, exact money sums, safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c) -> Column:
    """Round to 2 decimals, half to even on the scaled binary value (as NumPy's ``round``)."""
    return F.rint(_col(c) * 100.0) / 100.0


def money_sum(c, money_type: str = "decimal(28,8)") -> Column:
    """Sum of a money column, ignoring nulls, 0 when there is nothing to add.

    Values are added as decimals so the total is exact and does not depend on how rows are
    partitioned or ordered; the result is returned as a double.
    """
    return F.coalesce(F.sum(_col(c).cast(money_type)), F.lit(0).cast(money_type)).cast("double")


def safe_divide(num, den) -> Column:
    """``num / den``, null when the denominator is zero or null (never raises under ANSI)."""
    return F.try_divide(_col(num), _col(den))
