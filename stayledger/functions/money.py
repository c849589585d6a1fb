"""Exact decimal arithmetic helpers for money, rates and report ratios.

Money is never a double.  Ratios are computed as decimals with a wide scale and
rounded once, half away from zero, so a report value does not depend on
floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIVE_STATUSES = ("CONFIRMED", "COMPLETED")


def dec(precision: int, scale: int) -> str:
    return f"decimal({precision},{scale})"


def to_money(col: Column, precision: int = 14, scale: int = 2) -> Column:
    """Round half away from zero and cast to decimal(precision, scale)."""
    return F.round(col, scale).cast(dec(precision, scale))


def ratio(num: Column, den: Column, scale: int, precision: int = 12) -> Column:
    """num / den rounded half away from zero; NULL when den is 0 or NULL.

    Both sides are widened to decimals first, so the quotient keeps at least
    twelve fractional digits before the single rounding step.
    """
    q = F.try_divide(num.cast("decimal(28,4)"), den.cast("decimal(18,0)"))
    return F.round(q, scale).cast(dec(precision, scale))


def ratio_dec(num: Column, den: Column, scale: int, precision: int = 12) -> Column:
    """As `ratio`, for a decimal denominator (for example a money total)."""
    q = F.try_divide(num.cast("decimal(28,4)"), den.cast("decimal(20,4)"))
    return F.round(q, scale).cast(dec(precision, scale))


def pct(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """100 x part / whole rounded half away from zero; NULL when whole is 0 or NULL."""
    q = F.try_divide((part * F.lit(100)).cast("decimal(28,4)"), whole.cast("decimal(20,4)"))
    return F.round(q, scale).cast(dec(precision, scale))


def mean(total: Column, count: Column, scale: int, precision: int = 12) -> Column:
    """A rounded decimal average from a sum and a count (NULL when count is 0)."""
    return ratio(total, count, scale, precision)


def is_live(status: Column) -> Column:
    """Live business: CONFIRMED or COMPLETED."""
    return status.isin(*LIVE_STATUSES)


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of value where cond holds; NULL when no row qualifies (SQL FILTER semantics)."""
    return F.sum(F.when(cond, value))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))
