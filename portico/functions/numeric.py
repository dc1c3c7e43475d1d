"""Exact ratios rounded half up, computed in integer arithmetic.

Dividing first and rounding afterwards can round twice (once at the division's own scale);
these helpers compute ``round_half_up(factor * n / d, scale)`` exactly for non-negative
integer ``n`` and positive ``d``, returning a DECIMAL, or NULL when ``d`` is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portico.functions.text import col_of


def ratio(n: str | Column, d: str | Column, scale: int = 2, precision: int = 10, factor: int = 1) -> Column:
    n, d = col_of(n).cast("long"), col_of(d).cast("long")
    # round_half_up(x) = floor(x + 1/2), so scaled: floor((2 * unit * n + d) / (2 * d)).
    num = n * (2 * 10**scale * factor) + d
    den = d * 2
    whole = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    value = (whole.cast("long").cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)"))
    return F.when(d > 0, value.cast(f"decimal({precision},{scale})"))


def pct(n: str | Column, d: str | Column, scale: int = 2, precision: int = 5) -> Column:
    """100 * n / d rounded half up to ``scale`` decimals."""
    return ratio(n, d, scale=scale, precision=precision, factor=100)


def mean(total: str | Column, count: str | Column, scale: int = 2, precision: int = 10) -> Column:
    """total / count rounded half up to ``scale`` decimals."""
    return ratio(total, count, scale=scale, precision=precision)


def hundredths(c: str | Column) -> Column:
    """A DECIMAL with two decimals as its exact integer count of hundredths."""
    return (col_of(c) * 100).cast("long")
