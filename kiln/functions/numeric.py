"""Numeric column expressions: floor division, exact money arithmetic and
per-row feature formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_divmod(a: Column, d: int) -> tuple[Column, Column]:
    """``(q, r)`` with ``q = floor(a / d)`` and ``r = a - q * d`` in exact
    integer arithmetic, so ``r`` has the sign of ``d`` (or is 0).

    Spark's ``div`` truncates toward zero; a non-zero remainder whose sign
    differs from the divisor's moves the quotient down by one.
    """
    if d == 0:
        raise ValueError("divisor must be non-zero")
    dl = F.lit(d).cast("bigint")
    tdiv = F.call_function("div", a.cast("bigint"), dl)
    trem = a.cast("bigint") - tdiv * dl
    adjust = (trem != 0) & ((trem < 0) != (dl < 0))
    q = F.when(adjust, tdiv - 1).otherwise(tdiv)
    r = F.when(adjust, trem + dl).otherwise(trem)
    return q, r


def percent_off(price: Column, pct: Column) -> Column:
    """``price * (100 - pct) / 100`` exactly, as ``DECIMAL(18,2)``.

    The product is an integer, so dividing by 100 needs at most two decimals.
    """
    cents = price.cast("decimal(20,0)") * (F.lit(100) - pct).cast("decimal(20,0)")
    return (cents / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")


def present(x: Column) -> Column:
    """``x`` with NaN turned into null."""
    return F.when(~F.isnan(x), x)


def heavy_root(x: Column) -> Column:
    """``sqrt(x^2 + x^3)``; null when the radicand is negative."""
    rad = x * x + x * x * x
    return F.when(rad >= 0, F.sqrt(rad))


def distance(x: Column, y: Column) -> Column:
    """Euclidean distance from the origin, ``sqrt(x^2 + y^2)``."""
    return F.sqrt(x * x + y * y)


def geometric_mean3(a: Column, b: Column, c: Column) -> Column:
    """Cube root of ``a * b * c`` when all three are positive, else null."""
    return F.when((a > 0) & (b > 0) & (c > 0), F.cbrt(a * b * c))


def harmonic_mean3(a: Column, b: Column, c: Column) -> Column:
    """``3 / (1/a + 1/b + 1/c)`` when no value and not the denominator is 0."""
    denom = F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c
    ok = (a != 0) & (b != 0) & (c != 0)
    return F.when(ok & (denom != 0), F.lit(3.0) / denom)


def sigmoid(z: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
