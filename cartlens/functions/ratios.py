"""Exact rounded ratios.

Percentages and means are rounded half up (away from zero) to a fixed number of
places on the exact rational value, the way a database rounds exact decimals.
Floating point division followed by ``round`` can land on the wrong side of a
half (23/40 is 0.575 exactly, but 0.57499... in binary), so the rounding is
done in 64-bit integer arithmetic and only the final, already rounded value is
turned into a double:

    round_half_up(n / d, s) = sign(n) * ((2 * 10^s * |n| + d) div (2 * d)) / 10^s

for a positive denominator ``d``. A null or zero denominator gives null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(n: Column, d: Column) -> Column:
    # SQL ``div``: integral division of 64-bit integers, no floating point.
    return F.call_function("div", n, d)


def _rounded_units(n: Column, d: Column, scale: int) -> Column:
    """``n / d`` rounded half away from zero, in units of ``10^-scale``, as a long."""
    n = n.cast("long")
    d = F.nullif(d.cast("long"), F.lit(0))
    units = _int_div(F.abs(n) * F.lit(2 * 10**scale) + d, d * F.lit(2))
    return F.when(n < 0, -units).otherwise(units)


def ratio(n: Column, d: Column, scale: int = 2) -> Column:
    """``n / d`` rounded half up to ``scale`` places, as a double."""
    return _rounded_units(n, d, scale) / F.lit(float(10**scale))


def pct(n: Column, d: Column, scale: int = 2) -> Column:
    """``100 * n / d`` rounded half up to ``scale`` places, as a double."""
    return ratio(n.cast("long") * F.lit(100), d, scale)


def decimal_mean(total: Column, count: Column, scale: int = 2, precision: int = 12) -> Column:
    """Mean of decimal values with ``scale`` places, rounded half up, as ``DECIMAL``.

    ``total`` is the decimal sum and ``count`` the number of values; both are
    exact, the sum is taken in units of ``10^-scale`` (an integer) before the
    rounded division.
    """
    units = (total * F.lit(Decimal(10**scale))).cast("long")
    rounded = _rounded_units(units, count, 0)
    step = Decimal(1).scaleb(-scale)
    return (rounded.cast("decimal(38,0)") * F.lit(step)).cast(f"decimal({precision},{scale})")


def pct_sql(n: str, d: str) -> str:
    """DuckDB form of :func:`pct` for non-negative ``n``, used by reference SQL."""
    return (
        f"CAST((20000 * CAST({n} AS BIGINT) + CAST({d} AS BIGINT)) // "
        f"(2 * NULLIF(CAST({d} AS BIGINT), 0)) AS DOUBLE) / 100"
    )


def ratio_sql(n: str, d: str) -> str:
    """DuckDB form of :func:`ratio` (two places) for non-negative ``n``."""
    return (
        f"CAST((200 * CAST({n} AS BIGINT) + CAST({d} AS BIGINT)) // "
        f"(2 * NULLIF(CAST({d} AS BIGINT), 0)) AS DOUBLE) / 100"
    )
