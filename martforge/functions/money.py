"""Exact money arithmetic on Columns.

Raw amounts are integer cents.  Money columns are ``decimal(18,2)`` and never
pass through a double, so sums and differences stay exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"



def cents_to_dollars(cents: Column | str, decimal_places: int = 2) -> Column:
    """Whole cents as dollars: cents / 100, rounded half away from zero.

    Integer cents are exact at two places; fewer places round the way a
    decimal ``round`` does (half away from zero).
    """
    c = F.col(cents) if isinstance(cents, str) else cents
    dollars = c.cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    return F.round(dollars, decimal_places).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or NULL when the denominator is 0."""
    return numerator / F.nullif(denominator, F.lit(0))


def divide_half_away(amount: Column, count: Column, scale: int = 6) -> Column:
    """Exact ``amount / count`` rounded half away from zero to ``scale`` places.

    ``amount`` is a two-place decimal and ``count`` a whole number.  The
    quotient is worked out on whole units of 10^-scale with integer division,
    so no intermediate rounding step can move a value across a half.  The
    result is NULL when ``count`` is 0 or NULL, and has type
    ``decimal(24, scale)``.
    """
    if scale < 2:
        raise ValueError("scale must be at least 2 for two-place amounts")
    cents = (amount * F.lit(100)).cast("decimal(38,0)")
    den = F.nullif(count.cast("decimal(38,0)"), F.lit(0))
    grow = F.lit(10 ** (scale - 2)).cast("decimal(38,0)")
    magnitude = F.floor((F.abs(cents) * grow * 2 + den) / (den * 2))
    units = F.signum(cents).cast("decimal(1,0)") * magnitude
    return (units / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(24,{scale})")
