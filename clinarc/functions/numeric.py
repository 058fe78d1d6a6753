"""Exact decimal helpers.

Measures are ``decimal(12,2)``; their sums are exact and do not depend on how the data
is partitioned.  A mean rounded half-to-even must be rounded from the exact quotient:
rounding an already-rounded ``avg`` (six decimals) or a binary float can move a value
that lies just off a half-cent onto it.  :func:`mean_half_even` therefore works on
whole hundredths with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient_half_even(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-to-even to an integer; both integral.

    The decimal quotient only has to land within one of the true value: the remainder
    is then computed exactly and decides the rounding.  Null when the denominator is 0
    or null.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    q = F.try_divide(num, den).cast("decimal(38,0)")
    r = num - q * den
    twice = F.abs(r) * 2
    step = (F.signum(r) * F.signum(den)).cast("decimal(38,0)")
    rounded = (
        F.when(twice > F.abs(den), q + step)
        .when((twice == F.abs(den)) & (F.pmod(q, F.lit(2)) != 0), q + step)
        .otherwise(q)
    )
    return F.when(den != 0, rounded)


def mean_half_even(value: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the non-null values rounded half-to-even, as a double.

    ``value`` must be a decimal with at most ``scale`` fraction digits.  Null when no
    value is present.
    """
    v = _col(value)
    factor = 10**scale
    total_units = F.sum(v.cast("decimal(38,2)")) * F.lit(factor)
    n = F.count(v)
    units = rounded_quotient_half_even(total_units, n)
    return (units.cast("double") / F.lit(float(factor))).alias("mean")
