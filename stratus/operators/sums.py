"""Sums of doubles that don't depend on the order of rows.

Adding doubles rounds each time, so a plain sum's last digits change with the way Spark splits the rows,
and a mean close to a rounding boundary can be stored differently by a rerun. Here every value is cut into
two whole numbers in units of its magnitude; whole numbers add exactly, in any order. Values of about the
same magnitude share a unit, and the few sums per group are put together from the smallest unit up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Binary digits of magnitude that share a unit.
UNIT_BITS = 32
#: Binary digits of a value's upper and lower part, which hold all 53 of a double.
UPPER, LOWER = 20, 34


def _scaled(x: Column, power: Column) -> Column:
    """``x`` times two to an even ``power``, in two steps, as such a factor alone may be out of range."""
    half = F.pow(F.lit(2.0), power / 2)
    return x * half * half


def unit_of(x: Column) -> Column:
    """The unit that a value is counted in; null for zero, null and values that aren't finite. A grouping key."""
    finite = F.when((F.abs(x) < float("inf")) & (x != 0), F.abs(x))
    return F.floor(F.log2(finite) / UNIT_BITS)


def partial_sum(x: Column, unit: Column) -> Column:
    """The sum of the values of one ``unit``, exact, for :func:`total_sum`; null when all values are null."""
    whole = _scaled(x, -UNIT_BITS * unit) * 2**UPPER
    upper = F.floor(whole)
    lower = F.floor((whole - upper) * 2**LOWER)
    exact = lambda part: F.coalesce(F.sum(part.cast("decimal(20,0)")), F.lit(0).cast("decimal(20,0)"))
    special = F.sum(F.when(unit.isNull(), x))  # zeros, or what infinities and NaN add up to
    return F.when(F.count(x) > 0, F.struct(F.max(unit).alias("unit"), exact(upper).alias("upper"), exact(lower).alias("lower"), special.alias("special")))


def total_sum(partial: Column) -> Column:
    """The sum over a group's :func:`partial_sum` values."""
    def value(p: Column) -> Column:
        digits = (p["upper"] * F.lit(2**LOWER).cast("decimal(11,0)") + p["lower"]).cast("double")
        return F.coalesce(_scaled(digits, UNIT_BITS * p["unit"] - UPPER - LOWER), p["special"])

    parts = F.array_sort(F.collect_list(partial))
    return F.when(F.size(parts) > 0, F.aggregate(parts, F.lit(0.0), lambda total, p: total + value(p)))
