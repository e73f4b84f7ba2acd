"""Exact quantiles of whole numbers per group, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each step splits a range of values into two to the power of this many parts.
STEP_BITS = 12


def exact_quantiles(rows: DataFrame, by: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """``by`` and one column for each of ``percents``: the value at rank ``percent`` of the count, rounded up.

    ``value`` is a whole number from 0 to 2^62; nulls don't count. Histograms narrow each rank down: the
    first one counts wide ranges of values, the next one looks into the range that holds the rank, until
    a range is a single value. A task sees at most the parts of one range, however many rows a group has.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    largest = counts.agg(F.max("value")).first()[0] or 0
    rank = lambda percent: F.expr(f"(rows * {percent} + 99) div 100")
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank(p).alias("rank")) for name, p in percents.items()]))
    totals = counts.groupBy(*by).agg(F.sum("rows").alias("rows"))
    found = totals.select(*by, wanted.alias("w")).select(*[F.col(c).alias(f"_{c}") for c in by], "w.*", F.lit(0).cast("long").alias("range"))
    for shift in reversed(range(0, max(largest.bit_length(), 1), STEP_BITS)):
        part, whole = F.shiftright("value", shift), F.shiftright("value", min(shift + STEP_BITS, 63))
        parts = counts.groupBy(*by, whole.alias("whole"), part.alias("part")).agg(F.sum("rows").alias("rows"))
        upto = F.sum("rows").over(Window.partitionBy(*by, "whole").orderBy("part"))
        ranges = parts.withColumn("upto", upto)
        same = (F.col("whole") == F.col("range")) & (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("rows"))
        for c in by:
            same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
        rest = (F.col("rank") - F.col("upto") + F.col("rows")).alias("rank")
        found = found.join(ranges, same).select(*[f"_{c}" for c in by], "name", rest, F.col("part").alias("range"))
    return found.groupBy(*[F.col(f"_{c}").alias(c) for c in by]).agg(*[F.max(F.when(F.col("name") == n, F.col("range"))).alias(n) for n in percents])
