"""Per-city time-series steps that stay balanced when one city holds a large share of the rows.

A window partitioned by city alone sends a whole city to one task. These operators partition by
(city, time bucket) instead, where a bucket is a local day or a fixed span of seconds, whose size
is bounded by how often a city reports rather than by how much history there is; the few rows
that must look across a bucket edge are stitched in from a small per-bucket summary or copied
into the next bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(obs: DataFrame, columns: list[str], key: str = "city_id", ts: str = "timestamp",
                  chunk: str = "date") -> DataFrame:
    """Each row with ``prev_<ts>`` and ``prev_<col>`` of the same key's previous row by ``ts``.

    Inside a chunk (a key's local day) a plain ``lag`` does it. The first row of a chunk takes the
    last row of the key's nearest earlier chunk, found on a table of one row per key and chunk.
    That table is taken from the windowed rows themselves, so both sides of the final join read
    the same shuffle and the input is computed once.
    """
    carried = [ts, *columns]
    inner = Window.partitionBy(key, chunk).orderBy(ts)
    whole_chunk = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lagged = obs.select(
        "*",
        *[F.lag(c).over(inner).alias(f"prev_{c}") for c in carried],
        (F.row_number().over(inner) == 1).alias("_first_in_chunk"),
        F.last(F.struct(*carried)).over(whole_chunk).alias("_chunk_last"),
    )
    ends = lagged.where("_first_in_chunk").select(key, chunk, "_chunk_last")
    by_chunk = Window.partitionBy(key).orderBy(chunk)
    edges = ends.select(key, chunk, F.lag("_chunk_last").over(by_chunk).alias("_before"))
    joined = lagged.join(edges, [key, chunk], "left")
    fixed = [
        F.when(F.col("_first_in_chunk"), F.col("_before").getField(c)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
        for c in carried
    ]
    return joined.select(*obs.columns, *fixed)


def trailing(obs: DataFrame, value_aggs: dict[str, Column], lookback_seconds: int, upper_offset: int = 0,
             key: str = "city_id", ts: str = "timestamp", bucket_seconds: int = 86400) -> DataFrame:
    """Aggregates over the same key's rows with ``ts`` in [t - lookback, t + upper_offset].

    ``value_aggs`` maps output names to aggregate expressions (e.g. ``F.sum("rain")``) that are
    evaluated over the frame. Rows sit in fixed buckets of ``bucket_seconds`` (at least the
    lookback); a row near the end of its bucket is also emitted into the next one (one
    ``explode``, no second scan), so every frame lies inside one (key, bucket) partition. Only
    the rows' own (home) copies are returned. ``upper_offset`` must not be positive.
    """
    if bucket_seconds < lookback_seconds or upper_offset > 0:
        raise ValueError("bucket_seconds must cover the lookback, and the frame must end at the row")
    secs = F.unix_seconds(F.col(ts))
    home = F.floor(secs / F.lit(bucket_seconds)).cast("long")
    near_end = secs >= (home + 1) * bucket_seconds - lookback_seconds
    copies = F.when(near_end, F.array(F.struct(home.alias("b"), F.lit(True).alias("h")),
                                      F.struct((home + 1).alias("b"), F.lit(False).alias("h")))).otherwise(
        F.array(F.struct(home.alias("b"), F.lit(True).alias("h"))))
    both = obs.select("*", secs.alias("_s"), F.inline(copies)).withColumnRenamed("b", "_bucket").withColumnRenamed("h", "_home")
    frame = Window.partitionBy(key, "_bucket").orderBy("_s").rangeBetween(-lookback_seconds, upper_offset)
    out = both.select("*", *[agg.over(frame).alias(name) for name, agg in value_aggs.items()])
    return out.where("_home").drop("_s", "_bucket", "_home")


def islands(rows: DataFrame, key: str, day: str) -> DataFrame:
    """Label runs of consecutive calendar days per key (gaps-and-islands); adds ``_run``."""
    w = Window.partitionBy(key).orderBy(day)
    return rows.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, tiebreak: str,
                    salt_buckets: int = 16, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, computed in two salted stages.

    Stage one ranks inside (group, hash(tiebreak) mod ``salt_buckets``) slices, so a large group
    is spread over many tasks; stage two ranks the at most ``k * salt_buckets`` survivors.
    """
    salt = F.pmod(F.hash(F.col(tiebreak)), F.lit(salt_buckets))
    staged = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k).drop("_salt", "_r1")
