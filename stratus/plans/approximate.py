"""Approximate and top-k reports, built on mergeable sketches so every group combines map-side.

``percentile_approx`` keeps a quantile summary per group and task and merges them, so a city
holding a large share of the rows never lands whole in one task; its relative rank error is
``1 / accuracy``. ``approx_count_distinct`` merges HyperLogLog++ registers the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import messages as M
from stratus.plans.sql_common import OBSERVATIONS_CTE
from stratus.plans.topic import messages, observations

QUANTILE_ACCURACY = 10000


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of arrival delay (broker time minus dt) per city."""
    usable = M.decode(messages(spark, tables_dir), keep=("broker_time",)).where(M.is_usable())
    delay = ((F.unix_micros("broker_time") - F.col("dt") * 1_000_000) / F.lit(1_000_000.0)).alias("delay")
    q = usable.select(F.col("id").alias("city_id"), delay).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("city_id", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_daily_active_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting cities per local day (HyperLogLog++, 1% relative error)."""
    return observations(spark, tables_dir).groupBy("date").agg(
        F.approx_count_distinct("city_id", 0.01).alias("cities")
    )


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per city and local month."""
    obs = observations(spark, tables_dir).where(F.col("temperature_celsius").isNotNull())
    q = obs.groupBy("city_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("temperature_celsius", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("city_id", "month", "observations",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def heavy_polled_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most-polled cities. Counts are exact: a grouped count combines map-side, so it
    costs no more than a sketch and meets any error bound."""
    usable = M.decode(messages(spark, tables_dir), keep=()).where(M.is_usable())
    counts = usable.groupBy(F.col("id").alias("city_id")).agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("city_id").asc()).limit(20)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("city_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "city_id", "messages")


HEAVY_POLLED_CITIES_SQL = OBSERVATIONS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, city_id) AS INTEGER) AS rank, city_id, count(*) AS messages
FROM usable GROUP BY city_id ORDER BY messages DESC, city_id LIMIT 20
"""
