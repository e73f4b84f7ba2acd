"""Correcting the served tables: daily summaries from the stored facts, and facts from a replay of the topic.

A summary goes stale when facts arrive after it was computed, and an interrupted load can leave a day
without one. The repair recomputes summaries from the facts and changes only rows whose values differ:
they keep their id, equal rows keep even their ``updated_at``, and days without a change aren't
written. Running it again therefore changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import DEFAULT_TZ, local_date_of
from stratus.operators import contracts as C
from stratus.operators import summaries as S
from stratus.plans.loads import FACT_KEY, LOAD_TIME, SUMMARY_KEY, conformed_facts, deduplicated_served, load_cities, seed_store
from stratus.plans.topic import observations
from stratus.schemas import FACT_COLUMNS, SUMMARY_MEASURES
from stratus.session import scratch_path
from stratus.sources.store import AGGREGATES, CITIES, MEASUREMENTS, ParquetTables

#: Wide enough that a mean is rounded only once, to its stored type.
EXACT = "decimal(24,14)"
AVERAGED = ["temperature_celsius", "feels_like_celsius", "pressure_hpa", "humidity_percent", "wind_speed_mps"]

REPAIRED_WITHOUT_IDS_SQL = """
WITH f AS (
  SELECT *, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS aggregate_date FROM served_measurements
  QUALIFY row_number() OVER (PARTITION BY city_id, "timestamp" ORDER BY measurement_id) = 1),
g AS (
  SELECT city_id, aggregate_date, count(*) AS n,
    """ + ", ".join(
    f"sum(CAST({c} * {10 ** s} AS HUGEINT)) AS sum_{m}, max({c}) AS max_{m}, min({c}) AS min_{m}"
    for c, m, s in (("temperature_celsius", "temperature", 1), ("feels_like_celsius", "feels_like", 1), ("pressure_hpa", "pressure", 0),
                    ("humidity_percent", "humidity", 0), ("wind_speed_mps", "wind_speed", 2))
) + """, max(wind_gust_mps) AS max_wind_gust, sum(rain_1h_mm) AS total_rainfall
  FROM f GROUP BY ALL),
c AS (
  SELECT city_id, aggregate_date, """ + ", ".join(
    # half away from zero: twice the sum and the count, divided by twice the count, in units of the stored scale
    f"TRY_CAST(sign(sum_{m}) * ((2 * abs(sum_{m}) * {up} + n * {down}) // (2 * n * {down})) / {10 ** t}.0 AS DECIMAL({p},{t})) AS avg_{m}, "
    f"TRY_CAST(max_{m} AS DECIMAL({p},{t})) AS max_{m}, TRY_CAST(min_{m} AS DECIMAL({p},{t})) AS min_{m}"
    for m, up, down, p, t in (("temperature", 1, 1, 4, 1), ("feels_like", 1, 1, 4, 1), ("pressure", 100, 1, 8, 2), ("humidity", 100, 1, 5, 2), ("wind_speed", 1, 1, 5, 2))
) + """, max_wind_gust, TRY_CAST(total_rainfall AS DECIMAL(8,2)) AS total_rainfall, CAST(n AS INTEGER) AS measurement_count
  FROM g),
fitting AS (SELECT * FROM c WHERE avg_temperature IS NOT NULL AND avg_feels_like IS NOT NULL AND max_pressure IS NOT NULL
  AND min_pressure IS NOT NULL AND max_humidity IS NOT NULL AND min_humidity IS NOT NULL AND avg_pressure IS NOT NULL AND avg_humidity IS NOT NULL),
j AS (SELECT c.city_id IS NOT NULL AS computed, s.id IS NOT NULL AND """ + " AND ".join(f"s.{m} IS NOT DISTINCT FROM c.{m}" for m in SUMMARY_MEASURES) + """ AS same,
    coalesce(s.city_id, c.city_id) AS city_id, coalesce(s.aggregate_date, c.aggregate_date) AS aggregate_date, s, c
  FROM served_daily_aggregates s FULL JOIN c ON s.city_id = c.city_id AND s.aggregate_date = c.aggregate_date)
SELECT city_id, aggregate_date, """ + ", ".join(f"CASE WHEN computed THEN c.{m} ELSE s.{m} END AS {m}" for m in SUMMARY_MEASURES) + """,
  CASE WHEN computed AND NOT same THEN TIMESTAMPTZ '2026-04-01 00:00:00+07' ELSE s.updated_at END AS updated_at
FROM j WHERE NOT computed OR (city_id, aggregate_date) IN (SELECT (city_id, aggregate_date) FROM fitting)
"""


def summaries_of_facts(facts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily summaries of stored facts in the stored types, and ``fits``: whether every value has room there."""
    exact = deduplicated_served(facts).withColumns({c: F.col(c).cast(EXACT) for c in AVERAGED}).withColumn("date", local_date_of("timestamp", tz))
    summary = S.daily_summary(exact)
    over = reduce(lambda a, b: a | b, [o for rule in C.SUMMARY_RULES if (o := C.overflows(rule)) is not None])
    return C.conform(summary.withColumn("fits", ~over), C.SUMMARY_RULES).select(*SUMMARY_KEY, *SUMMARY_MEASURES, "fits")


def compared(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored and computed summaries side by side, with ``change``: none, update, insert or refuse."""
    pack = lambda df, name: df.select(*SUMMARY_KEY, F.struct([c for c in df.columns if c not in SUMMARY_KEY]).alias(name))
    both = pack(stored, "old").join(pack(computed, "new"), SUMMARY_KEY, "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{m}").eqNullSafe(F.col(f"new.{m}")) for m in SUMMARY_MEASURES])
    change = (
        F.when(F.col("new").isNull(), "none").when(~F.col("new.fits"), "refuse")
        .when(F.col("old").isNull(), "insert").when(same, "none").otherwise("update")
    )
    return both.withColumn("change", change)


def repair_summaries(store: ParquetTables, load_time, touched: DataFrame | None = None) -> DataFrame:
    """Correct the stored summaries; returns the cities and days refused because a value doesn't fit.

    ``touched`` (``city_id``, ``date``) limits the repair to these summaries, and the facts read to their days.
    """
    stored = store.read(AGGREGATES)
    if touched is None:
        facts = store.read(MEASUREMENTS)
    else:
        days = [r[0] for r in touched.select("date").distinct().collect()]
        facts = store.read(MEASUREMENTS, with_layout=True, days=days).join(touched.select("city_id", "date").distinct(), ["city_id", "date"], "left_semi").drop("date")
        stored = stored.where(F.col("aggregate_date").cast("string").isin(days))
    found = compared(stored, summaries_of_facts(facts, store.tz)).checkpoint()
    days = [r[0].isoformat() for r in found.where("change <> 'none'").select("aggregate_date").distinct().collect()]
    if days:
        write_changes(store, found.where(F.col("aggregate_date").cast("string").isin(days)), days, load_time)
    return found.where("change = 'refuse'").select(*SUMMARY_KEY)


def write_changes(store: ParquetTables, found: DataFrame, days: list[str], load_time) -> None:
    """Replace the summaries of ``days``: changed rows with their new values, the others as they were."""
    rows = found.where("change <> 'refuse'")
    fresh = F.monotonically_increasing_id() + store.take_keys(AGGREGATES, "id", rows) + 1
    old = F.col("change") == "none"
    store.replace_partitions(AGGREGATES, rows.select(
        F.when(F.col("change") == "insert", fresh).otherwise(F.col("old.id")).alias("id"), *SUMMARY_KEY,
        *[F.when(old, F.col(f"old.{m}")).otherwise(F.col(f"new.{m}")).alias(m) for m in SUMMARY_MEASURES],
        F.when(old, F.col("old.updated_at")).otherwise(F.lit(load_time).cast("timestamp")).alias("updated_at"),
    ), days)


def correct_facts(store: ParquetTables, obs: DataFrame, load_time) -> None:
    """Bring the stored facts in line with ``obs``, a replay of the whole topic.

    Of facts stored several times the one with the lowest id stays. Facts that the replay accepts take its
    values and keep their id and load time, those that it lacks keep their values, and new ones are added
    if their city is stored. Only days with a change are written.
    """
    values = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    stored = store.read(MEASUREMENTS, with_layout=True)
    old = stored.groupBy("date", *FACT_KEY).agg(
        F.min_by(F.struct(*values), F.col("measurement_id")).alias("old"), F.min_by(F.struct("measurement_id", "created_at"), F.col("measurement_id")).alias("id"), F.count(F.lit(1)).alias("copies"))
    new = conformed_facts(obs).select("date", *FACT_KEY, F.struct(*values).alias("new"))
    cities = store.read(CITIES).select("city_id", F.lit(True).alias("placed"))
    both = old.join(new, ["date", *FACT_KEY], "full_outer").join(cities, "city_id", "left").where("old IS NOT NULL OR placed")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}")) for v in values])
    found = both.withColumn("changed", F.col("old").isNull() | (F.col("copies") > 1) | (F.col("new").isNotNull() & ~same)).checkpoint()
    days = [r[0] for r in found.where("changed").select("date").distinct().collect()]
    if not days:
        return
    rows = found.where(F.col("date").isin(days))
    fresh = F.monotonically_increasing_id() + store.take_keys(MEASUREMENTS, "measurement_id", rows) + 1
    store.replace_partitions(MEASUREMENTS, rows.select(
        F.coalesce("id.measurement_id", fresh).alias("measurement_id"), *FACT_KEY,
        *[F.when(F.col("new").isNull(), F.col(f"old.{v}")).otherwise(F.col(f"new.{v}")).alias(v) for v in values],
        F.coalesce("id.created_at", F.lit(load_time).cast("timestamp")).alias("created_at"),
    ))


def reprocess(store: ParquetTables, obs: DataFrame, load_time) -> None:
    """Correct all served tables by a replay: new cities, then facts, then the summaries that follow from them."""
    load_cities(store, obs)
    correct_facts(store, obs, load_time)
    repair_summaries(store, load_time)


def reprocess_served_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts after a replay of the whole topic has corrected the served tables."""
    store = seed_store(spark, tables_dir, scratch_path(spark, "served"))
    reprocess(store, observations(spark, tables_dir).checkpoint(), LOAD_TIME)
    return store.read(MEASUREMENTS)


def repair_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summaries after a repair from the stored facts."""
    store = seed_store(spark, tables_dir, scratch_path(spark, "served"), (MEASUREMENTS, AGGREGATES))
    repair_summaries(store, LOAD_TIME)
    return store.read(AGGREGATES)
