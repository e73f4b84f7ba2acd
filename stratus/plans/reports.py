"""Reports over the deduplicated observations and the daily summary.

Each job takes a session and the folder of stored tables. ``*_SQL`` constants restate each result
in DuckDB SQL over the same tables.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions import haversine_km
from stratus.operators import observations as O
from stratus.operators import sequences as Q
from stratus.operators import summaries as S
from stratus.plans.sql_common import OBSERVATIONS_CTE, daily_summary_select, local_hour_sql
from stratus.plans.topic import messages, observations
from stratus.sources.tables import read_snapshot


def hourly_city_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_city_profile(observations(spark, tables_dir))


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_city_climate(observations(spark, tables_dir))


def condition_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.condition_frequencies(observations(spark, tables_dir))


def observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.observation_coverage(observations(spark, tables_dir))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.wind_rose(observations(spark, tables_dir))


def country_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.country_daily_rollup(observations(spark, tables_dir))


def hottest_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hottest cities of each local day (ties to the lower city id)."""
    summary = S.daily_summary(observations(spark, tables_dir)).where(F.col("max_temperature").isNotNull())
    top = Q.top_k_per_group(
        summary.select("aggregate_date", "city_id", "max_temperature"),
        ["aggregate_date"], [F.col("max_temperature").desc(), F.col("city_id").asc()], 10, "city_id",
    )
    return top.select("aggregate_date", F.col("rank").cast("int"), "city_id", "max_temperature")


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than three hours between consecutive observations of a city."""
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "date")
    pairs = Q.with_previous(obs, [])
    gap = F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")
    return pairs.where(gap > 3 * 3600).select(
        "city_id", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def station_reporting_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each city reports: the spacing of consecutive observations and how often it
    exceeds three hours, a basis for choosing gap and lateness thresholds per city."""
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "date")
    pairs = Q.with_previous(obs, [])
    gap = (F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")).cast("long")
    per = pairs.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(gap).alias("intervals"),
        F.avg(gap).alias("mean_interval_seconds"),
        F.max(gap).alias("max_interval_seconds"),
        F.count(F.when(gap > 3 * 3600, 1)).alias("long_gaps"),
    )
    return per.withColumn("long_gap_share", F.try_divide(F.col("long_gaps"), F.col("intervals").cast("double")))


def temperature_swings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive observations at most an hour apart whose temperatures differ by 5 degrees or more."""
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "date", "temperature_celsius")
    pairs = Q.with_previous(obs, ["temperature_celsius"])
    delta = F.col("temperature_celsius") - F.col("prev_temperature_celsius")
    gap = F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")
    return pairs.where((gap <= 3600) & (F.abs(delta) >= 5)).select(
        "city_id", F.col("prev_timestamp").alias("previous_time"), "timestamp",
        F.col("prev_temperature_celsius").alias("previous_temperature"), "temperature_celsius",
        delta.alias("delta"),
    )


def rolling_24h_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain summed over each observation's preceding 24 hours, the observation included."""
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "rain_1h_mm")
    out = Q.trailing(obs, {"rain_24h": F.sum("rain_1h_mm"), "rows_24h": F.count(F.lit(1))}, 86399, 0)
    return out.select("city_id", "timestamp", "rain_24h", "rows_24h")


def pressure_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure at least 5 hPa below the city's highest reading of the preceding three hours."""
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "pressure_hpa")
    out = Q.trailing(obs, {"prior_max": F.max("pressure_hpa")}, 10800, -1)
    drop = F.col("prior_max") - F.col("pressure_hpa")
    return out.where(F.col("pressure_hpa").isNotNull() & F.col("prior_max").isNotNull() & (drop >= 5)).select(
        "city_id", "timestamp", "pressure_hpa", "prior_max", drop.alias("drop")
    )


def hour_balanced_daily_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature and rain per city, free of uneven polling and filled defaults."""
    return S.hour_balanced_climate(O.deduplicate(O.usable_observations(messages(spark, tables_dir), keep_order=True)))


def daily_run_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the nightly load at 23:00 never sees of each city's day."""
    flat = O.usable_observations(messages(spark, tables_dir), keep_order=True).withColumn("arrival", F.col("broker_time"))
    return S.run_losses(O.fill_defaults(O.deduplicate(flat)))


def daily_temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = S.daily_summary(observations(spark, tables_dir)).select("city_id", "aggregate_date", "avg_temperature")
    means = summary.groupBy("city_id").agg(F.avg("avg_temperature").alias("city_mean"))
    return summary.join(means, "city_id").select(
        "city_id", "aggregate_date", "avg_temperature", "city_mean",
        (F.col("avg_temperature") - F.col("city_mean")).alias("anomaly"),
    )


def city_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    cands = O.city_candidates(observations(spark, tables_dir), by_date=True)
    return cands.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_set("city_name")).alias("names")
    ).where(F.col("variants") > 1)


def city_identity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive local days in which a city was reported under one exact identity
    (name and rounded position): the history the append-only city table cannot keep."""
    cands = O.city_candidates(observations(spark, tables_dir), by_date=True).withColumn("_d", F.to_date("date"))
    variant = ["city_id", "city_name", "latitude", "longitude"]
    w = Window.partitionBy(*variant).orderBy("_d")
    runs = cands.withColumn("_run", F.date_sub(F.col("_d"), F.row_number().over(w).cast("int")))
    return runs.groupBy(*variant, "_run").agg(
        F.min("_d").alias("first_date"), F.max("_d").alias("last_date"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("_run")


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["city_id", "city_name", "timestamp", "temperature_celsius", "feels_like_celsius",
            "humidity_percent", "wind_speed_mps", "weather_condition", "weather_description"]
    latest = O.latest_per_city(observations(spark, tables_dir), cols)
    return latest.select(*cols)


def silent_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_snapshot(spark, tables_dir, "served_cities")
    seen = observations(spark, tables_dir).select("city_id").distinct()
    return stored.join(seen, "city_id", "left_anti")


def city_position_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored positions more than a kilometre from the position the topic last reported."""
    stored = read_snapshot(spark, tables_dir, "served_cities")
    obs = observations(spark, tables_dir)
    latest = O.latest_per_city(
        obs, ["city_id", "latitude", "longitude", "timestamp"],
        where=F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
    )
    j = stored.join(latest, "city_id").select(
        "city_id",
        stored["latitude"].cast("double").alias("stored_latitude"),
        stored["longitude"].cast("double").alias("stored_longitude"),
        latest["latitude"].alias("observed_latitude"),
        latest["longitude"].alias("observed_longitude"),
    )
    d = haversine_km("stored_latitude", "stored_longitude", "observed_latitude", "observed_longitude")
    return j.withColumn("distance_km", d).where(F.col("distance_km") > 1)


def _utc_day(c):
    return F.floor(F.unix_seconds(c) / 86400).cast("long")


def hourly_last_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An hourly series per city from its first to its last hour, the last known row carried forward.

    The newest row of each (city, hour) comes from a grouped ``max_by``. The forward fill runs per
    (city, UTC day) over that day's 24 hours; the last known row before each day comes from a
    table of one row per city and day, so no task holds a city's whole history.
    """
    obs = observations(spark, tables_dir).select("city_id", "timestamp", "temperature_celsius", "weather_condition")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    per_hour = obs.groupBy("city_id", hour.alias("hour_start")).agg(
        F.max_by(F.struct("timestamp", "temperature_celsius", "weather_condition"), F.col("timestamp")).alias("_l")
    ).withColumn("_day", _utc_day(F.col("hour_start")))
    span = per_hour.groupBy("city_id").agg(F.min("hour_start").alias("_a"), F.max("hour_start").alias("_b"))
    grid = span.select("city_id", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    grid = grid.withColumn("_day", _utc_day(F.col("hour_start")))
    in_day = Window.partitionBy("city_id", "_day").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_hour, ["city_id", "_day", "hour_start"], "left").withColumn(
        "_k", F.last("_l", ignorenulls=True).over(in_day)
    )
    days = span.select("city_id", F.explode(F.sequence(_utc_day(F.col("_a")), _utc_day(F.col("_b")))).alias("_day"))
    day_last = per_hour.groupBy("city_id", "_day").agg(F.max_by("_l", "hour_start").alias("_dl"))
    before = days.join(day_last, ["city_id", "_day"], "left").select(
        "city_id", "_day",
        F.last("_dl", ignorenulls=True).over(
            Window.partitionBy("city_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_prev"),
    )
    known = filled.join(before, ["city_id", "_day"], "left").withColumn("_k", F.coalesce("_k", "_prev"))
    return known.select(
        "city_id", "hour_start",
        F.col("_k.timestamp").alias("observed_at"),
        F.col("_k.temperature_celsius").alias("temperature_celsius"),
        F.col("_k.weather_condition").alias("weather_condition"),
        (F.unix_seconds("hour_start") + 3600 - F.unix_seconds(F.col("_k.timestamp"))).cast("long").alias("age_seconds"),
    )


def country_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest city of each country and local day; a city's country is that of its latest row."""
    obs = observations(spark, tables_dir)
    country = O.latest_per_city(obs, ["city_id", "country_code"]).where(F.col("country_code").isNotNull())
    summary = S.daily_summary(obs).where(F.col("max_temperature").isNotNull())
    j = summary.join(country, "city_id")
    best = j.groupBy("country_code", "aggregate_date").agg(
        F.max_by(F.struct("city_id", "max_temperature"), F.struct(F.col("max_temperature"), -F.col("city_id"))).alias("_b")
    )
    return best.select("country_code", "aggregate_date", F.col("_b.city_id").alias("city_id"),
                       F.col("_b.max_temperature").alias("max_temperature"))


def wet_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive local days with rain, per city."""
    summary = S.daily_summary(observations(spark, tables_dir))
    rainy = summary.where(F.col("total_rainfall") > 0).select("city_id", "aggregate_date", "total_rainfall")
    runs = Q.islands(rainy, "city_id", "aggregate_date")
    return runs.groupBy("city_id", "_run").agg(
        F.min("aggregate_date").alias("start_date"),
        F.max("aggregate_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("total_rainfall").alias("rainfall"),
    ).drop("_run")


def condition_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of each weather condition per city from its chain of observed conditions.

    Transitions are counted in Spark (one row per city and condition pair); only that small
    table reaches Python, one city at a time, for the power iteration.
    """
    def _stationary(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        states = sorted(set(pdf["a"]).union(pdf["b"]))
        idx = {s: i for i, s in enumerate(states)}
        n = len(states)
        counts = np.zeros((n, n))
        for a, b, c in zip(pdf["a"], pdf["b"], pdf["n"]):
            if a is not None and b is not None:
                counts[idx[a], idx[b]] += c
        out_tot = counts.sum(axis=1)
        P = np.eye(n)
        has = out_tot > 0
        P[has] = counts[has] / out_tot[has, None]
        p = np.full(n, 1.0 / n)
        for _ in range(10000):
            q = p @ P
            if np.max(np.abs(q - p)) <= 1e-12:
                p = q
                break
            p = q
        return pd.DataFrame({"city_id": pdf["city_id"].iloc[0], "weather_condition": states, "probability": p})

    obs = observations(spark, tables_dir).select("city_id", "timestamp", "date", "weather_condition")
    pairs = Q.with_previous(obs, ["weather_condition"])
    trans = pairs.where(F.col("prev_timestamp").isNotNull()).groupBy(
        "city_id", F.col("prev_weather_condition").alias("a"), F.col("weather_condition").alias("b")
    ).agg(F.count(F.lit(1)).alias("n"))
    states = obs.select("city_id", F.col("weather_condition").alias("a")).distinct().select(
        "city_id", "a", F.col("a").alias("b"), F.lit(0).cast("long").alias("n")
    )
    return trans.unionByName(states).groupBy("city_id").applyInPandas(
        _stationary, "city_id int, weather_condition string, probability double"
    )


def iterative_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed daily mean temperature per city: drop readings beyond 3 standard deviations until stable.

    Groups are one city-day, bounded by how often a city reports, so each fits one task.
    """
    def _trim(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        x = pdf["temperature_celsius"].to_numpy(dtype=float)
        rows_in = len(x)
        rounds = 0
        while len(x) >= 3:
            m, s = x.mean(), x.std()
            keep = np.abs(x - m) <= 3 * s
            if keep.all():
                break
            x = x[keep]
            rounds += 1
        return pd.DataFrame({
            "city_id": [pdf["city_id"].iloc[0]], "date": [pdf["date"].iloc[0]], "rows_in": [rows_in],
            "rows_kept": [len(x)], "rounds": [rounds], "trimmed_mean": [float(x.mean()) if len(x) else None],
        })

    obs = observations(spark, tables_dir).where(F.col("temperature_celsius").isNotNull())
    return obs.select("city_id", "date", "temperature_celsius").groupBy("city_id", "date").applyInPandas(
        _trim, "city_id int, date string, rows_in long, rows_kept long, rounds int, trimmed_mean double"
    )


HOURLY_CITY_PROFILE_SQL = OBSERVATIONS_CTE + f"""
SELECT city_id, {local_hour_sql('epoch("timestamp")::BIGINT')} AS hour, count(*) AS observations,
  avg(temperature_celsius) AS avg_temperature, min(temperature_celsius) AS min_temperature,
  max(temperature_celsius) AS max_temperature
FROM obs GROUP BY 1, 2
"""

MONTHLY_CITY_CLIMATE_SQL = OBSERVATIONS_CTE + f"""
, d AS (
  SELECT city_id, date, count(*) AS n, sum(temperature_celsius) AS ts, count(temperature_celsius) AS tn,
    min(temperature_celsius) AS tmin, max(temperature_celsius) AS tmax,
    sum(rain_1h_mm) AS r
  FROM obs GROUP BY city_id, date)
SELECT city_id, substr(date, 1, 7) AS month, sum(n) AS observations, sum(ts) / sum(tn) AS avg_temperature,
  min(tmin) AS min_temperature, max(tmax) AS max_temperature,
  sum(r) AS total_rainfall, count(*) AS days_observed,
  count(*) FILTER (WHERE r > 0) AS rainy_days
FROM d GROUP BY 1, 2
"""

CONDITION_FREQUENCIES_SQL = OBSERVATIONS_CTE + """
SELECT city_id, weather_condition, count(*) AS observations,
  count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM obs GROUP BY city_id, weather_condition
"""

OBSERVATION_COVERAGE_SQL = OBSERVATIONS_CTE + f"""
SELECT city_id, date, count(*) AS observations,
  CAST(count(DISTINCT {local_hour_sql('epoch("timestamp")::BIGINT')}) AS INTEGER) AS hours_covered,
  count(DISTINCT {local_hour_sql('epoch("timestamp")::BIGINT')}) / 24.0::DOUBLE AS coverage
FROM obs GROUP BY city_id, date
"""

WIND_ROSE_SQL = OBSERVATIONS_CTE + """
, w AS (
  SELECT city_id,
    CAST(floor((((wind_direction_deg % 360) + 360) % 360 + 11.25) / 22.5) AS INTEGER) % 16 AS sector,
    CASE WHEN wind_speed_mps < 0.5 THEN 'calm' WHEN wind_speed_mps < 5 THEN 'light'
         WHEN wind_speed_mps < 10 THEN 'moderate' ELSE 'strong' END AS band
  FROM obs WHERE wind_direction_deg IS NOT NULL)
SELECT city_id, sector, band, count(*) AS observations,
  count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM w GROUP BY 1, 2, 3
"""

COUNTRY_DAILY_ROLLUP_SQL = OBSERVATIONS_CTE + """
SELECT CASE WHEN grouping(country_code, date) = 0 THEN 'country_day'
            WHEN grouping(country_code, date) = 1 THEN 'country' ELSE 'all' END AS level,
  country_code, date, count(*) AS observations, count(DISTINCT city_id) AS cities,
  avg(temperature_celsius) AS avg_temperature
FROM obs GROUP BY GROUPING SETS ((country_code, date), (country_code), ())
"""

_SUMMARY = ", summary AS (" + daily_summary_select("obs") + ")\n"

HOTTEST_CITIES_PER_DAY_SQL = OBSERVATIONS_CTE + _SUMMARY + """
SELECT aggregate_date, CAST(rank AS INTEGER) AS rank, city_id, max_temperature FROM (
  SELECT aggregate_date, city_id, max_temperature,
    row_number() OVER (PARTITION BY aggregate_date ORDER BY max_temperature DESC, city_id) AS rank
  FROM summary WHERE max_temperature IS NOT NULL) WHERE rank <= 10
"""

_PAIRS = """
, pairs AS (
  SELECT city_id, "timestamp", temperature_celsius, weather_condition,
    lag("timestamp") OVER w AS prev_ts, lag(temperature_celsius) OVER w AS prev_temp,
    lag(weather_condition) OVER w AS prev_cond
  FROM obs WINDOW w AS (PARTITION BY city_id ORDER BY "timestamp"))
"""

OBSERVATION_GAPS_SQL = OBSERVATIONS_CTE + _PAIRS + """
SELECT city_id, prev_ts AS gap_start, "timestamp" AS gap_end,
  CAST(epoch("timestamp") - epoch(prev_ts) AS BIGINT) AS gap_seconds
FROM pairs WHERE epoch("timestamp") - epoch(prev_ts) > 10800
"""

STATION_REPORTING_CADENCE_SQL = OBSERVATIONS_CTE + _PAIRS + """
, g AS (SELECT city_id, CAST(epoch("timestamp") - epoch(prev_ts) AS BIGINT) AS gap FROM pairs)
SELECT city_id, count(*) AS observations, count(gap) AS intervals, avg(gap) AS mean_interval_seconds,
  max(gap) AS max_interval_seconds, count(*) FILTER (WHERE gap > 10800) AS long_gaps,
  CASE WHEN count(gap) > 0 THEN (count(*) FILTER (WHERE gap > 10800)) / count(gap)::DOUBLE END AS long_gap_share
FROM g GROUP BY city_id
"""

TEMPERATURE_SWINGS_SQL = OBSERVATIONS_CTE + _PAIRS + """
SELECT city_id, prev_ts AS previous_time, "timestamp", prev_temp AS previous_temperature, temperature_celsius,
  temperature_celsius - prev_temp AS delta
FROM pairs WHERE epoch("timestamp") - epoch(prev_ts) <= 3600 AND abs(temperature_celsius - prev_temp) >= 5
"""

ROLLING_24H_RAINFALL_SQL = OBSERVATIONS_CTE + """
SELECT city_id, "timestamp",
  sum(rain_1h_mm) OVER w AS rain_24h,
  count(*) OVER w AS rows_24h
FROM obs WINDOW w AS (PARTITION BY city_id ORDER BY epoch("timestamp")::BIGINT RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""

PRESSURE_DROP_ALERTS_SQL = OBSERVATIONS_CTE + """
SELECT city_id, "timestamp", pressure_hpa, prior_max, prior_max - pressure_hpa AS drop FROM (
  SELECT city_id, "timestamp", pressure_hpa,
    max(pressure_hpa) OVER (PARTITION BY city_id ORDER BY epoch("timestamp")::BIGINT
                            RANGE BETWEEN 10800 PRECEDING AND 1 PRECEDING) AS prior_max
  FROM obs) WHERE pressure_hpa IS NOT NULL AND prior_max IS NOT NULL AND prior_max - pressure_hpa >= 5
"""

DAILY_TEMPERATURE_ANOMALY_SQL = OBSERVATIONS_CTE + _SUMMARY + """
SELECT city_id, aggregate_date, avg_temperature, avg(avg_temperature) OVER (PARTITION BY city_id) AS city_mean,
  avg_temperature - avg(avg_temperature) OVER (PARTITION BY city_id) AS anomaly
FROM summary
"""

CITY_NAME_DRIFT_SQL = OBSERVATIONS_CTE + """
, c AS (SELECT DISTINCT date, city_id, city_name, latitude, longitude FROM obs)
SELECT city_id, date, count(*) AS variants,
  list_sort(list_distinct(list(city_name) FILTER (WHERE city_name IS NOT NULL))) AS names
FROM c GROUP BY city_id, date HAVING count(*) > 1
"""

CITY_IDENTITY_HISTORY_SQL = OBSERVATIONS_CTE + """
, c AS (SELECT DISTINCT CAST(date AS DATE) AS d, city_id, city_name, latitude, longitude FROM obs),
r AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY city_id, city_name, latitude, longitude ORDER BY d) AS INTEGER) AS grp
  FROM c)
SELECT city_id, city_name, latitude, longitude, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS INTEGER) AS days
FROM r GROUP BY city_id, city_name, latitude, longitude, grp
"""

CURRENT_CONDITIONS_SQL = OBSERVATIONS_CTE + """
SELECT city_id, city_name, "timestamp", temperature_celsius, feels_like_celsius, humidity_percent,
  wind_speed_mps, weather_condition, weather_description
FROM obs QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY "timestamp" DESC) = 1
"""

SILENT_CITIES_SQL = OBSERVATIONS_CTE + """
SELECT * FROM served_cities WHERE city_id NOT IN (SELECT DISTINCT city_id FROM obs)
"""

CITY_POSITION_DRIFT_SQL = OBSERVATIONS_CTE + """
, latest AS (
  SELECT city_id, latitude, longitude FROM obs WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY "timestamp" DESC) = 1),
j AS (
  SELECT s.city_id, CAST(s.latitude AS DOUBLE) AS stored_latitude, CAST(s.longitude AS DOUBLE) AS stored_longitude,
    l.latitude AS observed_latitude, l.longitude AS observed_longitude
  FROM served_cities s JOIN latest l ON s.city_id = l.city_id),
d AS (
  SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(observed_latitude) - radians(stored_latitude)) / 2), 2)
    + cos(radians(stored_latitude)) * cos(radians(observed_latitude))
      * pow(sin((radians(observed_longitude) - radians(stored_longitude)) / 2), 2)))) AS distance_km
  FROM j)
SELECT * FROM d WHERE distance_km > 1
"""

HOURLY_LAST_KNOWN_SQL = OBSERVATIONS_CTE + """
, o AS (SELECT city_id, "timestamp", temperature_celsius, weather_condition,
               to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS h FROM obs),
span AS (SELECT city_id, min(h) AS a, max(h) AS b FROM o GROUP BY city_id),
grid AS (SELECT city_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT g.city_id, g.hour_start, l."timestamp" AS observed_at, l.temperature_celsius, l.weather_condition,
  CAST(epoch(g.hour_start) + 3600 - epoch(l."timestamp") AS BIGINT) AS age_seconds
FROM grid g ASOF JOIN o l ON g.city_id = l.city_id AND g.hour_start + INTERVAL 1 HOUR > l."timestamp"
"""

COUNTRY_DAILY_EXTREMES_SQL = OBSERVATIONS_CTE + _SUMMARY + """
, country AS (
  SELECT city_id, country_code FROM obs
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY "timestamp" DESC) = 1)
SELECT country_code, aggregate_date, city_id, max_temperature FROM (
  SELECT c.country_code, s.aggregate_date, s.city_id, s.max_temperature,
    row_number() OVER (PARTITION BY c.country_code, s.aggregate_date ORDER BY s.max_temperature DESC, s.city_id) AS r
  FROM summary s JOIN country c ON s.city_id = c.city_id
  WHERE c.country_code IS NOT NULL AND s.max_temperature IS NOT NULL) WHERE r = 1
"""

WET_SPELLS_SQL = OBSERVATIONS_CTE + _SUMMARY + """
, r AS (
  SELECT city_id, aggregate_date, total_rainfall,
    aggregate_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY aggregate_date) AS INTEGER) AS grp
  FROM summary WHERE total_rainfall > 0)
SELECT city_id, min(aggregate_date) AS start_date, max(aggregate_date) AS end_date,
  CAST(count(*) AS INTEGER) AS days, sum(total_rainfall) AS rainfall
FROM r GROUP BY city_id, grp
"""

_LOCAL = "make_timestamp(epoch_us({}) + 25200000000)"

HOUR_BALANCED_DAILY_CLIMATE_SQL = OBSERVATIONS_CTE + """, first AS (
  SELECT *, hour(""" + _LOCAL.format('"timestamp"') + """) AS h FROM usable
  QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY broker_time, "partition", "offset") = 1),
hourly AS (
  SELECT city_id, date, h, avg(temperature_celsius) FILTER (WHERE temperature_celsius BETWEEN -60 AND 60) AS t,
    coalesce(arg_max_null(rain_1h_mm, dt), 0) AS r FROM first GROUP BY ALL)
SELECT city_id, date, count(*) AS hours, count(t) AS temperature_hours, avg(t) AS avg_temperature, sum(r) AS rainfall FROM hourly GROUP BY ALL
"""

DAILY_RUN_LOSSES_SQL = OBSERVATIONS_CTE + """, first AS (
  SELECT *, strftime(""" + _LOCAL.format("broker_time") + """, '%Y-%m-%d %H') >= date || ' 23' AS late FROM filled
  QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY broker_time, "partition", "offset") = 1)
SELECT city_id, date, count(*) AS observations, count(*) FILTER (WHERE late) AS missed,
  avg(temperature_celsius) AS avg_temperature, avg(temperature_celsius) FILTER (WHERE NOT late) AS loaded_avg_temperature,
  sum(rain_1h_mm) AS total_rainfall, sum(rain_1h_mm) FILTER (WHERE NOT late) AS loaded_total_rainfall
FROM first GROUP BY ALL
"""
