"""Grouped summaries of observations: hash aggregations with map-side combine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import DEFAULT_TZ, local_date_of, local_hour_of
from stratus.operators.sums import partial_sum, total_sum, unit_of


def daily_summary(obs: DataFrame) -> DataFrame:
    """One row per city and local day: means, extremes, rainfall and observation count.

    Averages are plain per-sample means (not time-weighted), nulls skipped. Temperatures are
    whole degrees before averaging, and ``total_rainfall`` adds the hourly reading once per
    sample, so several samples an hour count it again; both as the pipeline has always done.

    Wind speed and rain have decimals, so they are summed by magnitude first (see
    :mod:`stratus.operators.sums`): the same rows give the same digits in any order.
    """
    types = dict(obs.dtypes)
    by_unit = [c for c in ("wind_speed_mps", "rain_1h_mm") if types[c] == "double"]
    units = {c: unit_of(F.col(c)) for c in by_unit}
    add = lambda c: partial_sum(F.col(c), F.col(f"_{c}")) if c in units else F.sum(c)
    total = lambda c: total_sum(F.col(f"{c}_sum")) if c in units else F.sum(f"{c}_sum")
    measures = {"temperature": "temperature_celsius", "feels_like": "feels_like_celsius", "pressure": "pressure_hpa",
                "humidity": "humidity_percent", "wind_speed": "wind_speed_mps"}
    partial = [f(c).alias(f"{c}_{n}") for c in measures.values() for n, f in (("sum", add), ("count", F.count), ("max", F.max), ("min", F.min))]
    parts = obs.withColumns({f"_{c}": u for c, u in units.items()}).groupBy(
        "city_id", F.to_date("date").alias("aggregate_date"), *[f"_{c}" for c in units]
    ).agg(*partial, F.max("wind_gust_mps").alias("gust"), add("rain_1h_mm").alias("rain_1h_mm_sum"), F.count(F.lit(1)).alias("rows"))
    columns = []
    for name, c in measures.items():
        mean = F.when(F.sum(f"{c}_count") > 0, total(c) / F.sum(f"{c}_count"))
        columns += [mean.alias(f"avg_{name}"), F.max(f"{c}_max").alias(f"max_{name}"), F.min(f"{c}_min").alias(f"min_{name}")]
    return parts.groupBy("city_id", "aggregate_date").agg(
        *columns, F.max("gust").alias("max_wind_gust"), total("rain_1h_mm").alias("total_rainfall"), F.sum("rows").alias("measurement_count"))


def daily_summary_stamped(obs: DataFrame, computed_at) -> DataFrame:
    """The daily summary plus a ``date`` column holding the run's timestamp (given, not read from a clock)."""
    return daily_summary(obs).withColumn("date", F.lit(computed_at).cast("timestamp"))


def hourly_city_profile(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean, minimum and maximum temperature per city and local hour of day."""
    return obs.groupBy("city_id", local_hour_of("timestamp", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.min("temperature_celsius").alias("min_temperature"),
        F.max("temperature_celsius").alias("max_temperature"),
    )


def monthly_city_climate(obs: DataFrame) -> DataFrame:
    """Monthly temperatures, rainfall, observed days and rainy days per city.

    Daily rain is summed first (one row per city-day), so the monthly step reads a small table.
    """
    daily = obs.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("temperature_celsius").alias("_tsum"),
        F.count("temperature_celsius").alias("_tn"),
        F.min("temperature_celsius").alias("_tmin"),
        F.max("temperature_celsius").alias("_tmax"),
        F.sum("rain_1h_mm").alias("_rain"),
    )
    return daily.groupBy("city_id", F.substring("date", 1, 7).alias("month")).agg(
        F.sum("_n").alias("observations"),
        (F.sum("_tsum") / F.sum("_tn")).alias("avg_temperature"),
        F.min("_tmin").alias("min_temperature"),
        F.max("_tmax").alias("max_temperature"),
        F.sum("_rain").alias("total_rainfall"),
        F.count(F.lit(1)).alias("days_observed"),
        F.count(F.when(F.col("_rain") > 0, 1)).alias("rainy_days"),
    )


def condition_frequencies(obs: DataFrame) -> DataFrame:
    """Observations per city and weather condition, with the condition's share of the city."""
    per = obs.groupBy("city_id", "weather_condition").agg(F.count(F.lit(1)).alias("observations"))
    totals = per.groupBy("city_id").agg(F.sum("observations").alias("_total"))
    return per.join(totals, "city_id").select(
        "city_id", "weather_condition", "observations", (F.col("observations") / F.col("_total")).alias("share")
    )


def observation_coverage(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of the 24 local hours of each day in which a city reported at least once."""
    hours = obs.groupBy("city_id", "date", local_hour_of("timestamp", tz).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return hours.groupBy("city_id", "date").agg(
        F.sum("_n").alias("observations"),
        F.count(F.lit(1)).cast("int").alias("hours_covered"),
    ).withColumn("coverage", F.col("hours_covered") / F.lit(24.0))


def wind_rose(obs: DataFrame) -> DataFrame:
    """Distribution of wind over 16 compass sectors (0 = north) and four speed bands per city."""
    deg = F.pmod(F.col("wind_direction_deg"), F.lit(360))
    sector = F.pmod(F.floor((deg + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    speed = F.col("wind_speed_mps")
    band = (
        F.when(speed < 0.5, "calm").when(speed < 5, "light").when(speed < 10, "moderate").otherwise("strong")
    )
    rows = obs.where(F.col("wind_direction_deg").isNotNull())
    per = rows.groupBy("city_id", sector.alias("sector"), band.alias("band")).agg(F.count(F.lit(1)).alias("observations"))
    totals = per.groupBy("city_id").agg(F.sum("observations").alias("_total"))
    return per.join(totals, "city_id").select(
        "city_id", "sector", "band", "observations", (F.col("observations") / F.col("_total")).alias("share")
    )


def country_daily_rollup(obs: DataFrame) -> DataFrame:
    """Counts, distinct cities and mean temperature by (country, day), by country, and overall."""
    g = obs.select("country_code", "date", "city_id", "temperature_celsius")
    out = g.groupingSets(
        [["country_code", "date"], ["country_code"], []], "country_code", "date"
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("city_id").alias("cities"),
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country_day").when(F.col("_gid") == 1, "country").otherwise("all")
    return out.select(level.alias("level"), "country_code", "date", "observations", "cities", "avg_temperature")


def hour_balanced_climate(flat: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily mean temperature and rainfall per city in which every hour weighs the same.

    ``flat`` holds deduplicated observations without filled defaults. A day's temperature is the mean of
    its hourly means, and an hour's rain is that of its latest reading, so frequent polling changes
    neither. Temperatures beyond 60 degrees count as missing, missing rain as none.
    """
    plausible = F.when(F.col("temperature_celsius").between(-60, 60), F.col("temperature_celsius"))
    hourly = flat.groupBy("city_id", "date", local_hour_of("timestamp", tz).alias("hour")).agg(
        F.avg(plausible).alias("temperature"), F.max_by("rain_1h_mm", "timestamp").alias("rain"))
    return hourly.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("hours"), F.count("temperature").alias("temperature_hours"),
        F.avg("temperature").alias("avg_temperature"), F.sum(F.coalesce("rain", F.lit(0.0))).alias("rainfall"))


def run_losses(arrived: DataFrame, run_hour: int = 23, tz: str = DEFAULT_TZ) -> DataFrame:
    """What a nightly load at ``run_hour`` misses of each city's day, and how that shifts the day's figures.

    ``arrived`` holds observations with ``arrival``, when their first copy reached the topic.
    """
    day, hour = local_date_of("arrival", tz), local_hour_of("arrival", tz)
    missed = (day > F.col("date")) | (day == F.col("date")) & (hour >= run_hour)
    rows = arrived.withColumn("missed", missed)
    loaded = lambda c: F.when(~F.col("missed"), F.col(c))
    return rows.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if("missed").alias("missed"),
        F.avg("temperature_celsius").alias("avg_temperature"), F.avg(loaded("temperature_celsius")).alias("loaded_avg_temperature"),
        F.sum("rain_1h_mm").alias("total_rainfall"), F.sum(loaded("rain_1h_mm")).alias("loaded_total_rainfall"))
