"""Flat observations: flatten, fill defaults, deduplicate, and the daily table projections."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import (
    DEFAULT_TZ,
    from_epoch,
    kelvin_to_celsius,
    local_date,
    local_hour,
    offset_hours,
    primary_condition,
    round_coordinate,
)
from stratus.operators.messages import ORDER_COLUMNS, decode, is_usable
from stratus.schemas import CITY_COLUMNS, FACT_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_DEFAULTS, OBSERVED_FIELDS


def observed_fields(columns: Collection[str]) -> set[str]:
    """The payload fields that these observation columns need, and those that make a record usable."""
    return {"id", "dt"} | {OBSERVED_FIELDS[c] for c in columns}


def flatten(payloads: DataFrame, tz: str = DEFAULT_TZ, rounded: bool = True, with_hour: bool = False,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and convert the payload leaves into the 23 flat observation columns.

    ``rounded=False`` keeps coordinates and temperatures unrounded; ``with_hour`` adds the local
    two-digit ``hour``. ``keep`` carries extra input columns (e.g. arrival order) through.
    The local ``date`` follows ``tz``, never the row's own UTC offset.
    """
    lat, lon = F.col("coord.lat"), F.col("coord.lon")
    cols = [
        F.col("id").alias("city_id"),
        F.col("name").alias("city_name"),
        (round_coordinate(lat) if rounded else lat).alias("latitude"),
        (round_coordinate(lon) if rounded else lon).alias("longitude"),
        from_epoch("dt").alias("timestamp"),
        primary_condition("weather", "main").alias("weather_condition"),
        primary_condition("weather", "description").alias("weather_description"),
        kelvin_to_celsius("main.temp", rounded).alias("temperature_celsius"),
        kelvin_to_celsius("main.feels_like", rounded).alias("feels_like_celsius"),
        kelvin_to_celsius("main.temp_min", rounded).alias("temp_min_celsius"),
        kelvin_to_celsius("main.temp_max", rounded).alias("temp_max_celsius"),
        F.col("main.pressure").alias("pressure_hpa"),
        F.col("main.humidity").alias("humidity_percent"),
        F.col("wind.speed").alias("wind_speed_mps"),
        F.col("wind.deg").alias("wind_direction_deg"),
        F.col("wind.gust").alias("wind_gust_mps"),
        F.col("rain").getField("1h").alias("rain_1h_mm"),
        F.col("clouds").getField("all").alias("cloud_coverage_percent"),
        F.col("sys.country").alias("country_code"),
        from_epoch("sys.sunrise").alias("sunrise_time"),
        from_epoch("sys.sunset").alias("sunset_time"),
        offset_hours("timezone").alias("timezone_hours"),
        local_date("dt", tz).alias("date"),
    ]
    if with_hour:
        cols.append(local_hour("dt", tz).alias("hour"))
    return payloads.select(*cols, *keep)


def fill_defaults(obs: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace nulls (and NaN) in exactly the default columns; every other column keeps its nulls."""
    return obs.fillna(dict(OBSERVATION_DEFAULTS if defaults is None else defaults))


def usable_observations(messages: DataFrame, tz: str = DEFAULT_TZ, rounded: bool = True,
                        with_hour: bool = False, keep_order: bool = False) -> DataFrame:
    """Flat observations of every usable record, repeats kept (defaults not yet filled)."""
    decoded = decode(messages, keep=tuple(ORDER_COLUMNS), read=observed_fields(OBSERVATION_COLUMNS)).where(is_usable())
    return flatten(decoded, tz, rounded, with_hour, keep=tuple(ORDER_COLUMNS) if keep_order else ())


def deduplicate(obs: DataFrame, keys: tuple[str, ...] = ("city_id", "timestamp"),
                order: tuple[str, ...] = tuple(ORDER_COLUMNS)) -> DataFrame:
    """One row per key; the copy that arrived first (by ``order``) wins whole.

    A grouped ``min_by`` keeps the shuffle to one row per key and map task (partial aggregation),
    so a key repeated many times never lands whole in one task. Without order columns, any copy wins.
    """
    present = [c for c in order if c in obs.columns]
    if not present:
        return obs.dropDuplicates(list(keys))
    values = [c for c in obs.columns if c not in keys and c not in present]
    agg = obs.groupBy(*keys).agg(F.min_by(F.struct(*values), F.struct(*present)).alias("_w"))
    out = agg.select(*keys, *[F.col("_w").getField(c).alias(c) for c in values])
    return out.select(*[c for c in obs.columns if c not in present])


def observations(messages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Deduplicated observations with defaults filled: one row per (city_id, timestamp)."""
    return fill_defaults(deduplicate(usable_observations(messages, tz, keep_order=True))).select(*OBSERVATION_COLUMNS)


def measurements(obs: DataFrame, with_date: bool = True) -> DataFrame:
    """The 17 fact columns, plus the local ``date`` when asked."""
    return obs.select(*FACT_COLUMNS, *(["date"] if with_date else []))


def city_candidates(obs: DataFrame, by_date: bool = True) -> DataFrame:
    """Distinct city identity rows; names compare exactly, so one id can give several rows."""
    return obs.select(*(["date"] if by_date else []), *CITY_COLUMNS).distinct()


def newest_first(facts: DataFrame) -> DataFrame:
    """Facts in descending observation time, nulls last."""
    return facts.orderBy(F.col("timestamp").desc_nulls_last())


def new_cities(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate rows whose city id is not stored yet (left anti join on ``city_id``)."""
    return candidates.join(stored.select("city_id"), "city_id", "left_anti")


def latest_per_city(obs: DataFrame, columns: list[str], where=None) -> DataFrame:
    """Each city's row with the largest timestamp (optionally among rows passing ``where``).

    A grouped ``max_by`` combines map-side, so a city holding a large share of rows stays cheap.
    """
    src = obs if where is None else obs.where(where)
    values = [c for c in columns if c != "city_id"]
    agg = src.groupBy("city_id").agg(F.max_by(F.struct(*values), F.col("timestamp")).alias("_l"))
    return agg.select("city_id", *[F.col("_l").getField(c).alias(c) for c in values])
