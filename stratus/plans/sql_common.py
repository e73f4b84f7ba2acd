"""DuckDB SQL pieces that restate the observation pipeline independently of Spark.

The tests compare each Spark job with a DuckDB query over the same tables, registered as views
under their own names. These helpers write the shared part once: JSON leaves extracted with the
type rules of Spark's permissive parser (a mistyped leaf is null on its own), rounding on the
shortest decimal form, and the usable, flat, deduplicated and filled observation relations.
"""

from __future__ import annotations

INT32 = (-2147483648, 2147483647)
INT64 = (-9223372036854775808, 9223372036854775807)


def _path(path: str) -> str:
    return "$." + ".".join(p if p.isidentifier() else f'"{p}"' for p in path.split("."))


def j_int(path: str, bounds=INT32) -> str:
    """An integer leaf: a JSON integer in range, else null (floats and strings never convert)."""
    p = _path(path)
    lo, hi = bounds
    return (
        f"(CASE WHEN json_type(j, '{p}') IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string(j, '{p}') AS HUGEINT) BETWEEN {lo} AND {hi} "
        f"THEN CAST(json_extract_string(j, '{p}') AS {'INTEGER' if bounds == INT32 else 'BIGINT'}) END)"
    )


def j_long(path: str) -> str:
    return j_int(path, INT64)


def j_double(path: str) -> str:
    """A double leaf: any JSON number."""
    p = _path(path)
    return (
        f"(CASE WHEN json_type(j, '{p}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN CAST(json_extract_string(j, '{p}') AS DOUBLE) END)"
    )


def j_string(path: str) -> str:
    """A string leaf: the text of a JSON string, the raw JSON of any other non-null value."""
    p = _path(path)
    return f"(CASE WHEN json_type(j, '{p}') <> 'NULL' THEN json_extract_string(j, '{p}') END)"


def j_first(array: str, field: str) -> str:
    p = _path(array)
    return (
        f"(CASE WHEN json_type(j, '{p}') = 'ARRAY' AND json_type(j, '{p}[0]') = 'OBJECT' "
        f"AND json_type(j, '{p}[0].{field}') <> 'NULL' THEN json_extract_string(j, '{p}[0].{field}') END)"
    )


def round_half_up(expr: str, digits: int) -> str:
    """Half away from zero on the double's shortest decimal form, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {digits}) AS DOUBLE)"


def local_date_sql(epoch_seconds: str, offset_seconds: int = 25200) -> str:
    return f"strftime(make_timestamp(({epoch_seconds} + {offset_seconds}) * 1000000), '%Y-%m-%d')"


def local_hour_sql(epoch_seconds: str, offset_seconds: int = 25200) -> str:
    return f"CAST(hour(make_timestamp(({epoch_seconds} + {offset_seconds}) * 1000000)) AS INTEGER)"


# Every record, its text and its JSON object (null unless the value is a JSON object).
RECORDS_CTE = """
rec AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, value,
         try(decode(value)) AS txt
  FROM weather_messages
),
js AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM rec
),
dec AS (
  SELECT *, """ + j_int("id") + """ AS id, """ + j_long("dt") + """ AS dt FROM js
)"""


def _flat_columns(rounded: bool = True) -> str:
    def temp(leaf):
        raw = f"({j_double(leaf)} - 273.15)"
        return round_half_up(raw, 0) if rounded else raw

    lat, lon = j_double("coord.lat"), j_double("coord.lon")
    return f"""
    id AS city_id,
    {j_string("name")} AS city_name,
    {round_half_up(lat, 2) if rounded else lat} AS latitude,
    {round_half_up(lon, 2) if rounded else lon} AS longitude,
    to_timestamp(dt) AS "timestamp",
    {j_first("weather", "main")} AS weather_condition,
    {j_first("weather", "description")} AS weather_description,
    {temp("main.temp")} AS temperature_celsius,
    {temp("main.feels_like")} AS feels_like_celsius,
    {temp("main.temp_min")} AS temp_min_celsius,
    {temp("main.temp_max")} AS temp_max_celsius,
    {j_int("main.pressure")} AS pressure_hpa,
    {j_int("main.humidity")} AS humidity_percent,
    {j_double("wind.speed")} AS wind_speed_mps,
    {j_int("wind.deg")} AS wind_direction_deg,
    {j_double("wind.gust")} AS wind_gust_mps,
    {j_double("rain.1h")} AS rain_1h_mm,
    {j_int("clouds.all")} AS cloud_coverage_percent,
    {j_string("sys.country")} AS country_code,
    to_timestamp({j_long("sys.sunrise")}) AS sunrise_time,
    to_timestamp({j_long("sys.sunset")}) AS sunset_time,
    {j_int("timezone")} / 3600.0::DOUBLE AS timezone_hours,
    {local_date_sql("dt")} AS date"""


FLAT_COLUMN_NAMES = (
    "city_id, city_name, latitude, longitude, \"timestamp\", weather_condition, weather_description, "
    "temperature_celsius, feels_like_celsius, temp_min_celsius, temp_max_celsius, pressure_hpa, "
    "humidity_percent, wind_speed_mps, wind_direction_deg, wind_gust_mps, rain_1h_mm, "
    "cloud_coverage_percent, country_code, sunrise_time, sunset_time, timezone_hours, date"
)


def _fill(col: str, default: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN {default} ELSE {col} END AS {col}"
    return f"coalesce({col}, {default}) AS {col}"


FILLED_COLUMNS = (
    "city_id, city_name, latitude, longitude, \"timestamp\", "
    "coalesce(weather_condition, 'Unknown') AS weather_condition, weather_description, "
    + _fill("temperature_celsius", "0.0", True)
    + ", feels_like_celsius, temp_min_celsius, temp_max_celsius, pressure_hpa, "
    + _fill("humidity_percent", "0", False)
    + ", "
    + _fill("wind_speed_mps", "0.0", True)
    + ", wind_direction_deg, "
    + _fill("wind_gust_mps", "0.0", True)
    + ", "
    + _fill("rain_1h_mm", "0.0", True)
    + ", "
    + _fill("cloud_coverage_percent", "0", False)
    + ", country_code, sunrise_time, sunset_time, timezone_hours, date"
)

# usable: flat rows of usable records (repeats kept, arrival order kept);
# filled: the same with defaults; obs: one row per (city_id, timestamp), defaults filled.
OBSERVATIONS_CTE = (
    "WITH "
    + RECORDS_CTE
    + """,
usable AS (
  SELECT broker_time, "partition", "offset", dt, """
    + _flat_columns(True)
    + """
  FROM dec WHERE j IS NOT NULL AND id IS NOT NULL AND dt IS NOT NULL
),
filled AS (
  SELECT broker_time, "partition", "offset", dt, """
    + FILLED_COLUMNS
    + """ FROM usable
),
obs AS (
  SELECT """
    + FLAT_COLUMN_NAMES
    + """ FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id, dt ORDER BY broker_time, "partition", "offset") AS _rn
    FROM filled) WHERE _rn = 1
)
"""
)


def unrounded_usable_cte() -> str:
    """The usable rows with coordinates and temperatures unrounded, plus the local hour."""
    return (
        "WITH "
        + RECORDS_CTE
        + """,
usable AS (
  SELECT """
        + _flat_columns(False)
        + f""", lpad(CAST({local_hour_sql('dt')} AS VARCHAR), 2, '0') AS hour
  FROM dec WHERE j IS NOT NULL AND id IS NOT NULL AND dt IS NOT NULL
)
"""
    )


def daily_summary_select(source: str = "obs") -> str:
    """The daily summary over a relation of filled observations."""
    return f"""
SELECT city_id, CAST(date AS DATE) AS aggregate_date,
  avg(temperature_celsius) AS avg_temperature, max(temperature_celsius) AS max_temperature,
  min(temperature_celsius) AS min_temperature,
  avg(feels_like_celsius) AS avg_feels_like, max(feels_like_celsius) AS max_feels_like,
  min(feels_like_celsius) AS min_feels_like,
  avg(pressure_hpa) AS avg_pressure, max(pressure_hpa) AS max_pressure, min(pressure_hpa) AS min_pressure,
  avg(humidity_percent) AS avg_humidity, max(humidity_percent) AS max_humidity, min(humidity_percent) AS min_humidity,
  avg(wind_speed_mps) AS avg_wind_speed, max(wind_speed_mps) AS max_wind_speed,
  min(wind_speed_mps) AS min_wind_speed,
  max(wind_gust_mps) AS max_wind_gust, sum(rain_1h_mm) AS total_rainfall,
  count(*) AS measurement_count
FROM {source} GROUP BY city_id, date
"""
