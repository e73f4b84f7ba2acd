"""Jobs over the observation topic: decoding, flattening, dedup, quarantine, lateness, topic health.

Each job takes a session and the folder holding the stored tables, reads ``weather_messages`` and
returns a DataFrame. ``*_SQL`` constants restate a job's result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import messages as M
from stratus.operators import observations as O
from stratus.plans.sql_common import (
    FLAT_COLUMN_NAMES,
    OBSERVATIONS_CTE,
    RECORDS_CTE,
    j_double,
    j_int,
    j_long,
    j_string,
)
from stratus.sources.tables import read_snapshot


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshot(spark, tables_dir, "weather_messages")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated observations with defaults filled, the input of every downstream report."""
    return O.observations(messages(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its 14 payload fields as columns; bad JSON gives nulls."""
    return M.decode(messages(spark, tables_dir))


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat, converted row per usable record, repeats kept, nulls kept."""
    return O.usable_observations(messages(spark, tables_dir))


def fill_observation_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows with the seven defaults filled."""
    return O.fill_defaults(O.usable_observations(messages(spark, tables_dir)))


def deduplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (city_id, timestamp); the earliest-arrived copy wins."""
    return observations(spark, tables_dir)


def quarantine_unusable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become observations, each with its reason."""
    return M.quarantine(messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable records a stream with 10 minutes of allowed lateness may drop."""
    return M.late_messages(messages(spark, tables_dir), 600)


def data_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily topic health by broker day."""
    return M.data_quality_daily(messages(spark, tables_dir), 600)


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields outside the fixed schema."""
    return M.unknown_payload_fields(messages(spark, tables_dir))


def poll_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each city's unchanged observation is polled again."""
    usable = M.decode(messages(spark, tables_dir), keep=()).where(M.is_usable()).select("id", "dt")
    per_dt = usable.groupBy("id", "dt").agg(F.count(F.lit(1)).alias("_c"))
    return per_dt.groupBy(F.col("id").alias("city_id")).agg(
        F.sum("_c").alias("messages"),
        F.count(F.lit(1)).alias("observations"),
        F.max("_c").alias("max_copies"),
    ).select(
        "city_id", "messages", "observations",
        (F.lit(1.0) - F.col("observations") / F.col("messages")).alias("repeat_share"), "max_copies",
    )


def _struct(fields: list[tuple[str, str]], parent: str) -> str:
    inner = ", ".join(f'"{name}" := {expr}' for name, expr in fields)
    return f"(CASE WHEN json_type(j, '$.{parent}') = 'OBJECT' THEN struct_pack({inner}) END)"


_WEATHER_ELEMENT = (
    "CASE WHEN json_type(e) = 'OBJECT' THEN struct_pack("
    "id := (CASE WHEN json_type(e, '$.id') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(e, '$.id') AS HUGEINT) "
    "BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(e, '$.id') AS INTEGER) END), "
    "main := (CASE WHEN json_type(e, '$.main') <> 'NULL' THEN json_extract_string(e, '$.main') END), "
    "description := (CASE WHEN json_type(e, '$.description') <> 'NULL' THEN json_extract_string(e, '$.description') END), "
    "icon := (CASE WHEN json_type(e, '$.icon') <> 'NULL' THEN json_extract_string(e, '$.icon') END)) END"
)

DECODE_MESSAGES_SQL = (
    "WITH "
    + RECORDS_CTE
    + """
SELECT "partition", "offset",
  """
    + _struct([("lon", j_double("coord.lon")), ("lat", j_double("coord.lat"))], "coord")
    + """ AS coord,
  (CASE WHEN json_type(j, '$.weather') = 'ARRAY'
        THEN list_transform(CAST(json_extract(j, '$.weather[*]') AS JSON[]), lambda e: """
    + _WEATHER_ELEMENT
    + """) END) AS weather,
  """
    + j_string("base")
    + """ AS base,
  """
    + _struct(
        [(f, j_double(f"main.{f}")) for f in ("temp", "feels_like", "temp_min", "temp_max")]
        + [(f, j_int(f"main.{f}")) for f in ("pressure", "humidity", "sea_level", "grnd_level")],
        "main",
    )
    + """ AS main,
  """
    + j_int("visibility")
    + """ AS visibility,
  """
    + _struct([("speed", j_double("wind.speed")), ("deg", j_int("wind.deg")), ("gust", j_double("wind.gust"))], "wind")
    + """ AS wind,
  """
    + _struct([("1h", j_double("rain.1h"))], "rain")
    + """ AS rain,
  """
    + _struct([("all", j_int("clouds.all"))], "clouds")
    + """ AS clouds,
  dt,
  """
    + _struct(
        [("type", j_int("sys.type")), ("id", j_int("sys.id")), ("country", j_string("sys.country")),
         ("sunrise", j_long("sys.sunrise")), ("sunset", j_long("sys.sunset"))],
        "sys",
    )
    + """ AS sys,
  """
    + j_int("timezone")
    + """ AS timezone, id, """
    + j_string("name")
    + """ AS name, """
    + j_int("cod")
    + """ AS cod
FROM dec
"""
)

FLATTEN_OBSERVATIONS_SQL = OBSERVATIONS_CTE + f"SELECT {FLAT_COLUMN_NAMES} FROM usable"

FILL_OBSERVATION_DEFAULTS_SQL = OBSERVATIONS_CTE + f"SELECT {FLAT_COLUMN_NAMES} FROM filled"

DEDUPLICATE_OBSERVATIONS_SQL = OBSERVATIONS_CTE + "SELECT * FROM obs"

QUARANTINE_UNUSABLE_MESSAGES_SQL = (
    "WITH "
    + RECORDS_CTE
    + """
SELECT "partition", "offset", broker_time,
  CASE WHEN value IS NULL THEN 'no_value' WHEN j IS NULL THEN 'not_json_object' ELSE 'no_id_or_time' END AS reason,
  CASE WHEN value IS NULL THEN NULL ELSE coalesce(txt, decode(value, 'replace')) END AS raw_text
FROM dec WHERE NOT (j IS NOT NULL AND id IS NOT NULL AND dt IS NOT NULL)
"""
)

_LATE_CTE = (
    OBSERVATIONS_CTE
    + """, ordered AS (
  SELECT "partition", "offset", broker_time, city_id, "timestamp", dt,
    max(dt) OVER (ORDER BY broker_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM usable
), late AS (
  SELECT "partition", "offset", city_id, "timestamp", broker_time, CAST(m - dt AS BIGINT) AS lag_seconds
  FROM ordered WHERE dt <= m - 600
)
"""
)

LATE_MESSAGES_SQL = _LATE_CTE + "SELECT * FROM late"

DATA_QUALITY_DAILY_SQL = (
    _LATE_CTE
    + """, days AS (
  SELECT strftime(make_timestamp(epoch_us(broker_time) + 25200000000), '%Y-%m-%d') AS date, *,
    (j IS NOT NULL AND id IS NOT NULL AND dt IS NOT NULL) AS is_usable
  FROM dec
), late_days AS (
  SELECT strftime(make_timestamp(epoch_us(broker_time) + 25200000000), '%Y-%m-%d') AS date, count(*) AS late
  FROM late GROUP BY 1
)
SELECT d.date, count(*) AS records,
  count(*) - count(DISTINCT (topic, "partition", "offset")) AS repeated_records,
  count(*) FILTER (WHERE NOT is_usable) AS unusable,
  count(*) FILTER (WHERE is_usable) AS usable,
  count(DISTINCT (id, dt)) FILTER (WHERE is_usable) AS observations,
  coalesce(any_value(l.late), 0) AS late
FROM days d LEFT JOIN late_days l ON d.date = l.date
GROUP BY d.date
"""
)

POLL_REDUNDANCY_SQL = (
    OBSERVATIONS_CTE
    + """, per_dt AS (SELECT city_id, dt, count(*) AS c FROM usable GROUP BY city_id, dt)
SELECT city_id, sum(c) AS messages, count(*) AS observations,
  1.0::DOUBLE - count(*) / sum(c)::DOUBLE AS repeat_share, max(c) AS max_copies
FROM per_dt GROUP BY city_id
"""
)

UNKNOWN_PAYLOAD_FIELDS_SQL = (
    "WITH "
    + RECORDS_CTE
    + """, keys AS (
  SELECT broker_time, unnest(json_keys(j)) AS field FROM dec WHERE j IS NOT NULL
  UNION ALL
  SELECT broker_time, 'rain.' || unnest(json_keys(j, '$.rain')) AS field
  FROM dec WHERE j IS NOT NULL AND json_type(j, '$.rain') = 'OBJECT'
)
SELECT field, count(*) AS records, min(broker_time) AS first_seen FROM keys
WHERE field NOT IN ('coord','weather','base','main','visibility','wind','rain','clouds','dt','sys',
                    'timezone','id','name','cod','timestamp','rain.1h')
GROUP BY field
"""
)
