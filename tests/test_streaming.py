"""Streaming ingest on hand-built micro-batches: dedup across batches, lateness, restart, commits."""

import datetime as dt
import os
import time

from builders import UTC, record
from stratus.schemas import TOPIC_SCHEMA
from stratus.streaming import views as V

T0 = dt.datetime(2024, 1, 1, 1, 0, 0, tzinfo=UTC)
ONCE = {"availableNow": True}


def _epoch(t):
    return int(t.timestamp())


def _write_batch(spark, folder, recs):
    spark.createDataFrame([record(*r) for r in recs], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _stream(spark, folder):
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _keys(df):
    return sorted((r.city_id, r.timestamp.replace(tzinfo=None)) for r in df.select("city_id", "timestamp").collect())


def test_current_conditions_batch_retry_is_idempotent(spark, scratch):
    from stratus.streaming.views import CURRENT_COLUMNS

    table = V.CurrentConditionsTable(os.path.join(scratch, "table"))
    schema = ("city_id int, city_name string, timestamp timestamp, temperature_celsius double, "
              "feels_like_celsius double, humidity_percent int, wind_speed_mps double, "
              "weather_condition string, weather_description string")
    first = spark.createDataFrame([(1, "a", T0, 1.0, 1.0, 1, 1.0, "Rain", "r")], schema)
    older = spark.createDataFrame([(1, "b", T0 - dt.timedelta(hours=1), 2.0, 2.0, 2, 2.0, "Clear", "c")], schema)
    table.upsert(first, 0)
    table.upsert(older, 1)
    table.upsert(older, 1)
    rows = table.read(spark).select(*CURRENT_COLUMNS).collect()
    assert [(r.city_id, r.city_name) for r in rows] == [(1, "a")]
