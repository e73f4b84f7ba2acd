"""Small hand-built topic records for tests. All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from stratus.schemas import TOPIC_SCHEMA

UTC = dt.timezone.utc


def payload(city_id=7, dt_s=1704128400, name="Hue", temp=300.65, humidity=84, weather=None, coord=True,
            main=True, rain=0.42, **extra) -> dict:
    p = {
        "weather": [{"id": 500, "main": "Rain", "description": "light rain", "icon": "10n"}] if weather is None else weather,
        "base": "stations",
        "visibility": 10000,
        "wind": {"speed": 3.6, "deg": 140},
        "clouds": {"all": 75},
        "dt": dt_s,
        "sys": {"type": 1, "id": 1, "country": "VN", "sunrise": 1704150000, "sunset": 1704193200},
        "timezone": 25200,
        "id": city_id,
        "name": name,
        "cod": 200,
        "timestamp": "2024-01-01T17:00:41.000123",
    }
    if coord:
        p["coord"] = {"lon": 107.5909, "lat": 16.4637}
    if main:
        p["main"] = {"temp": temp, "feels_like": 303.2, "temp_min": 299.9, "temp_max": 301.2,
                     "pressure": 1009, "humidity": humidity, "sea_level": 1009, "grnd_level": 1007}
    if rain is not None:
        p["rain"] = {"1h": rain}
    p.update(extra)
    return p


def record(value, offset=0, partition=0, broker=None):
    if isinstance(value, dict):
        value = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        value = value.encode("utf-8")
    broker = broker or dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=offset)
    return ("weather_obs", partition, offset, broker, 0, None, bytearray(value) if value is not None else None)


def topic(spark, records):
    return spark.createDataFrame([record(*r) if isinstance(r, tuple) else record(r, i) for i, r in enumerate(records)],
                                 TOPIC_SCHEMA)
