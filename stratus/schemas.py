"""Schemas of the topic, the observation payload, the flat observation and the served tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka record layout of the observation topic, as Spark's Kafka source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The provider payload, applied on read. Every field is nullable; unknown fields are ignored.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.IntegerType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("icon", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("sea_level", T.IntegerType()),
                    T.StructField("grnd_level", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("visibility", T.IntegerType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.DoubleType()),
                    T.StructField("deg", T.IntegerType()),
                    T.StructField("gust", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.IntegerType()),
                    T.StructField("id", T.IntegerType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.IntegerType()),
    ]
)

PAYLOAD_FIELDS = [f.name for f in PAYLOAD_SCHEMA.fields]

# The payload field that each observation column is read from.
OBSERVED_FIELDS = {
    "city_id": "id", "city_name": "name", "latitude": "coord", "longitude": "coord", "timestamp": "dt",
    "weather_condition": "weather", "weather_description": "weather", "temperature_celsius": "main",
    "feels_like_celsius": "main", "temp_min_celsius": "main", "temp_max_celsius": "main", "pressure_hpa": "main",
    "humidity_percent": "main", "wind_speed_mps": "wind", "wind_direction_deg": "wind", "wind_gust_mps": "wind",
    "rain_1h_mm": "rain", "cloud_coverage_percent": "clouds", "country_code": "sys", "sunrise_time": "sys",
    "sunset_time": "sys", "timezone_hours": "timezone", "date": "dt",
}

# Top-level keys a payload may carry, the fetch stamp included; anything else is a provider change.
KNOWN_PAYLOAD_KEYS = [
    "coord", "weather", "base", "main", "visibility", "wind", "rain", "clouds",
    "dt", "sys", "timezone", "id", "name", "cod", "timestamp",
]

# The flat observation, in column order.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("feels_like_celsius", T.DoubleType()),
        T.StructField("temp_min_celsius", T.DoubleType()),
        T.StructField("temp_max_celsius", T.DoubleType()),
        T.StructField("pressure_hpa", T.IntegerType()),
        T.StructField("humidity_percent", T.IntegerType()),
        T.StructField("wind_speed_mps", T.DoubleType()),
        T.StructField("wind_direction_deg", T.IntegerType()),
        T.StructField("wind_gust_mps", T.DoubleType()),
        T.StructField("rain_1h_mm", T.DoubleType()),
        T.StructField("cloud_coverage_percent", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("sunrise_time", T.TimestampType()),
        T.StructField("sunset_time", T.TimestampType()),
        T.StructField("timezone_hours", T.DoubleType()),
        T.StructField("date", T.StringType()),
    ]
)

OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# The seventeen fact columns a stored measurement keeps, in stored order.
FACT_COLUMNS = [
    "city_id", "timestamp", "temperature_celsius", "feels_like_celsius", "temp_min_celsius",
    "temp_max_celsius", "pressure_hpa", "humidity_percent", "wind_speed_mps", "wind_direction_deg",
    "wind_gust_mps", "rain_1h_mm", "cloud_coverage_percent", "weather_condition",
    "weather_description", "sunrise_time", "sunset_time",
]

CITY_COLUMNS = ["city_id", "city_name", "latitude", "longitude"]

# The project's defaults for missing observation values.
OBSERVATION_DEFAULTS = {
    "weather_condition": "Unknown",
    "temperature_celsius": 0.0,
    "humidity_percent": 0,
    "wind_speed_mps": 0.0,
    "wind_gust_mps": 0.0,
    "rain_1h_mm": 0.0,
    "cloud_coverage_percent": 0,
}

SUMMARY_MEASURES = [
    "avg_temperature", "max_temperature", "min_temperature",
    "avg_feels_like", "max_feels_like", "min_feels_like",
    "avg_pressure", "max_pressure", "min_pressure",
    "avg_humidity", "max_humidity", "min_humidity",
    "avg_wind_speed", "max_wind_speed", "min_wind_speed",
    "max_wind_gust", "total_rainfall", "measurement_count",
]

# Stored table layouts.
CITIES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
    ]
)

MEASUREMENTS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("measurement_id", T.LongType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature_celsius", T.DecimalType(4, 1)),
        T.StructField("feels_like_celsius", T.DecimalType(4, 1)),
        T.StructField("temp_min_celsius", T.DecimalType(4, 1)),
        T.StructField("temp_max_celsius", T.DecimalType(4, 1)),
        T.StructField("pressure_hpa", T.IntegerType()),
        T.StructField("humidity_percent", T.IntegerType()),
        T.StructField("wind_speed_mps", T.DecimalType(5, 2)),
        T.StructField("wind_direction_deg", T.IntegerType()),
        T.StructField("wind_gust_mps", T.DecimalType(5, 2)),
        T.StructField("rain_1h_mm", T.DecimalType(5, 2)),
        T.StructField("cloud_coverage_percent", T.IntegerType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("sunrise_time", T.TimestampType()),
        T.StructField("sunset_time", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

AGGREGATES_TABLE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("city_id", T.IntegerType()), T.StructField("aggregate_date", T.DateType())]
    + [T.StructField(n, T.DecimalType(4, 1)) for n in SUMMARY_MEASURES[0:6]]
    + [T.StructField(n, T.DecimalType(8, 2)) for n in SUMMARY_MEASURES[6:9]]
    + [T.StructField(n, T.DecimalType(5, 2)) for n in SUMMARY_MEASURES[9:16]]
    + [
        T.StructField("total_rainfall", T.DecimalType(8, 2)),
        T.StructField("measurement_count", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
