"""Sums and means take readings as they are, however small or large."""

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators import summaries

SUMMED = ["temperature_celsius", "feels_like_celsius", "pressure_hpa", "humidity_percent", "wind_gust_mps"]


def test_small_and_huge_readings_survive(spark):
    rows = [(1, dt.date(2026, 3, 1), 0.00004, 1e16), (1, dt.date(2026, 3, 1), 0.00002, 2e16)]
    obs = spark.createDataFrame(rows, "city_id long, date date, rain_1h_mm double, wind_speed_mps double")
    summary = summaries.daily_summary(obs.withColumns({c: F.lit(1) for c in SUMMED})).first()
    assert abs(summary["total_rainfall"] - 0.00006) < 1e-15
    assert summary["avg_wind_speed"] == 1.5e16
