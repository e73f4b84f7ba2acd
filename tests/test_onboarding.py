"""Place searches that become polled locations, against taking them one by one."""

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F
from stratus.operators.onboarding import extended_locations, onboard, plain_decimal

LOOKUPS = "lookup_id long, query_name string, requested_limit int, requested_at timestamp, http_status int, body string"
LOCATIONS = "location_id long, name string, lat string, lon string"


def km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def one_by_one(searches, polled):
    polled, outcomes = list(polled), {}
    for at, lookup_id, place in sorted(searches, key=lambda s: s[:2]):
        name, *position = place or (None, None, None)
        if name is None or None in position or abs(position[0]) > 90 or abs(position[1]) > 180:
            outcomes[lookup_id] = "no_place"
        elif any(km(position, p) <= 10 for p in polled):
            outcomes[lookup_id] = "covered"
        else:
            outcomes[lookup_id] = "added"
            polled.append(position)
    return outcomes


def test_no_searches_and_no_locations(spark):
    lookups, locations = spark.createDataFrame([], LOOKUPS), spark.createDataFrame([], LOCATIONS)
    assert extended_locations(locations, onboard(lookups, locations)).count() == 0


def test_plain_decimals_read_back(spark):
    values = [0.0, -1.5, 179.99999999999997, 1.5e-5, -1.2345678901234567e-9, 1e-300]
    text = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal(F.col("v")).alias("t")).collect()
    assert all("E" not in r["t"] and float(r["t"]) == r["v"] for r in text)
