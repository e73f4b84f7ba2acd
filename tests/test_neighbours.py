"""Neighbour search and exact quantiles against brute force over rows made up here."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.operators import neighbours as N
from stratus.operators.quantiles import exact_quantiles


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("km", [200.0, 1500.0])
def test_neighbours_are_those_of_brute_force(spark, km):
    rng = random.Random(6)
    spots = [(16.0, 107.0), (0.0, 180.0), (60.0, -179.9), (89.5, 20.0), (-90.0, 0.0), (-89.0, 170.0), (0.0, 0.0)]
    cities = [(max(-90.0, min(90.0, a + rng.gauss(0, 2))), (b + rng.gauss(0, 3) + 180) % 360 - 180) for a, b in spots for _ in range(12)]
    cities += [cities[0], (90.0, 5.0), (90.0, -150.0)]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cities)], "city_id int, latitude double, longitude double")
    found = [tuple(r) for r in N.neighbours(rows, km).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(i, j) for i, a in enumerate(cities) for j, b in enumerate(cities) if i != j and distance(a, b) <= km}


def test_only_the_odd_hour_of_a_cool_town_is_suspect(spark):
    towns = [(1, 10.0, 100.0, 30.0), (2, 10.5, 100.0, 30.0), (3, 10.0, 100.5, 12.0), (4, None, 100.0, 99.0)]  # 3 lies in the hills
    rows = [(c, lat, lon, at_hour(h), t + (15.0 if (c, h) == (3, 4) else 0)) for c, lat, lon, t in towns for h in range(9)]
    obs = spark.createDataFrame(rows, "city_id int, latitude double, longitude double, s long, temperature_celsius double")
    obs = obs.withColumn("timestamp", F.timestamp_seconds("s"))
    assert [(r.city_id, r.difference, r.usual_difference) for r in N.temperature_departures(obs).collect()] == [(3, -3.0, -18.0)]


def test_rain_systems_are_those_of_brute_force(spark):
    rng = random.Random(12)
    towns = [(-5 if c == 0 else c, 10 + 1.5 * c, 100.0) for c in range(12)]  # a chain: each town's neighbours are the next ones
    rain = {(c, h): rng.choice([0.0, 0.0, 0.0, 0.5]) for c, *_ in towns for h in range(40)} | {(3, h): 1.0 for h in range(100, 180)}
    spots = {c: (lat, lon) for c, lat, lon in towns}
    rows = [(c, *spots[c], at_hour(h) + m, r if m else 9.0) for (c, h), r in rain.items() for m in (0, 1800)] + [(99, None, 1.0, at_hour(0), 5.0)]
    obs = spark.createDataFrame(rows, "city_id int, latitude double, longitude double, s long, rain_1h_mm double").withColumn("timestamp", F.timestamp_seconds("s"))
    left, expected = {k for k, r in rain.items() if r > 0}, set()
    while left:
        system, edge = set(), [left.pop()]
        while edge:
            c, h = edge.pop()
            system.add((h, c))
            near = {(d, g) for d, g in left if abs(g - h) <= 1 and distance(spots[c], spots[d]) <= 200}
            left -= near
            edge += near
        start, first = min(system)
        expected.add((first, at_hour(start), at_hour(max(system)[0]), len({c for _, c in system}), len(system), round(sum(rain[c, h] for h, c in system), 6)))
    found = N.rain_systems(obs).select("first_city_id", F.unix_seconds("start_hour"), F.unix_seconds("end_hour"), "cities", "wet_hours", F.round("rainfall", 6)).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def at_hour(hour):
    return 1772330400 + 3600 * hour


def test_quantiles_are_those_of_a_full_sort(spark):
    rng = random.Random(2)
    groups = {"hot": [rng.randrange(3_000_000) for _ in range(5000)] + [7] * 3000, "one": [1 << 40], "ties": [0, 0, 0], None: [5, 1 << 61], "none": []}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("hot", None)]
    percents = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    found = {r.g: [r[p] for p in percents] for r in exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", percents).collect()}
    assert found == {g: [sorted(v)[-(-len(v) * p // 100) - 1] for p in percents.values()] for g, v in groups.items() if v}
