"""Jobs without a SQL restatement, checked against plain-Python computations on the sample tables."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.plans import approximate, reports
from stratus.plans.topic import messages, observations


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _series(spark, tables, column):
    rows = observations(spark, tables).select("city_id", "timestamp", "date", column).collect()
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.city_id, r.timestamp)):
        out[r.city_id].append(r)
    return out


def test_stationary_distribution_matches_power_iteration(spark, tables):
    got = {(r.city_id, r.weather_condition): r.probability
           for r in reports.condition_stationary_distribution(spark, tables).collect()}
    for city, rows in _series(spark, tables, "weather_condition").items():
        states = sorted({r.weather_condition for r in rows})
        idx = {s: i for i, s in enumerate(states)}
        counts = np.zeros((len(states), len(states)))
        for a, b in zip(rows, rows[1:]):
            counts[idx[a.weather_condition], idx[b.weather_condition]] += 1
        P = np.eye(len(states))
        for i in range(len(states)):
            if counts[i].sum() > 0:
                P[i] = counts[i] / counts[i].sum()
        p = np.full(len(states), 1 / len(states))
        for _ in range(10000):
            q = p @ P
            done = np.max(np.abs(q - p)) <= 1e-12
            p = q
            if done:
                break
        for s, i in idx.items():
            assert got[(city, s)] == pytest.approx(p[i], abs=1e-9)
        assert sum(got[(city, s)] for s in states) == pytest.approx(1.0)


def test_outlier_trim_matches_plain_loop(spark, tables):
    got = {(r.city_id, r.date): r for r in reports.iterative_outlier_trim(spark, tables).collect()}
    groups = defaultdict(list)
    for r in observations(spark, tables).where(F.col("temperature_celsius").isNotNull()).collect():
        groups[(r.city_id, r.date)].append(r.temperature_celsius)
    assert set(got) == set(groups)
    for key, xs in groups.items():
        kept, rounds = list(xs), 0
        while len(kept) >= 3:
            m = sum(kept) / len(kept)
            sd = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
            nxt = [x for x in kept if abs(x - m) <= 3 * sd]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        r = got[key]
        assert (r.rows_in, r.rows_kept, r.rounds) == (len(xs), len(kept), rounds)
        assert r.trimmed_mean == pytest.approx(sum(kept) / len(kept))


def _rank_ok(values, reported, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and min(abs(rk - target) for rk in ranks) <= slack * n + 1e-9


def test_temperature_quantiles_within_rank_error(spark, tables):
    groups = defaultdict(list)
    for r in observations(spark, tables).where(F.col("temperature_celsius").isNotNull()).collect():
        groups[(r.city_id, r.date[:7])].append(r.temperature_celsius)
    for r in approximate.approx_temperature_quantiles(spark, tables).collect():
        xs = groups[(r.city_id, r.month)]
        assert r.observations == len(xs)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(xs, v, q, 0.01)


def test_arrival_delay_quantiles_within_rank_error(spark, tables):
    rows = approximate.arrival_delay_quantiles(spark, tables).collect()
    from stratus.operators import messages as M

    usable = M.decode(messages(spark, tables), keep=("broker_time",)).where(M.is_usable()).select(
        "id", ((F.unix_micros("broker_time") - F.col("dt") * 1_000_000) / F.lit(1_000_000.0)).alias("delay")).collect()
    delays = defaultdict(list)
    for u in usable:
        delays[u.id].append(u.delay)
    for r in rows:
        assert r.records == len(delays[r.city_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(delays[r.city_id], v, q, 0.01)


def test_daily_active_cities_within_five_percent(spark, tables):
    exact = {r.date: r.n for r in observations(spark, tables).groupBy("date").agg(
        F.count_distinct("city_id").alias("n")).collect()}
    for r in approximate.approx_daily_active_cities(spark, tables).collect():
        assert abs(r.cities - exact[r.date]) <= 0.05 * exact[r.date]
