"""Sums of doubles: the same bits in any order, from the smallest values to the largest."""

import math
import random

from pyspark.sql import functions as F

from stratus.operators import summaries as S
from stratus.operators.sums import partial_sum, total_sum, unit_of


def sums(spark, groups, seed, partitions):
    rows = [(g, x) for g, values in groups.items() for x in values]
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, x double").repartition(partitions).withColumn("u", unit_of(F.col("x")))
    parts = df.groupBy("g", "u").agg(partial_sum(F.col("x"), F.col("u")).alias("p"))
    return {r.g: r.s for r in parts.groupBy("g").agg(total_sum(F.col("p")).alias("s")).collect()}


def test_sums_are_exact_in_any_order(spark):
    rng = random.Random(9)
    groups = {
        "rain": [rng.randrange(5000) / 100 for _ in range(3000)],
        "signs": [rng.gauss(0, 1) for _ in range(999)],
        "wide": [rng.choice([-1, 1]) * rng.random() * 2.0 ** rng.randrange(-300, 300) for _ in range(500)],
        "tiny": [5e-324] * 7 + [2.5e-310],
        "huge": [1.7e308, -1.6e308, 3.0],
        "units": [2.0**32, 2.0**-32, 1.0, 0.9999999999999999, 4294967295.9999995],
        "zeros": [0.0, -0.0, None],
        "none": [None, None],
        "infinite": [math.inf, 1.0],
        "undefined": [math.inf, -math.inf, 2.0],
    }
    first = sums(spark, groups, 1, 1)
    for seed, partitions in ((2, 3), (3, 7)):
        assert sorted(map(str, sums(spark, groups, seed, partitions).items())) == sorted(map(str, first.items()))
    for name in ("rain", "signs", "wide", "tiny", "huge", "units", "zeros"):
        expected = math.fsum(x or 0 for x in groups[name])
        step = math.ulp(max(abs(x or 0) for x in groups[name]))
        assert abs(first[name] - expected) <= max(2 * math.ulp(expected), 4 * step), name  # rounded once for each unit
    assert first["tiny"] == math.fsum(groups["tiny"]) and first["none"] is None
    assert first["infinite"] == math.inf and math.isnan(first["undefined"])


def test_daily_summary_has_the_same_digits_in_any_order(spark, sf001):
    from stratus.plans.topic import observations

    obs = observations(spark, sf001).checkpoint()
    rows = lambda df: sorted(map(str, S.daily_summary(df).collect()))
    assert rows(obs.repartition(5, "timestamp")) == rows(obs.orderBy(F.rand(1)).coalesce(2))
