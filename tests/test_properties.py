"""Laws that hold for any input: generated observations (made up for the test) of a few cities."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import contracts as C
from stratus.operators import observations as O
from stratus.operators import sequences as Q
from stratus.operators import summaries as S
from stratus.schemas import OBSERVATION_SCHEMA

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

rows = st.lists(
    st.tuples(
        st.integers(1, 3),                                   # city
        st.integers(0, 3 * 86400 // 300),                    # five-minute slot
        st.one_of(st.none(), st.integers(-30, 45).map(float)),  # temperature
        st.one_of(st.none(), st.integers(0, 2000).map(lambda x: x / 100)),  # wind
        st.integers(0, 5),                                   # arrival order
    ),
    min_size=1, max_size=40,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, data):
    out = []
    for city, slot, temp, wind, order in data:
        ts = BASE + dt.timedelta(seconds=slot * 300)
        local = (ts + dt.timedelta(hours=7)).strftime("%Y-%m-%d")
        out.append((city, f"C{city}", 1.0, 2.0, ts, "Rain", "rain", temp, temp, temp, temp, 1000, 50, wind, 90,
                    None, None, 50, "VN", None, None, 7.0, local, ts + dt.timedelta(seconds=order), order, 0))
    schema = T.StructType(OBSERVATION_SCHEMA.fields + [T.StructField("broker_time", T.TimestampType()),
                                                       T.StructField("offset", T.LongType()),
                                                       T.StructField("partition", T.IntegerType())])
    return spark.createDataFrame(out, schema)


@SETTINGS
@given(data=rows)
def test_dedup_is_idempotent_and_counts_keys(spark, data):
    df = _frame(spark, data)
    once = O.deduplicate(df)
    keys = df.select("city_id", "timestamp").distinct().count()
    assert once.count() == keys
    twice = O.deduplicate(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(data=rows)
def test_summary_laws(spark, data):
    obs = O.fill_defaults(O.deduplicate(_frame(spark, data)))
    s = S.daily_summary(obs).collect()
    for r in s:
        assert r.min_temperature <= r.avg_temperature <= r.max_temperature
        assert r.min_wind_speed <= r.avg_wind_speed + 1e-9 and r.avg_wind_speed <= r.max_wind_speed + 1e-9
    assert sum(r.measurement_count for r in s) == obs.count()


@SETTINGS
@given(data=rows)
def test_previous_row_matches_a_plain_lag(spark, data):
    obs = O.deduplicate(_frame(spark, data)).select("city_id", "timestamp", "date", "temperature_celsius")
    got = {(r.city_id, r.timestamp): r.prev_timestamp for r in Q.with_previous(obs, ["temperature_celsius"]).collect()}
    rows_sorted = sorted((r.city_id, r.timestamp) for r in obs.collect())
    expected, last = {}, {}
    for city, ts in rows_sorted:
        expected[(city, ts)] = last.get(city)
        last[city] = ts
    assert got == expected


@SETTINGS
@given(data=rows)
def test_trailing_sum_matches_brute_force(spark, data):
    obs = O.fill_defaults(O.deduplicate(_frame(spark, data))).select("city_id", "timestamp", "wind_speed_mps")
    got = {(r.city_id, r.timestamp): r.n for r in Q.trailing(obs, {"n": F.count(F.lit(1))}, 3 * 3600, -1).collect()}
    pts = [(r.city_id, r.timestamp) for r in obs.collect()]
    for city, ts in pts:
        brute = sum(1 for c, t in pts if c == city and ts - dt.timedelta(hours=3) <= t < ts)
        assert got[(city, ts)] == brute


@SETTINGS
@given(data=rows)
def test_accepted_plus_rejected_is_everything(spark, data):
    facts = O.measurements(O.deduplicate(_frame(spark, data)))
    checked = C.check(facts, C.MEASUREMENT_RULES)
    n = checked.count()
    assert checked.where("accepted").count() + checked.where("not accepted").count() == n
    assert checked.where("not accepted and size(reasons) = 0").count() == 0


arrivals = st.lists(
    st.tuples(st.integers(0, 3 * 86400), st.integers(0, 2), st.integers(-7200, 7200)),  # arrival s, partition, dt offset
    min_size=1, max_size=40,
)


@SETTINGS
@given(data=arrivals)
def test_lateness_matches_a_running_maximum(spark, data):
    from stratus.operators import messages as M

    rows = [(BASE + dt.timedelta(seconds=a), p, i, 1_772_300_000 + a + off) for i, (a, p, off) in enumerate(data)]
    df = spark.createDataFrame(rows, "broker_time timestamp, partition int, offset long, dt long")
    got = {r.offset: (r.is_late, r.lag_seconds if r.is_late else None)
           for r in M.mark_late(df.repartition(3), 600).collect()}
    expected, best = {}, None
    for b, p, o, d in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        late = best is not None and d <= best - 600
        expected[o] = (late, best - d if late else None)
        best = d if best is None else max(best, d)
    assert got == expected


def test_a_crowded_minute_is_spread_over_many_ranges(spark):
    from stratus.operators import messages as M

    df = spark.range(20_000).select(F.lit(BASE).alias("broker_time"), F.lit(0).alias("partition"), F.col("id").alias("offset"), (F.col("id") % 5000).alias("dt"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in M.arrival_ranges(df).groupBy("_range").count().collect()]
        late = M.mark_late(df, 600).where("is_late").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 5000
    assert late == 3 * 4400  # from the second round on, dt up to 4399 lies 600 behind the largest


@SETTINGS
@given(data=rows)
def test_trailing_day_sum_matches_brute_force(spark, data):
    obs = O.fill_defaults(O.deduplicate(_frame(spark, data))).select("city_id", "timestamp", "wind_speed_mps")
    got = {(r.city_id, r.timestamp): r.n for r in Q.trailing(obs, {"n": F.count(F.lit(1))}, 86399, 0).collect()}
    pts = [(r.city_id, r.timestamp) for r in obs.collect()]
    for city, ts in pts:
        brute = sum(1 for c, t in pts if c == city and ts - dt.timedelta(seconds=86399) <= t <= ts)
        assert got[(city, ts)] == brute
