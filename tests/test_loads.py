"""Loads converge on rerun, contracts round and reject as the stored tables would."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import payload, topic
from stratus.operators import contracts as C
from stratus.operators import observations as O
from stratus.plans import loads
from stratus.plans.topic import observations
from stratus.sources.store import AGGREGATES, CITIES, MEASUREMENTS, SCHEMAS, ParquetTables, day_range

T = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _snapshot(store):
    cities = sorted(tuple(r) for r in store.read(CITIES).collect())
    facts = sorted(tuple(r) for r in store.read(MEASUREMENTS).drop("measurement_id", "created_at").collect())
    summ = sorted(tuple(r) for r in store.read(AGGREGATES).drop("id", "updated_at").collect())
    return cities, facts, summ


def _day(obs):
    return obs.agg(F.min("date")).first()[0]


def test_rerun_of_a_day_changes_nothing(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = loads.seed_store(spark, tables, os.path.join(scratch, "served"))
    obs = observations(spark, tables).checkpoint()
    day = _day(obs)
    first = loads.load_day_into(store, obs, day, T)
    after_first = _snapshot(store)
    second = loads.load_day_into(store, obs, day, T)
    assert _snapshot(store) == after_first
    assert second[0].rows_written == 0 and second[1].rows_written == 0
    assert second[2].rows_written == first[2].rows_written
    ids = store.read(AGGREGATES).groupBy("city_id", "aggregate_date").count().where("count > 1").count()
    assert ids == 0


def test_rerun_after_a_failure_between_writes_converges(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    obs = observations(spark, tables).checkpoint()
    day = _day(obs)
    clean = loads.seed_store(spark, tables, os.path.join(scratch, "clean"))
    loads.load_day_into(clean, obs, day, T)
    broken = loads.seed_store(spark, tables, os.path.join(scratch, "broken"))
    day_obs = obs.where(F.col("date") == day)
    loads.load_cities(broken, day_obs)
    loads.load_facts(broken, day_obs, T)
    loads.load_day_into(broken, obs, day, T)
    assert _snapshot(broken) == _snapshot(clean)


def test_backfill_equals_one_load_of_all_days(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    obs = observations(spark, tables).checkpoint()
    days = [r[0] for r in obs.select("date").distinct().orderBy("date").collect()][:3]
    subset = obs.where(F.col("date").isin(days))
    one = loads.seed_store(spark, tables, os.path.join(scratch, "one"))
    loads.load_cities(one, subset)
    loads.load_facts(one, subset, T)
    loads.load_summaries(one, subset, T)
    daily = loads.seed_store(spark, tables, os.path.join(scratch, "daily"))
    for d in days:
        loads.load_day_into(daily, subset, d, T)
    _, f1, s1 = _snapshot(one)
    _, f2, s2 = _snapshot(daily)
    assert f1 == f2 and s1 == s2


def test_decimal_rounding_and_overflow(spark):
    df = spark.createDataFrame([(28.25, 1.005), (999.95, 3.0), (-17.0, 1000.0)], "t double, w double")
    rules = [C.Rule("t", required=True, decimal=(4, 1)), C.Rule("w", decimal=(5, 2))]
    checked = C.check(df, rules).collect()
    assert [r.reasons for r in checked] == [[], ["overflow:t"], ["overflow:w"]]
    conformed = C.conform(df.limit(1), rules).collect()[0]
    assert str(conformed.t) == "28.3" and str(conformed.w) == "1.01"


def test_accepted_and_rejected_add_up(spark, sf001):
    checked = loads.checked_facts(observations(spark, sf001))
    total = checked.count()
    assert checked.where("accepted").count() + checked.where("not accepted").count() == total
    assert checked.where("accepted and size(reasons) > 0").count() == 0


def test_surrogate_keys_are_unique_and_above_the_stored_maximum(spark, sf001):
    keyed = loads.assign_measurement_ids(spark, sf001)
    top = spark.read.parquet(os.path.join(sf001, "served_measurements.parquet")).agg(F.max("measurement_id")).first()[0]
    stats = keyed.agg(F.count("*").alias("n"), F.count_distinct("measurement_id").alias("d"),
                      F.min("measurement_id").alias("lo")).first()
    assert stats.n == stats.d and stats.lo > top


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "city_id int, rain_1h_mm double")
    out = C.apply_defaults(df, "weather_measurements", T).collect()[0]
    assert out.rain_1h_mm is None and out.created_at is not None
    out = C.apply_defaults(df.drop("rain_1h_mm"), "weather_measurements", T).collect()[0]
    assert out.rain_1h_mm == 0


def _empty_store(spark, root):
    store = ParquetTables(spark, root)
    for name in (CITIES, MEASUREMENTS, AGGREGATES):
        store.create(name, spark.createDataFrame([], SCHEMAS[name]))
    return store


def test_a_day_whose_rows_are_all_refused_keeps_no_summaries(spark, scratch):
    store = _empty_store(spark, os.path.join(scratch, "served"))
    good = O.observations(topic(spark, [payload(1), payload(1, dt_s=1704128400 + 86400)]))
    loads.load_cities(store, good)
    assert loads.load_summaries(store, good, T).rows_written == 2
    refused = O.observations(topic(spark, [payload(1, temp=99999.0)]))  # too hot for the table's column
    assert loads.load_summaries(store, refused, T) == (AGGREGATES, 0, 1)
    assert [str(r.aggregate_date) for r in store.read(AGGREGATES).collect()] == ["2024-01-03"]


def test_loaded_values_and_refused_facts_stored_twice(spark, scratch):
    store = _empty_store(spark, os.path.join(scratch, "served"))
    obs = O.observations(topic(spark, [payload(1), payload(1, dt_s=1704128460, rain=1.0, temp=302.65)]))
    loads.load_cities(store, obs)
    assert loads.load_facts(store, obs, T).rows_written == 2
    facts = store.read(MEASUREMENTS).orderBy("timestamp").collect()
    assert [(r.measurement_id > 0, float(r.temperature_celsius), float(r.rain_1h_mm)) for r in facts] == [(True, 28.0, 0.42), (True, 30.0, 1.0)]
    store.append(MEASUREMENTS, store.read(MEASUREMENTS).checkpoint())
    refused = O.observations(topic(spark, [payload(1, temp=99999.0)]))
    assert loads.load_facts(store, refused, T).rows_rejected == 1
    loads.load_summaries(store, obs, T)
    before = store.read(AGGREGATES).collect()
    loads.upsert_summaries(store, obs, T)
    assert store.read(AGGREGATES).collect() == before and len(before) == 1
    assert (float(before[0].max_temperature), float(before[0].total_rainfall), before[0].measurement_count) == (30.0, 1.42, 2)


def test_local_days_as_a_range_of_instants():
    first, end = day_range("2024-01-02", "2024-01-03", "Asia/Ho_Chi_Minh")
    assert (first, end) == (1704128400, 1704128400 + 2 * 86400)


def test_rebuilt_summary_table_holds_this_run_only(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = loads.seed_store(spark, tables, os.path.join(scratch, "served"))
    obs = observations(spark, tables).checkpoint()
    loads.rebuild_summaries(store, obs, T)
    cities = {r.city_id for r in store.read(CITIES).collect()}
    expected = sorted(str(tuple(r)) for r in loads.conformed_summary(obs).collect() if r.city_id in cities)
    found = store.read(AGGREGATES)
    assert found.schema == SCHEMAS[AGGREGATES]
    assert sorted(str(tuple(r)) for r in found.drop("id", "updated_at").collect()) == expected
    assert found.where(F.col("updated_at") == F.lit(T)).select("id").distinct().count() == len(expected) > 0
