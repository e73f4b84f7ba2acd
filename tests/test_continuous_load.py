"""The continuous load and the summary repair: the same tables wherever batches end and whatever fails between."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import payload, topic
from oracle import assert_same
from stratus.operators import contracts as C
from stratus.operators import observations as O
from stratus.plans import loads, repair
from stratus.sources.store import AGGREGATES, CITIES, MEASUREMENTS, SCHEMAS, ParquetTables
from stratus.streaming import continuous

T = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def snapshot(store):
    rows = lambda name, *without: sorted(map(str, store.read(name).drop(*without).collect()))
    return rows(CITIES), rows(MEASUREMENTS, "measurement_id", "created_at"), rows(AGGREGATES, "id", "updated_at")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_repair_gives_the_rows_of_sql_and_then_changes_nothing(spark, scratch, dataset):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    store = loads.seed_store(spark, tables, f"{scratch}/served")
    repair.repair_summaries(store, loads.LOAD_TIME)
    assert_same(store.read(AGGREGATES).drop("id"), repair.REPAIRED_WITHOUT_IDS_SQL, tables)
    before = sorted(map(str, store.read(AGGREGATES).collect()))
    repair.repair_summaries(store, T + dt.timedelta(days=1))
    assert sorted(map(str, store.read(AGGREGATES).collect())) == before


def test_repair_removes_and_reports_what_does_not_fit(spark, scratch, sf001):
    store = loads.seed_store(spark, sf001, f"{scratch}/served")
    one = store.read(MEASUREMENTS).limit(1).withColumns({"city_id": F.lit(77), "rain_1h_mm": F.lit(999.99).cast("decimal(5,2)")}).checkpoint()
    many = one.crossJoin(spark.range(1200)).withColumns({  # 1200 made-up readings in one day: their rain needs seven digits
        "measurement_id": F.col("id") + 10**9, "timestamp": F.timestamp_seconds(F.lit(1772330400) + F.col("id"))}).drop("id")
    store.append(MEASUREMENTS, many)
    assert [tuple(r) for r in repair.repair_summaries(store, T).collect()] == [(77, dt.date(2026, 3, 1))]
    assert store.read(AGGREGATES).where("city_id = 77").isEmpty()


def test_replay_corrects_the_facts_and_then_changes_nothing(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = loads.seed_store(spark, tables, f"{scratch}/served")
    stored = {}
    for r in store.read(MEASUREMENTS).orderBy("measurement_id").collect():
        stored.setdefault((r.city_id, r.timestamp), r)
    obs = loads.observations(spark, tables).checkpoint()
    repair.reprocess(store, obs, T)
    accepted = {(r.city_id, r.timestamp): r for r in loads.conformed_facts(obs).drop("date").collect()}
    cities = {r.city_id for r in store.read(CITIES).collect()}
    found = store.read(MEASUREMENTS).collect()
    assert {(r.city_id, r.timestamp) for r in found} == set(stored) | {k for k in accepted if k[0] in cities} and len(found) == len({(r.city_id, r.timestamp) for r in found})
    top = max(r.measurement_id for r in stored.values())
    for r in found:
        key = (r.city_id, r.timestamp)
        assert r[1:-1] == (tuple(accepted[key]) if key in accepted else stored[key][1:-1])
        assert (r.measurement_id, r.created_at) == (stored[key].measurement_id, stored[key].created_at) if key in stored else r.measurement_id > top
    everything = lambda: [sorted(map(str, store.read(n).collect())) for n in (CITIES, MEASUREMENTS, AGGREGATES)]
    before = everything()
    repair.reprocess(store, obs, T + dt.timedelta(days=1))
    assert everything() == before


def expected_tables(spark, tables):
    """What the three tables hold in the end, by batch steps over the whole topic."""
    records = spark.read.parquet(f"{tables}/weather_messages.parquet")
    cities = spark.read.parquet(f"{tables}/served_cities.parquet")
    flat = O.usable_observations(records, keep_order=True)
    valid = C.check(flat, C.CITY_RULES).where("accepted").join(cities, "city_id", "left_anti")
    first = valid.withColumn("n", F.row_number().over(Window.partitionBy("city_id").orderBy("broker_time", "partition", "offset"))).where("n = 1")
    cities = cities.unionByName(C.conform(first, C.CITY_RULES).select(cities.columns)).checkpoint()
    stored = spark.read.parquet(f"{tables}/served_measurements.parquet")
    new = loads.conformed_facts(O.observations(records)).join(stored, loads.FACT_KEY, "left_anti").join(cities, "city_id", "left_semi").checkpoint()
    facts = stored.unionByName(new.drop("date").withColumns({"measurement_id": F.lit(1 << 40), "created_at": F.lit(T)}))
    gained = new.select("city_id", F.to_date("date").alias("aggregate_date")).distinct()
    computed = repair.summaries_of_facts(facts).join(gained, loads.SUMMARY_KEY, "left_semi").where("fits").drop("fits")
    kept = spark.read.parquet(f"{tables}/served_daily_aggregates.parquet").join(gained, loads.SUMMARY_KEY, "left_anti")
    rows = lambda df: sorted(map(str, df.collect()))
    return rows(cities), rows(facts.drop("measurement_id", "created_at")), rows(kept.select(computed.columns).unionByName(computed))


def in_batches(spark, tables, count):
    order = ["timestamp", "partition", "offset"]
    rows = spark.read.parquet(f"{tables}/weather_messages.parquet").orderBy(*order).collect()
    size = -(-len(rows) // count)
    schema = spark.read.parquet(f"{tables}/weather_messages.parquet").schema
    return [spark.createDataFrame(rows[i : i + size], schema) for i in range(0, len(rows), size)]


@pytest.mark.parametrize("batches", [1, 5])
def test_tables_do_not_depend_on_batches_or_failures(spark, scratch, monkeypatch, batches):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = loads.seed_store(spark, tables, f"{scratch}/served")
    load = continuous.ContinuousLoad(store, f"{scratch}/state", clock=lambda: T)
    for number, batch in enumerate(in_batches(spark, tables, batches)):
        if number % 2:  # the batch fails after its facts are stored, or between cities and facts, and runs again
            with monkeypatch.context() as patch:
                stop = lambda *a, **k: (_ for _ in ()).throw(RuntimeError("made up for the test"))
                if number % 4 == 1:
                    patch.setattr(continuous, "repair_summaries", stop)
                else:
                    patch.setattr(store, "append", lambda name, df, put=store.append: stop() if name == MEASUREMENTS else put(name, df))
                with pytest.raises(RuntimeError):
                    load(batch, number)
        load(batch, number)
    assert snapshot(store) == expected_tables(spark, tables)
    ids = store.read(MEASUREMENTS).select("measurement_id")
    assert ids.distinct().count() == ids.count()


def test_facts_wait_for_their_city_and_the_first_copy_decides(spark, scratch):
    store = ParquetTables(spark, f"{scratch}/served")
    for name in (CITIES, MEASUREMENTS, AGGREGATES):
        store.create(name, spark.createDataFrame([], SCHEMAS[name]))
    load = continuous.ContinuousLoad(store, f"{scratch}/state", clock=lambda: T)
    load(topic(spark, [payload(7, 1704128400, name=None), payload(8, 1704128400, humidity=1, temp=99999.0), "junk", None]), 0)
    assert store.read(MEASUREMENTS).isEmpty() and store.read(CITIES).count() == 1  # city 8 has a name, its reading doesn't fit
    reasons = {r.city_id: r.reasons for r in load.set_aside(spark).collect()}
    assert reasons[7] == ["no_city"] and "overflow:temperature_celsius" in reasons[8]
    load(topic(spark, [payload(7, 1704132000), payload(8, 1704128400)]), 1)  # the good copy for city 8 comes too late
    assert sorted((r.city_id, int(r.timestamp.timestamp())) for r in store.read(MEASUREMENTS).collect()) == [(7, 1704128400), (7, 1704132000)]
    assert [(r.city_id, r.measurement_count) for r in store.read(AGGREGATES).collect()] == [(7, 2)]
    load(topic(spark, []), 2)


def test_streamed_load_goes_on_after_a_stop(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = loads.seed_store(spark, tables, f"{scratch}/served")
    load = continuous.ContinuousLoad(store, f"{scratch}/state", clock=lambda: T)
    for batch in in_batches(spark, tables, 2):  # the second half arrives while the stream is stopped
        batch.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        records = spark.readStream.schema(batch.schema).parquet(f"{scratch}/topic")
        continuous.start_continuous_load(records, load, f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    assert snapshot(store) == expected_tables(spark, tables)


def test_keys_come_from_the_high_water_mark(spark, scratch, monkeypatch):
    store = ParquetTables(spark, f"{scratch}/served")
    rows = spark.range(10, numPartitions=2).select(F.col("id").cast("int").alias("city_id"), F.lit(T).alias("timestamp"))
    store.create(MEASUREMENTS, spark.createDataFrame([], SCHEMAS[MEASUREMENTS]))
    assert store.take_keys(MEASUREMENTS, "measurement_id", rows) == 0
    monkeypatch.setattr(store, "max_key", lambda *a: 5)  # not read again
    assert store.take_keys(MEASUREMENTS, "measurement_id", rows) == 2 << 33
    assert store.take_keys(MEASUREMENTS, "measurement_id", rows) == 4 << 33
    store.create(MEASUREMENTS, spark.createDataFrame([], SCHEMAS[MEASUREMENTS]))
    assert store.take_keys(MEASUREMENTS, "measurement_id", rows) == 5  # a new table has no mark
