"""The daily load: new cities, unseen facts and day summaries into the served tables.

Order follows the foreign keys: cities first, then facts, then summaries. Every step can be
rerun: cities and facts are appended only when their key is not stored yet (an anti join), and
summaries replace whole days. Each set of rows to write is materialised with ``checkpoint()``
before it is written, so the write never reads the table it changes and new keys stay fixed if a
task is retried. Checks of the table contracts run first; rejected rows are counted, not written.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import local_date_of
from stratus.operators import contracts as C
from stratus.operators import observations as O
from stratus.operators import summaries as S
from stratus.schemas import FACT_COLUMNS, SUMMARY_MEASURES
from stratus.session import scratch_path
from stratus.sources.store import AGGREGATES, CITIES, MEASUREMENTS, ParquetTables
from stratus.plans.sql_common import OBSERVATIONS_CTE, daily_summary_select
from stratus.plans.topic import observations
from stratus.sources.tables import read_snapshot

# The load time the registered jobs stamp on written rows, so reruns compare equal.
LOAD_TIME = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=7)))

FACT_KEY = ["city_id", "timestamp"]
SUMMARY_KEY = ["city_id", "aggregate_date"]


class LoadReport(NamedTuple):
    target: str
    rows_written: int
    rows_rejected: int


# ---- contract checks over topic data -------------------------------------------------------


def checked_facts(obs: DataFrame) -> DataFrame:
    """Fact rows (with ``date``) plus ``accepted`` and ``reasons`` under the fact table's rules."""
    return C.check(O.measurements(obs), C.MEASUREMENT_RULES)


def conformed_facts(obs: DataFrame) -> DataFrame:
    """Accepted fact rows converted to the stored decimal types (half up)."""
    ok = checked_facts(obs).where("accepted")
    return C.conform(ok, C.MEASUREMENT_RULES).select(*FACT_COLUMNS, "date")


def checked_summary(obs: DataFrame) -> DataFrame:
    return C.check(S.daily_summary(obs), C.SUMMARY_RULES, keys=SUMMARY_KEY)


def conformed_summary(obs: DataFrame) -> DataFrame:
    ok = checked_summary(obs).where("accepted")
    return C.conform(ok, C.SUMMARY_RULES).select(*SUMMARY_KEY, *SUMMARY_MEASURES)


def city_rows_to_add(obs: DataFrame, stored_cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) city rows for ids not stored: each from the city's latest observation."""
    unseen = obs.join(stored_cities.select("city_id"), "city_id", "left_anti")
    latest = O.latest_per_city(unseen, ["city_id", "city_name", "latitude", "longitude", "timestamp"])
    checked = C.check(latest.drop("timestamp"), C.CITY_RULES)
    accepted = C.conform(checked.where("accepted"), C.CITY_RULES).select("city_id", "city_name", "latitude", "longitude")
    return accepted, checked.where(~F.col("accepted"))


# ---- the load steps -----------------------------------------------------------------------


def _counts(flagged: DataFrame, column: str = "_status") -> dict[str, int]:
    """Row counts per status in one small aggregation."""
    return {r[0]: r[1] for r in flagged.groupBy(column).count().collect()}


def load_cities(store: ParquetTables, obs: DataFrame) -> LoadReport:
    """Append one row per new city id; stored cities are never updated."""
    unseen = obs.join(store.read(CITIES).select("city_id"), "city_id", "left_anti")
    latest = O.latest_per_city(unseen, ["city_id", "city_name", "latitude", "longitude", "timestamp"])
    checked = C.check(latest.drop("timestamp"), C.CITY_RULES).checkpoint()
    counts = _counts(checked, "accepted")
    n = counts.get(True, 0)
    if n:
        store.append(CITIES, C.conform(checked.where("accepted"), C.CITY_RULES).select(
            "city_id", "city_name", "latitude", "longitude"))
    return LoadReport(CITIES, n, counts.get(False, 0))


def _placed(checked: DataFrame, cities: DataFrame) -> DataFrame:
    """Checked rows with ``_status``: rejected by the contract, orphan (city not stored), or placed."""
    present = cities.select("city_id", F.lit(True).alias("_city"))
    j = checked.join(present, "city_id", "left")
    status = F.when(~F.col("accepted"), "rejected").when(F.col("_city").isNull(), "orphan").otherwise("placed")
    return j.withColumn("_status", status).drop("_city")


def load_facts(store: ParquetTables, obs: DataFrame, load_time) -> LoadReport:
    """Append accepted facts whose city is stored and whose (city_id, timestamp) is not yet stored.

    One pass flags every fact (rejected, orphan, already stored, new) and is materialised; the
    stored-fact lookup reads only the day partitions being loaded (a list of calendar days, so
    small), whatever the size of the stored history.
    """
    checked = checked_facts(obs)
    placed = _placed(checked, store.read(CITIES))
    days = [r[0] for r in obs.select("date").distinct().collect()]
    keys = store.read(MEASUREMENTS, with_layout=True, days=days).select(*FACT_KEY, "date").distinct()  # may be stored twice
    stored = keys.withColumn("_stored", F.lit(True))
    flagged = placed.join(stored, [*FACT_KEY, "date"], "left").withColumn(
        "_status", F.when((F.col("_status") == "placed") & F.col("_stored").isNotNull(), "stored").otherwise(F.col("_status"))
    ).drop("_stored").checkpoint()
    counts = _counts(flagged)
    n = counts.get("placed", 0)
    if n:
        new = C.conform(flagged.where(F.col("_status") == "placed"), C.MEASUREMENT_RULES).select(*FACT_COLUMNS, "date")
        keyed = C.with_surrogate_key(new, "measurement_id", store.take_keys(MEASUREMENTS, "measurement_id", new))
        store.append(MEASUREMENTS, keyed.withColumn("created_at", F.lit(load_time).cast("timestamp")))
    return LoadReport(MEASUREMENTS, n, counts.get("rejected", 0) + counts.get("orphan", 0))


def _summary_rows(store: ParquetTables, obs: DataFrame) -> tuple[DataFrame, int, int]:
    """Accepted summary rows whose city is stored (materialised), their count, and refused rows."""
    flagged = _placed(checked_summary(obs), store.read(CITIES)).checkpoint()
    counts = _counts(flagged)
    rows = C.conform(flagged.where(F.col("_status") == "placed"), C.SUMMARY_RULES).select(*SUMMARY_KEY, *SUMMARY_MEASURES)
    return rows, counts.get("placed", 0), counts.get("rejected", 0) + counts.get("orphan", 0)


def load_summaries(store: ParquetTables, obs: DataFrame, load_time) -> LoadReport:
    """Replace the stored summaries of the loaded days only; other days keep their rows.

    A loaded day of which every row is refused ends up without summaries.
    """
    days = [r[0] for r in obs.select("date").distinct().collect()]
    rows, n, rejected = _summary_rows(store, obs)
    keyed = C.with_surrogate_key(rows, "id", store.take_keys(AGGREGATES, "id", rows))
    store.replace_partitions(AGGREGATES, keyed.withColumn("updated_at", F.lit(load_time).cast("timestamp")), days)
    return LoadReport(AGGREGATES, n, rejected)


def upsert_summaries(store: ParquetTables, obs: DataFrame, load_time) -> LoadReport:
    """Merge summaries by (city_id, aggregate_date): existing keys keep their id, new keys get one."""
    rows, _, rejected = _summary_rows(store, obs)
    stored = store.read(AGGREGATES)
    ids = stored.select(*SUMMARY_KEY, "id")
    merged = rows.join(ids, SUMMARY_KEY, "left").checkpoint()
    new = merged.where(F.col("id").isNull()).drop("id")
    fresh = C.with_surrogate_key(new, "id", store.take_keys(AGGREGATES, "id", new))
    updated = merged.where(F.col("id").isNotNull()).unionByName(fresh)
    updated = updated.withColumn("updated_at", F.lit(load_time).cast("timestamp"))
    days = rows.select("aggregate_date").distinct()
    untouched = stored.join(days, "aggregate_date", "left_semi").join(rows.select(*SUMMARY_KEY), SUMMARY_KEY, "left_anti")
    out = updated.unionByName(untouched.select(*updated.columns)).checkpoint()
    store.replace_partitions(AGGREGATES, out)
    return LoadReport(AGGREGATES, merged.count(), rejected)


def rebuild_summaries(store: ParquetTables, obs: DataFrame, load_time) -> LoadReport:
    """Replace the whole summary table with this run's rows, keeping its declared types."""
    rows, _, rejected = _summary_rows(store, obs)
    rows = C.with_surrogate_key(rows, "id", 0).withColumn("updated_at", F.lit(load_time).cast("timestamp"))
    store.create(AGGREGATES, rows)
    return LoadReport(AGGREGATES, rows.count(), rejected)


def load_day_into(store: ParquetTables, obs: DataFrame, day: str, load_time) -> list[LoadReport]:
    """The daily load of local day ``day``: cities, then facts, then that day's summaries."""
    day_obs = obs.where(F.col("date") == F.lit(day))
    return [load_cities(store, day_obs), load_facts(store, day_obs, load_time), load_summaries(store, day_obs, load_time)]


SNAPSHOTS = {CITIES: "served_cities", MEASUREMENTS: "served_measurements", AGGREGATES: "served_daily_aggregates"}


def seed_store(spark: SparkSession, tables_dir: str, root: str, tables: tuple[str, ...] = tuple(SNAPSHOTS)) -> ParquetTables:
    """A table store under ``root`` holding copies of the stored snapshots of ``tables``."""
    store = ParquetTables(spark, root)
    for table in tables:
        store.create(table, read_snapshot(spark, tables_dir, SNAPSHOTS[table]))
    return store


def _fresh_store(spark: SparkSession, tables_dir: str, *tables: str) -> ParquetTables:
    return seed_store(spark, tables_dir, scratch_path(spark, "served"), tables or tuple(SNAPSHOTS))


def _report(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([tuple(r) for r in reports], "target string, rows_written bigint, rows_rejected bigint")


# ---- registered jobs ----------------------------------------------------------------------


def validate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_facts(observations(spark, tables_dir)).select("city_id", "timestamp", "accepted", "reasons")


def conform_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_facts(observations(spark, tables_dir))


def validate_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_summary(observations(spark, tables_dir)).select(*SUMMARY_KEY, "accepted", "reasons")


def validate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_snapshot(spark, tables_dir, "served_cities")
    cands = O.new_cities(O.city_candidates(observations(spark, tables_dir), by_date=False), stored)
    return C.check(cands, C.CITY_RULES, keys=["city_id"], order="kind").select(
        "city_id", "city_name", "latitude", "longitude", "accepted", "reasons"
    )


def orphan_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = observations(spark, tables_dir)
    stored = read_snapshot(spark, tables_dir, "served_cities").select("city_id")
    added, _ = city_rows_to_add(obs, stored)
    present = stored.unionByName(added.select("city_id"))
    return C.orphans(conformed_facts(obs), present).select("city_id", "timestamp", "date")


def assign_measurement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = read_snapshot(spark, tables_dir, "served_measurements").agg(F.max("measurement_id")).first()[0] or 0
    facts = conformed_facts(observations(spark, tables_dir)).select(*FACT_COLUMNS).checkpoint()
    return C.with_surrogate_key(facts, "measurement_id", int(top))


def append_new_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir, CITIES)
    load_cities(store, observations(spark, tables_dir))
    return store.read(CITIES)


def load_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir, CITIES, MEASUREMENTS)
    obs = observations(spark, tables_dir).checkpoint()
    load_cities(store, obs)
    load_facts(store, obs, LOAD_TIME)
    return store.read(MEASUREMENTS)


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir, CITIES, AGGREGATES)
    obs = observations(spark, tables_dir).checkpoint()
    load_cities(store, obs)
    load_summaries(store, obs, LOAD_TIME)
    return store.read(AGGREGATES)


def upsert_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir, CITIES, AGGREGATES)
    obs = observations(spark, tables_dir).checkpoint()
    load_cities(store, obs)
    upsert_summaries(store, obs, LOAD_TIME)
    return store.read(AGGREGATES)


def replace_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir, CITIES, AGGREGATES)
    obs = observations(spark, tables_dir).checkpoint()
    load_cities(store, obs)
    rebuild_summaries(store, obs, LOAD_TIME)
    return store.read(AGGREGATES)


def load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily load for the topic's first local day, the day that overlaps the stored tables."""
    store = _fresh_store(spark, tables_dir)
    obs = observations(spark, tables_dir)
    day = obs.agg(F.min("date")).first()[0]
    obs = obs.where(F.col("date") == F.lit(day)).checkpoint()
    return _report(spark, load_day_into(store, obs, day, LOAD_TIME))


def observations_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's observations, written once in day folders, so that each day's load reads only its own."""
    obs, path = observations(spark, tables_dir), scratch_path(spark, "observations-by-day")
    obs.repartitionByRange("date", "city_id").write.partitionBy("date").parquet(path)
    return spark.read.schema(obs.schema).parquet(path).select(obs.columns)


def backfill_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up: the daily load for every local day of the topic, oldest first."""
    store = _fresh_store(spark, tables_dir)
    obs = observations_by_day(spark, tables_dir)
    days = [r[0] for r in obs.select("date").distinct().orderBy("date").collect()]
    rows = []
    for day in days:
        _, facts, summary = load_day_into(store, obs, day, LOAD_TIME)
        rows.append((day, facts.rows_written, summary.rows_written))
    return spark.createDataFrame(rows, "date string, facts_written bigint, summary_rows bigint")


def fact_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day, what loading the topic's facts would do against the stored tables: facts
    refused by the contract, orphans (city neither stored nor added by the city load), facts
    already stored, and new facts. Reads only; nothing is written."""
    obs = observations(spark, tables_dir)
    stored_cities = read_snapshot(spark, tables_dir, "served_cities").select("city_id")
    added, _ = city_rows_to_add(obs, stored_cities)
    placed = _placed(checked_facts(obs), stored_cities.unionByName(added.select("city_id")))
    keys = read_snapshot(spark, tables_dir, "served_measurements").groupBy(*FACT_KEY).agg(F.lit(True).alias("_stored"))
    status = F.when((F.col("_status") == "placed") & F.col("_stored").isNotNull(), "stored").when(
        F.col("_status") == "placed", "new").otherwise(F.col("_status"))
    flagged = placed.join(keys, FACT_KEY, "left").withColumn("_s", status)
    return flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(F.col("_s") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("_s") == "orphan", 1)).alias("orphans"),
        F.count(F.when(F.col("_s") == "stored", 1)).alias("already_stored"),
        F.count(F.when(F.col("_s") == "new", 1)).alias("new_facts"),
    )


def reconcile_served_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic facts against stored facts, key by key: only in one side, differing, or the same."""
    topic = conformed_facts(observations(spark, tables_dir)).drop("date")
    served = read_snapshot(spark, tables_dir, "served_measurements")
    values = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    first = served.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("served_copies"),
        F.min_by(F.struct(*values), F.col("measurement_id")).alias("_s"),
    )
    j = topic.select(*FACT_KEY, F.struct(*values).alias("_t")).join(first, FACT_KEY, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col("_t").getField(v).eqNullSafe(F.col("_s").getField(v))
    status = (
        F.when(F.col("_s").isNull(), "only_in_topic").when(F.col("_t").isNull(), "only_in_served")
        .when(same, "same").otherwise("differs")
    )
    return j.select(*FACT_KEY, status.alias("status"), F.coalesce("served_copies", F.lit(0)).alias("served_copies"))


def duplicate_served_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = read_snapshot(spark, tables_dir, "served_measurements")
    return served.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("measurement_id")).alias("measurement_ids")
    ).where(F.col("copies") > 1)


def deduplicated_served(served: DataFrame) -> DataFrame:
    """One stored fact per (city_id, timestamp): the row with the lowest measurement_id, unchanged."""
    others = [c for c in served.columns if c not in FACT_KEY]
    best = served.groupBy(*FACT_KEY).agg(F.min_by(F.struct(*others), F.col("measurement_id")).alias("_b"))
    return best.select(*[F.col(c) if c in FACT_KEY else F.col(f"_b.{c}").alias(c) for c in served.columns])


def dedupe_served_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _fresh_store(spark, tables_dir)
    cleaned = deduplicated_served(store.read(MEASUREMENTS)).checkpoint()
    store.create(MEASUREMENTS, cleaned)
    return store.read(MEASUREMENTS)


def summary_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries against the stored facts (deduplicated) they should come from."""
    facts = deduplicated_served(read_snapshot(spark, tables_dir, "served_measurements"))
    computed = facts.groupBy("city_id", F.to_date(local_date_of("timestamp")).alias("aggregate_date")).agg(
        F.count(F.lit(1)).alias("computed_count"),
        (F.sum("temperature_celsius") / F.count("temperature_celsius")).try_cast("decimal(4,1)")
        .alias("computed_avg_temperature"),
        F.sum("rain_1h_mm").try_cast("decimal(8,2)").alias("computed_total_rainfall"),
    )
    stored = read_snapshot(spark, tables_dir, "served_daily_aggregates").select(
        "city_id", "aggregate_date", F.col("measurement_count").alias("stored_count"),
        F.col("avg_temperature").alias("stored_avg_temperature"),
        F.col("total_rainfall").alias("stored_total_rainfall"),
    )
    j = stored.join(computed, SUMMARY_KEY, "full_outer")
    differs = (
        F.col("stored_count").isNull() | F.col("computed_count").isNull()
        | ~F.col("stored_count").cast("long").eqNullSafe(F.col("computed_count"))
        | ~F.col("stored_avg_temperature").eqNullSafe(F.col("computed_avg_temperature"))
        | ~F.col("stored_total_rainfall").eqNullSafe(F.col("computed_total_rainfall"))
    )
    return j.where(differs).select(
        "city_id", "aggregate_date", "stored_count", "computed_count", "stored_avg_temperature",
        "computed_avg_temperature", "stored_total_rainfall", "computed_total_rainfall",
    )


# ---- DuckDB restatements --------------------------------------------------------------------


def _dec(expr: str, p: int, s: int) -> str:
    """Half up to ``s`` decimals on the shortest decimal form, null when it does not fit."""
    return f"TRY_CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), {s}) AS DECIMAL({p},{s}))"


def _reason_sql(rule: C.Rule) -> str:
    c = f'"{rule.column}"'
    parts = []
    if rule.required:
        parts.append(f"WHEN {c} IS NULL THEN 'null:{rule.column}'")
    if rule.decimal:
        parts.append(f"WHEN {c} IS NOT NULL AND {_dec(c, *rule.decimal)} IS NULL THEN 'overflow:{rule.column}'")
    if rule.integer:
        parts.append(f"WHEN {c} IS NOT NULL AND TRY_CAST({c} AS INTEGER) IS NULL THEN 'overflow:{rule.column}'")
    if rule.max_chars:
        parts.append(f"WHEN length({c}) > {rule.max_chars} THEN 'too_long:{rule.column}'")
    return f"CASE {' '.join(parts)} END" if parts else ""


def _reasons_sql(rules, extra: str = "") -> str:
    items = [r for r in (_reason_sql(rule) for rule in rules) if r] + ([extra] if extra else [])
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


def _conform_sql(rules) -> str:
    out = []
    for r in rules:
        c = f'"{r.column}"'
        if r.decimal:
            out.append(f"{_dec(c, *r.decimal)} AS {c}")
        elif r.integer:
            out.append(f"TRY_CAST({c} AS INTEGER) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


_FACT_LIST = ", ".join(f'"{c}"' for c in FACT_COLUMNS)

_CHECKED_FACTS = OBSERVATIONS_CTE + f""", checked AS (
  SELECT {_FACT_LIST}, date, {_reasons_sql(C.MEASUREMENT_RULES)} AS reasons FROM obs),
conformed AS (SELECT {_conform_sql(C.MEASUREMENT_RULES)}, date FROM checked WHERE len(reasons) = 0)
"""

VALIDATE_MEASUREMENTS_SQL = _CHECKED_FACTS + 'SELECT city_id, "timestamp", len(reasons) = 0 AS accepted, reasons FROM checked'

CONFORM_MEASUREMENTS_SQL = _CHECKED_FACTS + "SELECT * FROM conformed"

VALIDATE_DAILY_SUMMARY_SQL = OBSERVATIONS_CTE + ", summary AS (" + daily_summary_select("obs") + f"""),
checked AS (
  SELECT *, {_reasons_sql(C.SUMMARY_RULES, "CASE WHEN count(*) OVER (PARTITION BY city_id, aggregate_date) > 1 THEN 'duplicate_key' END")} AS reasons
  FROM summary)
SELECT city_id, aggregate_date, len(reasons) = 0 AS accepted, reasons FROM checked
"""

_NEW_CITY_ROWS = OBSERVATIONS_CTE + """, cand AS (
  SELECT DISTINCT city_id, city_name, latitude, longitude FROM obs
  WHERE city_id NOT IN (SELECT city_id FROM served_cities)),
latest AS (
  SELECT city_id, city_name, latitude, longitude FROM obs
  WHERE city_id NOT IN (SELECT city_id FROM served_cities)
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY "timestamp" DESC) = 1),
added AS (
  SELECT city_id, city_name, """ + _dec("latitude", 9, 6) + " AS latitude, " + _dec("longitude", 9, 6) + """ AS longitude
  FROM latest
  WHERE city_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND length(city_name) <= 100
    AND """ + _dec("latitude", 9, 6) + " IS NOT NULL AND " + _dec("longitude", 9, 6) + """ IS NOT NULL)
"""

VALIDATE_CITIES_SQL = _NEW_CITY_ROWS + """, checked AS (
  SELECT *, list_filter([
    CASE WHEN city_name IS NULL THEN 'null:city_name' END,
    CASE WHEN latitude IS NULL THEN 'null:latitude' END,
    CASE WHEN longitude IS NULL THEN 'null:longitude' END,
    CASE WHEN length(city_name) > 100 THEN 'too_long:city_name' END,
    CASE WHEN latitude IS NOT NULL AND """ + _dec("latitude", 9, 6) + """ IS NULL THEN 'overflow:latitude' END,
    CASE WHEN longitude IS NOT NULL AND """ + _dec("longitude", 9, 6) + """ IS NULL THEN 'overflow:longitude' END,
    CASE WHEN count(*) OVER (PARTITION BY city_id) > 1 THEN 'duplicate_key' END], lambda x: x IS NOT NULL) AS reasons
  FROM cand)
SELECT city_id, city_name, latitude, longitude, len(reasons) = 0 AS accepted, reasons FROM checked
"""

APPEND_NEW_CITIES_SQL = _NEW_CITY_ROWS + "SELECT * FROM served_cities UNION ALL SELECT * FROM added"

ORPHAN_MEASUREMENTS_SQL = (
    _CHECKED_FACTS.replace("WITH ", "WITH ", 1)
    + "".join(_NEW_CITY_ROWS.split(OBSERVATIONS_CTE, 1)[1:])
    + """SELECT city_id, "timestamp", date FROM conformed
WHERE city_id NOT IN (SELECT city_id FROM served_cities) AND city_id NOT IN (SELECT city_id FROM added)
"""
)

_VALUES = [c for c in FACT_COLUMNS if c not in FACT_KEY]

RECONCILE_SERVED_FACTS_SQL = _CHECKED_FACTS + """, served AS (
  SELECT city_id, "timestamp", count(*) OVER (PARTITION BY city_id, "timestamp") AS served_copies, * EXCLUDE (city_id, "timestamp")
  FROM served_measurements
  QUALIFY row_number() OVER (PARTITION BY city_id, "timestamp" ORDER BY measurement_id) = 1)
SELECT coalesce(t.city_id, s.city_id) AS city_id, coalesce(t."timestamp", s."timestamp") AS "timestamp",
  CASE WHEN s.city_id IS NULL THEN 'only_in_topic' WHEN t.city_id IS NULL THEN 'only_in_served'
       WHEN """ + " AND ".join(f't."{v}" IS NOT DISTINCT FROM s."{v}"' for v in _VALUES) + """ THEN 'same'
       ELSE 'differs' END AS status,
  coalesce(s.served_copies, 0) AS served_copies
FROM conformed t FULL OUTER JOIN served s ON t.city_id = s.city_id AND t."timestamp" = s."timestamp"
"""

FACT_LOAD_AUDIT_SQL = (
    _CHECKED_FACTS
    + "".join(_NEW_CITY_ROWS.split(OBSERVATIONS_CTE, 1)[1:])
    + """, keys AS (SELECT DISTINCT city_id, "timestamp" FROM served_measurements),
flagged AS (
  SELECT c.date,
    CASE WHEN len(c.reasons) > 0 THEN 'rejected'
         WHEN c.city_id NOT IN (SELECT city_id FROM served_cities) AND c.city_id NOT IN (SELECT city_id FROM added) THEN 'orphan'
         WHEN k.city_id IS NOT NULL THEN 'stored' ELSE 'new' END AS s
  FROM checked c LEFT JOIN keys k ON c.city_id = k.city_id AND c."timestamp" = k."timestamp")
SELECT date, count(*) AS facts, count(*) FILTER (WHERE s = 'rejected') AS rejected,
  count(*) FILTER (WHERE s = 'orphan') AS orphans, count(*) FILTER (WHERE s = 'stored') AS already_stored,
  count(*) FILTER (WHERE s = 'new') AS new_facts
FROM flagged GROUP BY date
"""
)

DUPLICATE_SERVED_FACTS_SQL = """
SELECT city_id, "timestamp", count(*) AS copies, list_sort(list(measurement_id)) AS measurement_ids
FROM served_measurements GROUP BY city_id, "timestamp" HAVING count(*) > 1
"""

DEDUPE_SERVED_MEASUREMENTS_SQL = """
SELECT * FROM served_measurements
QUALIFY row_number() OVER (PARTITION BY city_id, "timestamp" ORDER BY measurement_id) = 1
"""

SUMMARY_CONSISTENCY_CHECK_SQL = """
WITH f AS (
  SELECT * FROM served_measurements
  QUALIFY row_number() OVER (PARTITION BY city_id, "timestamp" ORDER BY measurement_id) = 1),
g AS (
  SELECT city_id, CAST(make_timestamp(epoch_us("timestamp") + 25200000000) AS DATE) AS aggregate_date,
    count(*) AS computed_count,
    sum(CAST(temperature_celsius * 10 AS BIGINT)) AS s10, count(temperature_celsius) AS n,
    CAST(sum(rain_1h_mm) AS DECIMAL(8,2)) AS computed_total_rainfall
  FROM f GROUP BY 1, 2),
c AS (
  SELECT city_id, aggregate_date, computed_count,
    TRY_CAST(CASE WHEN s10 >= 0 THEN (2 * s10 + n) // (2 * n) ELSE -((-2 * s10 + n) // (2 * n)) END / 10.0
             AS DECIMAL(4,1)) AS computed_avg_temperature,
    computed_total_rainfall
  FROM g),
s AS (
  SELECT city_id, aggregate_date, measurement_count AS stored_count, avg_temperature AS stored_avg_temperature,
    total_rainfall AS stored_total_rainfall FROM served_daily_aggregates)
SELECT coalesce(s.city_id, c.city_id) AS city_id, coalesce(s.aggregate_date, c.aggregate_date) AS aggregate_date,
  s.stored_count, c.computed_count, s.stored_avg_temperature, c.computed_avg_temperature,
  s.stored_total_rainfall, c.computed_total_rainfall
FROM s FULL OUTER JOIN c ON s.city_id = c.city_id AND s.aggregate_date = c.aggregate_date
WHERE s.city_id IS NULL OR c.city_id IS NULL OR s.stored_count IS DISTINCT FROM c.computed_count
  OR s.stored_avg_temperature IS DISTINCT FROM c.computed_avg_temperature
  OR s.stored_total_rainfall IS DISTINCT FROM c.computed_total_rainfall
"""
