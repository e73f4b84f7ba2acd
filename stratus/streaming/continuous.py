"""The continuous load: cities, facts and daily summaries kept current by every micro-batch.

The topic is read in arrival order, and nothing is ever too late. The first usable copy of each
(city_id, timestamp) decides: it becomes a fact, or it is set aside, refused by the table's rules or
waiting for its city to be stored. A batch that brings a city also brings the facts that waited for it.

A micro-batch can run again after a failure, and its three tables can't change in one step. So each
batch first writes down what it will add, keys included, in the journal; only a complete entry is
applied, and applying it again adds only what is still missing. The tables therefore hold the same
rows wherever the batches end and however often the stream stops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.functions import DEFAULT_TZ
from stratus.operators import contracts as C
from stratus.operators import observations as O
from stratus.operators.messages import ORDER_COLUMNS
from stratus.plans.loads import FACT_KEY
from stratus.plans.repair import repair_summaries
from stratus.schemas import CITY_COLUMNS, FACT_COLUMNS, OBSERVATION_SCHEMA
from stratus.sources.store import CITIES, MEASUREMENTS, ParquetTables, folder

#: Facts set aside: unconverted, with the reasons that keep them out (``no_city`` while they wait for their city).
ASIDE_SCHEMA = T.StructType(
    [OBSERVATION_SCHEMA[c] for c in FACT_COLUMNS] + [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("date", T.StringType())]
)
NO_CITY = "no_city"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class ContinuousLoad:
    """Applies micro-batches of topic records to the served tables.

    ``state`` is a folder for the journal and the facts set aside; like the stream's checkpoint it belongs
    to one stream. ``clock`` gives the load time that new rows bear.
    """

    def __init__(self, store: ParquetTables, state: str, clock: Callable[[], dt.datetime] = now, tz: str = DEFAULT_TZ):
        self.store, self.state, self.clock, self.tz = store, state.rstrip("/"), clock, tz

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Every fact that was refused or had to wait, with its reasons; those that waited may be stored since."""
        path, fs = folder(spark, f"{self.state}/aside")
        if not fs.exists(path):
            return spark.createDataFrame([], ASIDE_SCHEMA)
        return spark.read.schema(ASIDE_SCHEMA).parquet(path.toString())

    def first_positions(self, flat: DataFrame) -> DataFrame:
        """New cities, each from its first record with a name and position that the table can hold."""
        unseen = flat.select(*CITY_COLUMNS, *ORDER_COLUMNS).join(self.store.read(CITIES).select("city_id"), "city_id", "left_anti")
        valid = C.check(unseen, C.CITY_RULES).where("accepted")
        values = [c for c in CITY_COLUMNS if c != "city_id"]
        first = valid.groupBy("city_id").agg(F.min_by(F.struct(*values), F.struct(*ORDER_COLUMNS)).alias("first"))
        return C.conform(first.select("city_id", "first.*"), C.CITY_RULES)

    def unseen_facts(self, flat: DataFrame, aside: DataFrame) -> DataFrame:
        """The first copy of every fact that is neither stored nor set aside, with the ``reasons`` against it."""
        facts = O.measurements(O.fill_defaults(O.deduplicate(flat)))
        days = [r[0] for r in flat.select("date").distinct().collect()]
        stored = self.store.read(MEASUREMENTS, with_layout=True, days=days).select("date", *FACT_KEY)
        seen = stored.unionByName(aside.where(F.col("date").isin(days)).select("date", *FACT_KEY))
        return C.check(facts.join(seen, ["date", *FACT_KEY], "left_anti"), C.MEASUREMENT_RULES).drop("accepted")

    def plan(self, batch: DataFrame, entry: str) -> None:
        """Write down what the batch adds: cities, then facts (``measurement_id`` is null for those set aside)."""
        spark = batch.sparkSession
        flat = O.usable_observations(batch, self.tz, keep_order=True).persist()
        self.first_positions(flat).write.mode("overwrite").parquet(f"{entry}/cities")
        cities = spark.read.parquet(f"{entry}/cities")
        aside = self.set_aside(spark)
        facts = self.unseen_facts(flat, aside)
        known = self.store.read(CITIES).select("city_id").unionByName(cities.select("city_id")).withColumn("known", F.lit(True))
        reasons = F.when(F.col("known").isNull(), F.array_append("reasons", F.lit(NO_CITY))).otherwise(F.col("reasons"))
        checked = facts.join(known, "city_id", "left").withColumn("reasons", reasons).drop("known")
        if not cities.isEmpty():  # their facts need not wait any longer
            waiting = aside.where(F.col("reasons") == F.array(F.lit(NO_CITY))).join(cities.select("city_id"), "city_id", "left_semi")
            checked = checked.unionByName(waiting.withColumn("reasons", F.array().cast("array<string>")))
        checked.select(*ASIDE_SCHEMA.names).write.mode("overwrite").parquet(f"{entry}/checked")
        rows = spark.read.schema(ASIDE_SCHEMA).parquet(f"{entry}/checked")
        fresh = F.monotonically_increasing_id() + self.store.take_keys(MEASUREMENTS, "measurement_id", rows) + 1
        keyed = rows.select(F.when(F.size("reasons") == 0, fresh).alias("measurement_id"), "*", F.lit(self.clock()).cast("timestamp").alias("created_at"))
        keyed.write.mode("overwrite").parquet(f"{entry}/facts")
        flat.unpersist()

    def apply(self, spark: SparkSession, entry: str, again: bool) -> None:
        """Add the entry's rows to the tables; ``again`` leaves out those that an earlier try has added."""
        cities, facts = spark.read.parquet(f"{entry}/cities"), spark.read.parquet(f"{entry}/facts").persist()
        added, aside = facts.where("measurement_id IS NOT NULL"), facts.where("measurement_id IS NULL").select(*ASIDE_SCHEMA.names)
        touched = added.select("city_id", "date").distinct()
        days = [r[0] for r in facts.select("date").distinct().collect()]
        new = C.conform(added, C.MEASUREMENT_RULES)
        if again:
            cities = cities.join(self.store.read(CITIES).select("city_id"), "city_id", "left_anti").checkpoint()
            new = new.join(self.store.read(MEASUREMENTS, days=days).select("measurement_id"), "measurement_id", "left_anti").checkpoint()
            aside = aside.join(self.set_aside(spark).where(F.col("date").isin(days)).select("date", *FACT_KEY), ["date", *FACT_KEY], "left_anti").checkpoint()
        if not cities.isEmpty():
            self.store.append(CITIES, cities)
        if not aside.isEmpty():
            aside.select(*ASIDE_SCHEMA.names).write.mode("append").partitionBy("date").parquet(f"{self.state}/aside")
        if not new.isEmpty():
            self.store.append(MEASUREMENTS, new)
        if not added.isEmpty():
            repair_summaries(self.store, added.agg(F.max("created_at")).first()[0], touched)
        facts.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, entry = batch.sparkSession, f"{self.state}/journal/batch={batch_id}"
        done, fs = folder(spark, f"{entry}/facts/_SUCCESS")
        planned = fs.exists(done)
        if not planned:
            self.plan(batch, entry)
        self.apply(spark, entry, again=planned)


def start_continuous_load(records: DataFrame, load: ContinuousLoad, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load topic records, read in arrival order, until the query is stopped; restarts go on where it stopped."""
    writer = records.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
