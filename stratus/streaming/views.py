"""Streaming views over the observation stream: hourly windows, sessions, and current conditions.

Each takes the deduplicated, filled, watermarked stream of :func:`observation_stream` and keeps its
state in Spark's state store, partitioned by city; state for a window or session is dropped once
the watermark passes it, so state size follows the number of open windows, not history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


#: The observation columns that windows and sessions read.
WINDOW_COLUMNS = ["city_id", "timestamp", "temperature_celsius", "rain_1h_mm"]
SESSION_COLUMNS = ["city_id", "timestamp"]


def hourly_windows(obs: DataFrame) -> DataFrame:
    """Tumbling one-hour windows per city (UTC-aligned), each appended once the watermark passes it."""
    w = obs.groupBy(F.window("timestamp", "1 hour").alias("w"), "city_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature_celsius").alias("avg_temperature"),
        F.sum("rain_1h_mm").alias("total_rainfall"),
    )
    return w.select(
        "city_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "observations",
        "avg_temperature", "total_rainfall",
    )


def city_sessions(obs: DataFrame, gap: str = "2 hours") -> DataFrame:
    """Sessions of continuous reporting per city, closed after ``gap`` without an observation."""
    s = obs.groupBy(F.session_window("timestamp", gap).alias("s"), "city_id").agg(F.count(F.lit(1)).alias("observations"))
    return s.select("city_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "observations")


CURRENT_COLUMNS = ["city_id", "city_name", "timestamp", "temperature_celsius", "feels_like_celsius",
                   "humidity_percent", "wind_speed_mps", "weather_condition", "weather_description"]


def latest_rows(df: DataFrame) -> DataFrame:
    """Each city's newest row among ``df`` (a grouped ``max_by``, combined map-side)."""
    values = [c for c in CURRENT_COLUMNS if c != "city_id"]
    agg = df.groupBy("city_id").agg(F.max_by(F.struct(*values), F.col("timestamp")).alias("_l"))
    return agg.select("city_id", *[F.col(f"_l.{c}").alias(c) for c in values])


class CurrentConditionsTable:
    """A table of each city's latest observation, upserted by every micro-batch.

    Each batch writes a full new version of the (one row per city) table under
    ``<root>/batch=<id>``, merged from the previous version and the batch's newest rows; a row
    replaces the stored one only when it is newer. A retried batch rewrites the same version, so
    the table is exactly-once; readers take the newest complete version.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _versions(self, spark) -> list[int]:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read(self, spark) -> DataFrame | None:
        versions = self._versions(spark)
        if not versions:
            return None
        return spark.read.parquet(f"{self.root}/batch={versions[-1]}").select(*CURRENT_COLUMNS)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_rows(batch.select(*CURRENT_COLUMNS))
        previous = [v for v in self._versions(spark) if v < batch_id]
        if previous:
            stored = spark.read.parquet(f"{self.root}/batch={previous[-1]}").select(*CURRENT_COLUMNS)
            merged = latest_rows(stored.unionByName(fresh))
        else:
            merged = fresh
        merged.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")


def start_current_conditions(obs: DataFrame, table: CurrentConditionsTable, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    w = obs.writeStream.foreachBatch(table.upsert).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a streaming result to Parquet; windows and sessions are written once, when final."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
