"""The served tables (cities, facts, daily summaries) as Parquet tables in one folder.

Layouts are chosen for the daily load: facts are partitioned by the local day of their
observation time, so checking which facts are already stored reads only the loaded days
(an explicit filter on the loaded days); summaries are partitioned by ``aggregate_date``, so
replacing a day is a dynamic partition overwrite that leaves every other day's files alone.
Every write goes through Spark's commit protocol, so a failed write leaves no visible files.

:class:`JdbcTables` offers the same operations on a database reached over JDBC.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import DEFAULT_TZ, local_date_of
from stratus.schemas import AGGREGATES_TABLE_SCHEMA, CITIES_TABLE_SCHEMA, MEASUREMENTS_TABLE_SCHEMA
from stratus.sources.tables import read_jdbc

CITIES = "cities"
MEASUREMENTS = "weather_measurements"
AGGREGATES = "weather_daily_aggregates"

SCHEMAS = {CITIES: CITIES_TABLE_SCHEMA, MEASUREMENTS: MEASUREMENTS_TABLE_SCHEMA, AGGREGATES: AGGREGATES_TABLE_SCHEMA}
LAYOUT = {CITIES: None, MEASUREMENTS: "date", AGGREGATES: "aggregate_date"}
MAX_RECORDS_PER_FILE = 5_000_000


#: Bits of a surrogate key that number the rows of one partition.
ROW_BITS = 33


def folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def day_range(first: str, last: str, tz: str) -> tuple[int, int]:
    """Epoch seconds at which local day ``first`` begins and local day ``last`` ends in ``tz``."""
    midnight = lambda day: int(dt.datetime.combine(day, dt.time(), ZoneInfo(tz)).timestamp())
    return midnight(dt.date.fromisoformat(first)), midnight(dt.date.fromisoformat(last) + dt.timedelta(days=1))


class ParquetTables:
    """The three served tables under ``root``; ``tz`` defines the facts' day partitions."""

    def __init__(self, spark: SparkSession, root: str, tz: str = DEFAULT_TZ):
        self.spark, self.root, self.tz = spark, root.rstrip("/"), tz

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _layout_schema(self, name: str) -> T.StructType:
        schema = SCHEMAS[name]
        if name == MEASUREMENTS:
            return T.StructType(schema.fields + [T.StructField("date", T.StringType())])
        return schema

    def read(self, name: str, with_layout: bool = False, days: list[str] | None = None) -> DataFrame:
        """A table with its declared column types; ``with_layout`` keeps the facts' ``date``;
        ``days`` reads only those day partitions of the facts."""
        df = self.spark.read.schema(self._layout_schema(name)).parquet(self.path(name))
        if days is not None and name == MEASUREMENTS:
            df = df.where(F.col("date").isin(days))
        cols = [f.name for f in SCHEMAS[name].fields] + (["date"] if with_layout and name == MEASUREMENTS else [])
        return df.select(*cols)

    def _with_layout(self, name: str, df: DataFrame) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]
        out = df.select(*cols)
        if name == MEASUREMENTS:
            out = out.withColumn("date", local_date_of("timestamp", self.tz))
        return out

    def _writer(self, name: str, df: DataFrame):
        """Summaries are clustered by day (one file per day: a day holds one row per city); facts are
        written as their tasks hold them, so a day's facts are spread over many tasks and files,
        each capped at ``MAX_RECORDS_PER_FILE`` rows."""
        part = LAYOUT[name]
        data = self._with_layout(name, df)
        if name == AGGREGATES:
            data = data.repartition(part)
        w = data.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        return w.partitionBy(part) if part else w

    def create(self, name: str, df: DataFrame) -> None:
        """Create (or wholly replace) a table from ``df``; its declared types are kept, its high-water mark isn't."""
        self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(name, df).mode("append").parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, days: list[str] | None = None) -> None:
        """Replace the partitions (days) that ``df`` has rows for; those of ``days`` without any become empty."""
        part = LAYOUT[name]
        self._writer(name, df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        if days:
            left = self.read(name).where(F.col(part).cast("string").isin(days)).select(F.col(part).cast("string")).distinct()
            written = df.select(F.col(part).cast("string")).distinct()
            for (day,) in left.exceptAll(written).collect():
                none = self.read(name).drop(part).limit(0)
                none.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={day}")

    def max_key(self, name: str, key: str) -> int:
        v = self.read(name).agg(F.max(key)).first()[0]
        return int(v) if v is not None else 0

    def take_keys(self, name: str, key: str, rows: DataFrame) -> int:
        """The largest key given out so far; what ``with_surrogate_key`` gives ``rows`` above it is then taken.

        The high-water mark is the name of an empty file in the table's folder, written before any row
        that bears such a key, so only the first call after the table's creation reads the key column.
        One load at a time may take keys.
        """
        marks, fs = folder(self.spark, f"{self.path(name)}/_keys")
        given = [int(st.getPath().getName()) for st in fs.listStatus(marks)] if fs.exists(marks) else []
        top = max(given) if given else self.max_key(name, key)
        taken = top + (rows.rdd.getNumPartitions() << ROW_BITS)
        fs.create(marks.suffix(f"/{taken}")).close()
        return top


class JdbcTables:
    """The served tables in a database over JDBC: appends through Spark's JDBC writer, the day
    replacement as one DELETE on a driver-side connection followed by an append, and a rebuild as a
    truncate that keeps the table's declared types, keys and defaults. Generated keys are left to
    the database.

    ``partitions`` above 1 reads a table in so many ranges of its key, between the smallest and largest
    stored one."""

    def __init__(self, spark: SparkSession, url: str, properties: dict, batch_size: int = 10000,
                 tz: str = DEFAULT_TZ, partitions: int = 1):
        self.spark, self.url, self.properties, self.batch_size, self.tz = spark, url, dict(properties), batch_size, tz
        self.partitions = partitions

    def _table(self, name: str) -> DataFrame:
        if self.partitions <= 1:
            return read_jdbc(self.spark, self.url, name, self.properties)
        key = SCHEMAS[name].fields[0].name
        lower, upper = read_jdbc(self.spark, self.url, f"(SELECT min({key}), max({key}) FROM {name}) AS ends", self.properties).first()
        if lower is None:
            return read_jdbc(self.spark, self.url, name, self.properties)
        return read_jdbc(self.spark, self.url, name, self.properties, key, int(lower), int(upper) + 1, self.partitions)

    def read(self, name: str, with_layout: bool = False, days: list[str] | None = None) -> DataFrame:
        """A whole table; for facts, ``days`` becomes a time range the database filters."""
        df = self._table(name)
        if name == MEASUREMENTS and (with_layout or days is not None):
            if days is not None:
                lo, hi = day_range(min(days), max(days), self.tz) if days else (0, 0)
                df = df.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(lo))) & (F.col("timestamp") < F.timestamp_seconds(F.lit(hi))))
            df = df.withColumn("date", local_date_of("timestamp", self.tz))
            if days is not None:
                df = df.where(F.col("date").isin(days))
        return df

    def _columns(self, name: str) -> list[str]:
        return [f.name for f in SCHEMAS[name].fields if f.name not in ("id", "measurement_id")]

    def append(self, name: str, df: DataFrame, with_keys: bool = False) -> None:
        """Add rows; the database generates their keys unless ``with_keys``."""
        columns = [f.name for f in SCHEMAS[name].fields] if with_keys else self._columns(name)
        df.select(*columns).write.option("batchsize", self.batch_size).jdbc(self.url, name, "append", self.properties)

    def create(self, name: str, df: DataFrame) -> None:
        """Empty the table, keeping its definition, then append ``df``."""
        df.select(*self._columns(name)).write.option("truncate", "true").option("batchsize", self.batch_size).jdbc(
            self.url, name, "overwrite", self.properties)

    def delete_days(self, name: str, column: str, days: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.prepareStatement(f"DELETE FROM {name} WHERE {column} = CAST(? AS DATE)")
            for d in days:
                stmt.setString(1, d)
                stmt.executeUpdate()
        finally:
            conn.close()

    def replace_partitions(self, name: str, df: DataFrame, days: list[str] | None = None) -> None:
        """Replace the summaries of ``days``, else of the days in ``df``; rows stored before keep their id."""
        column, top = LAYOUT[name], self.max_key(name, "id")
        if days is None:
            days = [r[0].isoformat() for r in df.select(column).distinct().collect()]
        self.delete_days(name, column, days)
        self.append(name, df.where(F.col("id") <= top), with_keys=True)
        self.append(name, df.where(F.col("id").isNull() | (F.col("id") > top)))

    def max_key(self, name: str, key: str) -> int:
        v = self.read(name).agg(F.max(key)).first()[0]
        return int(v) if v is not None else 0

    def take_keys(self, name: str, key: str, rows: DataFrame) -> int:
        """The largest stored key; the database itself gives new rows their keys."""
        return self.max_key(name, key)
