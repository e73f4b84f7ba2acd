"""Reading stored tables: Parquet snapshots by name, the Kafka topic, and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               fail_on_data_loss: bool = False, options: dict | None = None) -> DataFrame:
    """Stream one Kafka topic; ``starting`` applies only to a query's very first start.

    Needs Spark's Kafka connector on the classpath; the frame has the Kafka record layout.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A whole JDBC table, read in parallel ranges of ``partition_column`` when one is given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)
