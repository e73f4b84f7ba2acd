"""The whole flow in one run: recorded polls, the topic, the lake, and the served tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.collection import recorded_topic
from stratus.plans import loads
from stratus.session import scratch_path
from stratus.sources import lake
from stratus.sources.replay import state_partitions, topic_stream, write_in_order
from stratus.sources.store import AGGREGATES, ParquetTables
from stratus.sources.tables import read_snapshot
from stratus.streaming.ingest import start_ingest

TOPIC = "weather_obs"


def ingest_recording(records: DataFrame, lake_path: str) -> None:
    """Stream a complete recording into a lake without losing anything as late.

    A live stream has to guess how long to wait for stragglers. A recording has them all, so it is
    replayed in the order of observation times: the watermark then only passes times that are complete,
    and the state of the duplicate search stays as small as in the live ingest.
    """
    spark = records.sparkSession
    observed = F.expr("try_cast(get_json_object(cast(value AS string), '$.dt') AS bigint)")
    topic = scratch_path(spark, "recorded-topic")
    at_once = write_in_order(records, [observed, "timestamp", "offset"], topic, least_batches=4)
    with state_partitions(spark, at_once):
        run = start_ingest(topic_stream(spark, topic, at_once), lake_path, scratch_path(spark, "recording-checkpoint"), trigger={"availableNow": True})
    run.lake.awaitTermination()


def load_recording(store: ParquetTables, locations: DataFrame, fetches: DataFrame, load_time) -> list[loads.LoadReport]:
    """Publish the recorded answers, ingest them, and load all days of the lake: cities, facts, summaries."""
    spark = locations.sparkSession
    path = scratch_path(spark, "lake")
    ingest_recording(recorded_topic(locations, fetches, TOPIC).checkpoint(), path)
    obs = lake.read_lake(spark, path)
    return [loads.load_cities(store, obs), loads.load_facts(store, obs, load_time), loads.load_summaries(store, obs, load_time)]


def poll_to_served_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summaries after the recorded polls have gone through the whole flow."""
    store = loads.seed_store(spark, tables_dir, scratch_path(spark, "served"))
    load_recording(store, read_snapshot(spark, tables_dir, "poll_locations"), read_snapshot(spark, tables_dir, "fetch_responses"), loads.LOAD_TIME)
    return store.read(AGGREGATES)
