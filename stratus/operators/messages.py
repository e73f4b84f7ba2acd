"""Topic records: decoding, the usable/unusable split, lateness and topic health.

All operators take a DataFrame in the Kafka record layout (``topic, partition, offset, timestamp,
timestampType, key, value``) and work the same on batch and streaming input unless noted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import as_text, as_valid_text, is_json_object, local_date_of, parsed_payload, payload_field
from stratus.schemas import KNOWN_PAYLOAD_KEYS, PAYLOAD_FIELDS, PAYLOAD_SCHEMA

ORDER_COLUMNS = ["broker_time", "partition", "offset"]


def with_payload(records: DataFrame, keep: list, read: Collection[str] = PAYLOAD_FIELDS) -> DataFrame:
    """``keep`` columns plus the 14 payload columns of each record's value; those not in ``read`` are null.

    The parse runs inside a generator (``inline`` of a one-element array), which the optimizer
    never copies into filters or other projections, so each value is parsed exactly once however
    many fields and predicates read it. Fields of text that is not a whole JSON object are null.
    The parser passes over fields that are not read, which takes about half the time.
    """
    fields = T.StructType([f for f in PAYLOAD_SCHEMA.fields if f.name in read or f.name == "dt"])
    parsed = records.select(*keep, F.inline(F.array(parsed_payload(as_text("value"), fields))))
    kept = [n for n in parsed.columns if n not in PAYLOAD_FIELDS]
    value = lambda f: payload_field(f.name, f.dataType) if f.name in fields.names else F.lit(None).cast(f.dataType)
    return parsed.select(*kept, *[value(f).alias(f.name) for f in PAYLOAD_SCHEMA.fields])


def decode(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset"), read: Collection[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Parse each record's value against the payload schema and lift the 14 fields to columns.

    ``keep`` names record columns copied in front of the payload columns; ``broker_time`` stands
    for the record's ``timestamp``. Bad JSON gives nulls, a mistyped field is null on its own.
    Payload fields that are not in ``read`` stay null.
    """
    kept = [F.col("timestamp").alias("broker_time") if k == "broker_time" else F.col(k) for k in keep]
    return with_payload(messages, kept, read)


def is_usable() -> Column:
    """A decoded record can become an observation when its city id and observation time are set."""
    return F.col("id").isNotNull() & F.col("dt").isNotNull()


def unusable_reason(value: Column, text: Column) -> Column:
    """Why a record with no usable id or time cannot become an observation."""
    return (
        F.when(value.isNull(), F.lit("no_value"))
        .when(~is_json_object(text), F.lit("not_json_object"))
        .otherwise(F.lit("no_id_or_time"))
    )


def split_records(messages: DataFrame) -> DataFrame:
    """Every record once, decoded, with ``usable`` and, for unusable ones, ``reason`` and ``raw_text``."""
    kept = ["topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "value"]
    flagged = with_payload(messages, kept).withColumn("usable", is_usable())
    text = F.when(~F.col("usable"), as_valid_text("value"))
    return flagged.withColumn("raw_text", text).withColumn(
        "reason", F.when(~F.col("usable"), unusable_reason(F.col("value"), F.col("raw_text")))
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Records that cannot become observations, each with a reason and its text."""
    split = split_records(messages)
    return split.where(~F.col("usable")).select("partition", "offset", "broker_time", "reason", "raw_text")


def arrival_ranges(records: DataFrame) -> DataFrame:
    """The records with ``_range``, the number of their slice of the arrival order, in slices of about equal size."""
    return records.repartitionByRange(*ORDER_COLUMNS).withColumn("_range", F.spark_partition_id()).checkpoint()


def mark_late(records: DataFrame, lateness_seconds: int = 600, usable: Column | None = None) -> DataFrame:
    """Flag records that a stream with ``lateness_seconds`` of allowed lateness may drop.

    Records are taken in arrival order (broker time, partition, offset); only usable ones (all,
    unless ``usable`` is given) count. For each, ``max_seen_dt`` is the largest ``dt`` among the
    usable records before it; a usable record is late when ``dt <= max_seen_dt - lateness``.

    The records are dealt into ranges of arrival order, whose borders Spark samples so that all hold
    about as many, however crowded a minute is. A running maximum within each range and the maxima of
    the ranges before it give the result.
    """
    ok = F.lit(True) if usable is None else usable
    ranges = arrival_ranges(records).withColumn("_dt", F.when(ok, F.col("dt")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    prior = ranges.groupBy("_range").agg(F.max("_dt").alias("_max")).select("_range", F.max("_max").over(before).alias("_prior"))
    running = F.max("_dt").over(Window.partitionBy("_range").orderBy(*ORDER_COLUMNS).rowsBetween(Window.unboundedPreceding, -1))
    seen = ranges.withColumn("_running", running).join(prior, "_range").withColumn("max_seen_dt", F.greatest("_prior", "_running"))
    late = F.coalesce(ok & (F.col("dt") <= F.col("max_seen_dt") - F.lit(lateness_seconds)), F.lit(False))
    return seen.drop("_range", "_dt", "_running", "_prior").withColumn(
        "is_late", late).withColumn("lag_seconds", (F.col("max_seen_dt") - F.col("dt")).cast("long"))


def late_messages(messages: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Usable records that arrive too late for a stream with the given allowed lateness."""
    usable = decode(messages, keep=("broker_time", "partition", "offset")).where(is_usable())
    marked = mark_late(usable.select(*ORDER_COLUMNS, "id", "dt"), lateness_seconds)
    return marked.where("is_late").select(
        "partition",
        "offset",
        F.col("id").alias("city_id"),
        F.timestamp_seconds("dt").alias("timestamp"),
        "broker_time",
        "lag_seconds",
    )


def data_quality_daily(messages: DataFrame, lateness_seconds: int = 600, tz: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """Per local day of broker time: records, repeats, unusable, usable, distinct observations, late."""
    split = split_records(messages).select("topic", "partition", "offset", "broker_time", "usable", "id", "dt")
    rows = mark_late(split, lateness_seconds, usable=F.col("usable")).withColumn("date", local_date_of("broker_time", tz))
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        (F.count(F.lit(1)) - F.count_distinct("topic", "partition", "offset")).alias("repeated_records"),
        F.count(F.when(~F.col("usable"), 1)).alias("unusable"),
        F.count(F.when(F.col("usable"), 1)).alias("usable"),
        F.count_distinct(F.when(F.col("usable"), F.struct("id", "dt"))).alias("observations"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    )


def unknown_payload_fields(messages: DataFrame) -> DataFrame:
    """Payload keys outside the fixed schema (top level, and inside ``rain``), with counts and first sight."""
    text = as_valid_text("value")
    objs = messages.select(F.col("timestamp").alias("broker_time"), text.alias("_t")).withColumn(
        "_keys", F.json_object_keys("_t")
    ).where(F.col("_keys").isNotNull())
    top = objs.select("broker_time", F.explode("_keys").alias("field")).where(
        ~F.col("field").isin(*KNOWN_PAYLOAD_KEYS)
    )
    rain = objs.select(
        "broker_time", F.explode(F.json_object_keys(F.get_json_object("_t", "$.rain"))).alias("_k")
    ).where(F.col("_k") != "1h").select("broker_time", F.concat(F.lit("rain."), F.col("_k")).alias("field"))
    return top.unionByName(rain).groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("broker_time").alias("first_seen")
    )
