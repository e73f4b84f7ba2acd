"""Cities near one another, and readings that disagree with those around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import haversine_km
from stratus.operators.observations import latest_per_city

EARTH_KM = 6371.0
CUBE = ["x", "y", "z"]
#: Room for rounding in a distance or difference.
SLACK = 1e-9


def hour_of(ts: str) -> Column:
    """Whole UTC hours since 1970, whatever the session's time zone."""
    return F.floor(F.unix_seconds(ts) / 3600).alias("hour")


def city_positions(obs: DataFrame) -> DataFrame:
    """``city_id``, ``latitude`` and ``longitude`` of each city's latest row that has both."""
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return latest_per_city(obs, ["city_id", "latitude", "longitude", "timestamp"], both).drop("timestamp")


def in_cubes(places: DataFrame, km: float) -> DataFrame:
    """``places`` with the cube of ``km`` edges, ``x``, ``y`` and ``z``, that holds each position."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return places.select("*", *[F.floor(v * (EARTH_KM / km)).alias(axis) for axis, v in zip(CUBE, along)])


def with_adjoining_cubes(placed: DataFrame) -> DataFrame:
    """Each row 27 times: in its own cube and in all that touch it."""
    steps = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
    for axis in CUBE:
        placed = placed.withColumn("step", steps).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    return placed


def neighbours(cities: DataFrame, km: float) -> DataFrame:
    """All pairs ``city_id``, ``neighbour_id`` of different cities at most ``km`` apart, in both directions.

    Positions are points in space, cut into cubes with edges of ``km``: a straight line is shorter than
    the arc over it, so all neighbours lie in the 27 cubes around a city's own. A join on the cube finds
    them, at the date line and the poles as anywhere else, and the distance decides.
    """
    placed = in_cubes(cities.select("city_id", "latitude", "longitude"), km)
    around = with_adjoining_cubes(placed)
    other = placed.select(*CUBE, F.col("city_id").alias("neighbour_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = haversine_km("latitude", "longitude", "lat", "lon", EARTH_KM) <= km
    return around.join(other, CUBE).where((F.col("city_id") != F.col("neighbour_id")) & near).select("city_id", "neighbour_id")


def temperature_departures(obs: DataFrame, km: float = 200.0, degrees: float = 10.0) -> DataFrame:
    """Hours in which a city departs by ``degrees`` from its usual difference to the cities around it.

    A city's hour is compared with the median of its neighbours' hourly means, and that difference with
    the city's own median over all its hours, since a hill town is always cooler than the plain.
    """
    hourly = obs.groupBy("city_id", hour_of("timestamp")).agg(F.avg("temperature_celsius").alias("temperature"))
    theirs = hourly.select(F.col("city_id").alias("neighbour_id"), "hour", F.col("temperature").alias("near"))
    around = neighbours(city_positions(obs), km).join(theirs, "neighbour_id").groupBy("city_id", "hour").agg(
        F.count(F.lit(1)).alias("neighbours"), F.median("near").alias("typical"))
    compared = hourly.join(around, ["city_id", "hour"]).withColumn("difference", F.col("temperature") - F.col("typical"))
    usual = compared.groupBy("city_id").agg(F.median("difference").alias("usual_difference"))
    far = F.abs(F.col("difference") - F.col("usual_difference")) >= degrees - SLACK
    return compared.join(usual, "city_id").where(far).select(
        "city_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "temperature", "neighbours", "difference", "usual_difference")


def rain_systems(obs: DataFrame, km: float = 200.0) -> DataFrame:
    """Rain at neighbouring cities in adjoining hours, joined into systems however long the chain.

    A wet hour is one in which a city's latest reading reports rain. Its number counts hours first and
    then cities, so the smallest number of a system names its first hour and the first city in it.
    """
    cities = city_positions(obs).checkpoint()
    latest = obs.join(cities.select("city_id"), "city_id", "left_semi").groupBy("city_id", hour_of("timestamp")).agg(
        F.max_by("rain_1h_mm", "timestamp").alias("rain"))
    number = F.shiftleft("hour", 32) + F.col("city_id").cast("long") + F.lit(1 << 31)
    wet = latest.where("rain > 0").withColumn("node", number).checkpoint()
    itself = cities.select("city_id", F.col("city_id").alias("neighbour_id"))
    near = neighbours(cities, km).unionByName(itself)
    reached = wet.select("city_id", "hour", F.col("node").alias("a")).join(near, "city_id").select(
        F.col("neighbour_id").alias("city_id"), F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"), "a")
    links = reached.join(wet.select("city_id", "hour", F.col("node").alias("b")), ["city_id", "hour"]).select("a", "b")
    systems = wet.join(connected(links), "node").groupBy("root").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count_distinct("city_id").alias("cities"),
        F.count(F.lit(1)).alias("wet_hours"), F.sum("rain").alias("rainfall"))
    start = lambda hour: F.timestamp_seconds(F.col(hour) * 3600)
    return systems.select(
        (F.col("root") - F.shiftleft("first", 32) - F.lit(1 << 31)).cast("int").alias("first_city_id"),
        start("first").alias("start_hour"), start("last").alias("end_hour"), "cities", "wet_hours", "rainfall")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for links ``a``-``b`` given in both directions.

    Each round hands every node the smallest root next to it and then follows that root's own root, so a
    chain takes about as many rounds as the logarithm of its length.
    """
    links = links.checkpoint()
    roots = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")).checkpoint()
    while True:
        beside = links.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("low"))
        lower = roots.join(beside, "node").select("node", "root", F.least("root", "low").alias("low")).checkpoint()
        beyond = lower.select(F.col("node").alias("low"), F.col("low").alias("next"))
        moved = lower.join(beyond, "low").select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved")).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots
