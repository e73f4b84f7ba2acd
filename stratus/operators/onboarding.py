"""From place searches to polled locations: one location per place, none near another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import haversine_km
from stratus.operators.collection import lookup_candidates, resolve_candidates, validate_locations
from stratus.operators.neighbours import CUBE, EARTH_KM, in_cubes, with_adjoining_cubes

#: A location covers the places up to so many kilometres around it.
COVERED_KM = 10.0


def plain_decimal(number: Column) -> Column:
    """A double below ten million as decimal text without an exponent that reads back as the same number."""
    text = number.cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E-(\d+)$", group)
    return F.when(~text.contains("E"), text).otherwise(
        F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), part(4).cast("int") - 1), part(2), part(3)))


def near_pairs(centres: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Rows ``centre`` and ``place``, as structs, at most ``km`` apart; both inputs are in cubes of ``km`` edges."""
    around = with_adjoining_cubes(centres.select(*CUBE, F.struct(*[c for c in centres.columns if c not in CUBE]).alias("centre")))
    other = places.select(*CUBE, F.struct(*[c for c in places.columns if c not in CUBE]).alias("place"))
    apart = haversine_km("centre.latitude", "centre.longitude", "place.latitude", "place.longitude", EARTH_KM)
    return around.join(other, CUBE).where(apart <= km).select("centre", "place")


def uncovered(places: DataFrame, centres: DataFrame, km: float) -> DataFrame:
    """The ``places`` farther than ``km`` from all ``centres``."""
    near = near_pairs(centres, places, km).select("place.turn").distinct()
    return places.join(near, "turn", "left_anti").select(places.columns)


def spread_out(places: DataFrame, polled: DataFrame, km: float) -> DataFrame:
    """The places that are added when all are taken in order of ``turn``, each unless a polled or added one is near.

    A place is added once no earlier undecided one is near, and decides all around it. Each round only
    compares the earliest undecided place of every cube with the places around, so the work of a round grows
    with the number of places however crowded a cube is.
    """
    centres = in_cubes(polled.select("latitude", "longitude").distinct(), km)
    undecided = uncovered(in_cubes(places, km), centres, km).checkpoint()
    added = undecided.limit(0)
    while not undecided.isEmpty():
        fields = F.struct("turn", "latitude", "longitude")
        earliest = undecided.groupBy(*CUBE).agg(F.min(fields).alias("first")).select("first.*", *CUBE)
        waiting = near_pairs(earliest, undecided, km).where("place.turn < centre.turn").select("centre.turn").distinct()
        ready = earliest.join(waiting, "turn", "left_anti").select(undecided.columns).checkpoint()
        added = added.union(ready)
        undecided = uncovered(undecided, ready, km).checkpoint()
    return added.select("turn").checkpoint()


def onboard(lookups: DataFrame, locations: DataFrame, km: float = COVERED_KM) -> DataFrame:
    """What becomes of each search: ``lookup_id``, the chosen ``name``, ``lat`` and ``lon``, and ``outcome``.

    ``no_place`` has no usable candidate. The others are taken in order of request: ``covered`` lies within
    ``km`` of a valid polled location or of a place added before it, and ``added`` doesn't.
    """
    chosen = resolve_candidates(lookup_candidates(lookups)).select("lookup_id", "name", "lat", "lon")
    searches = lookups.select("lookup_id", F.struct("requested_at", "lookup_id").alias("turn")).join(chosen, "lookup_id", "left").checkpoint()
    usable = F.coalesce(F.col("name").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180), F.lit(False))
    # of searches that found one position only the first can be added
    places = searches.where(usable).groupBy(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).agg(F.min("turn").alias("turn"))
    polled = validate_locations(locations).where("valid").select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    added = spread_out(places.select("turn", "latitude", "longitude"), polled, km).withColumn("new", F.lit(True))
    outcome = F.when(~usable, "no_place").when(F.col("new"), "added").otherwise("covered")
    return searches.join(added, "turn", "left").select("lookup_id", "name", "lat", "lon", outcome.alias("outcome"))


def extended_locations(locations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``locations`` with a row for each added place, numbered above all old ones in the order of lookup_id."""
    added = outcomes.where("outcome = 'added'")
    last = locations.agg(F.coalesce(F.max("location_id"), F.lit(0)).alias("last"))
    lowest = added.agg(F.min("lookup_id").alias("lowest"))
    numbered = added.join(F.broadcast(last.join(F.broadcast(lowest))))  # one row
    location_id = F.col("last") + 1 + F.col("lookup_id") - F.col("lowest")
    new = numbered.select(location_id.alias("location_id"), "name", plain_decimal(F.col("lat")).alias("lat"), plain_decimal(F.col("lon")).alias("lon"))
    return locations.unionByName(new, allowMissingColumns=True)
