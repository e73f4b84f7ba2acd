"""The daily batch tables: city candidates, fact rows and the per-city daily summary.

``daily_tables`` is the job a scheduler runs once a day: it reads one local day from the lake and
defines three lazy results over that one scan. The other jobs compute the same tables over every
day of the topic.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import observations as O
from stratus.operators import summaries as S
from stratus.plans.sql_common import OBSERVATIONS_CTE, daily_summary_select
from stratus.plans.topic import observations
from stratus.schemas import FACT_COLUMNS
from stratus.session import scratch_path
from stratus.sources import lake
from stratus.sources.tables import read_snapshot

# The run time the stamped summary carries when a job is rerun for comparison.
STAMP_TIME = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=7)))


class DailyTables(NamedTuple):
    cities: DataFrame
    measurements: DataFrame
    summary: DataFrame


def build_daily_tables(day_obs: DataFrame) -> DailyTables:
    """City candidates, facts and summary of one day's observations (three lazy plans, one scan)."""
    return DailyTables(
        cities=O.city_candidates(day_obs, by_date=True),
        measurements=O.measurements(day_obs),
        summary=S.daily_summary(day_obs),
    )


def latest_day(obs: DataFrame) -> str | None:
    """The newest local day present, the day an end-of-day run would load."""
    return obs.agg(F.max("date")).first()[0]


def daily_tables_for(spark: SparkSession, lake_path: str, day: str) -> DailyTables:
    """The daily job: read local day ``day`` from the lake and build its three tables."""
    return build_daily_tables(lake.read_day(spark, lake_path, day))


def daily_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the newest day of the topic's observations in a lake, then runs the daily job for that day.

    Returns the summary; the candidates and facts are built from the same scan.
    """
    obs, path = observations(spark, tables_dir), scratch_path(spark, "lake")
    day = latest_day(obs) or "0000-00-00"
    lake.write_lake(obs.where(F.col("date") == F.lit(day)), path)
    return daily_tables_for(spark, path, day).summary


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary of every city and local day."""
    return S.daily_summary(observations(spark, tables_dir))


def daily_city_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.city_candidates(observations(spark, tables_dir), by_date=True)


def daily_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.measurements(observations(spark, tables_dir))


def daily_summary_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_summary_stamped(observations(spark, tables_dir), STAMP_TIME)


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.newest_first(O.measurements(observations(spark, tables_dir)))


def new_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = read_snapshot(spark, tables_dir, "served_cities")
    return O.new_cities(O.city_candidates(observations(spark, tables_dir), by_date=False), stored)


_FACTS = ", ".join(f'"{c}"' if c == "timestamp" else c for c in FACT_COLUMNS)

DAILY_SUMMARY_SQL = OBSERVATIONS_CTE + daily_summary_select("obs")

DAILY_TABLES_SQL = OBSERVATIONS_CTE + daily_summary_select("(SELECT * FROM obs WHERE date = (SELECT max(date) FROM obs))")

DAILY_CITY_CANDIDATES_SQL = OBSERVATIONS_CTE + "SELECT DISTINCT date, city_id, city_name, latitude, longitude FROM obs"

DAILY_MEASUREMENTS_SQL = OBSERVATIONS_CTE + f"SELECT {_FACTS}, date FROM obs"

DAILY_SUMMARY_STAMPED_SQL = (
    OBSERVATIONS_CTE
    + "SELECT *, TIMESTAMPTZ '2026-04-01 00:00:00+07' AS date FROM ("
    + daily_summary_select("obs")
    + ")"
)

NEW_CITIES_SQL = (
    OBSERVATIONS_CTE
    + "SELECT DISTINCT city_id, city_name, latitude, longitude FROM obs "
    + "WHERE city_id NOT IN (SELECT city_id FROM served_cities)"
)

NEWEST_FIRST_SQL = OBSERVATIONS_CTE + f'SELECT {_FACTS}, date FROM obs ORDER BY "timestamp" DESC NULLS LAST'
