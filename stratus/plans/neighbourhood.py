"""Jobs that compare cities with the cities around them.

``*_SQL`` constants restate each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import neighbours as N
from stratus.plans.sql_common import OBSERVATIONS_CTE
from stratus.plans.topic import observations


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect temperatures: a city ten degrees off its usual difference to its neighbours."""
    return N.temperature_departures(observations(spark, tables_dir).checkpoint())


def rain_systems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when did connected rain begin, how far did it spread, and how much fell?"""
    return N.rain_systems(observations(spark, tables_dir).checkpoint())


#: Neighbouring cities by their distance, each pair of cities compared.
NEAR_CTE = """, position AS (
  SELECT city_id, radians(latitude) AS lat, radians(longitude) AS lon FROM obs WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY "timestamp" DESC) = 1),
near AS (
  SELECT a.city_id, b.city_id AS neighbour_id FROM position a JOIN position b ON a.city_id <> b.city_id
    AND 2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 200)
"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = OBSERVATIONS_CTE + NEAR_CTE + """, hourly AS (
  SELECT city_id, epoch_us("timestamp") // 3600000000 AS hour, avg(temperature_celsius) AS temperature FROM obs GROUP BY ALL),
compared AS (
  SELECT h.city_id, h.hour, any_value(h.temperature) AS temperature, count(*) AS neighbours,
    any_value(h.temperature) - median(o.temperature) AS difference
  FROM hourly h JOIN near n ON n.city_id = h.city_id JOIN hourly o ON o.city_id = n.neighbour_id AND o.hour = h.hour
  GROUP BY h.city_id, h.hour),
usual AS (SELECT city_id, median(difference) AS usual_difference FROM compared GROUP BY city_id)
SELECT city_id, make_timestamptz(hour * 3600000000) AS hour_start, temperature, neighbours, difference, usual_difference
FROM compared JOIN usual USING (city_id) WHERE abs(difference - usual_difference) >= 10 - 1e-9
"""
