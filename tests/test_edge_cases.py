"""Edge cases of decoding, flattening, filling, dedup and lateness on hand-built records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import UTC, payload, topic
from stratus.operators import messages as M
from stratus.operators import observations as O


def test_rounding_of_temperatures_and_coordinates(spark):
    rows = O.usable_observations(topic(spark, [
        payload(1, temp=300.65), payload(2, temp=273.65), payload(3, temp=272.65), payload(4, temp=255.65),
    ])).orderBy("city_id").collect()
    assert [r.temperature_celsius for r in rows] == [28.0, 1.0, -1.0, -17.0]
    assert rows[0].latitude == 16.46 and rows[0].longitude == 107.59


def test_coordinate_ties_round_half_away_from_zero(spark):
    recs = [payload(i + 1, coord=False) for i in range(3)]
    for p, (lat, lon) in zip(recs, [(10.125, -10.125), (1.005, 1.005), (-1.005, 0.0)]):
        p["coord"] = {"lon": lon, "lat": lat}
    rows = O.usable_observations(topic(spark, recs)).orderBy("city_id").collect()
    assert [(r.latitude, r.longitude) for r in rows] == [(10.13, -10.13), (1.01, 1.01), (-1.01, 0.0)]


def test_missing_parts_and_empty_conditions(spark):
    rows = O.fill_defaults(O.usable_observations(topic(spark, [
        payload(1, coord=False), payload(2, weather=[]), payload(3, main=False),
        payload(4, weather=[{"main": "Rain", "description": "a"}, {"main": "Snow", "description": "b"}]),
    ]))).orderBy("city_id").collect()
    assert rows[0].latitude is None and rows[0].longitude is None
    assert rows[1].weather_condition == "Unknown" and rows[1].weather_description is None
    assert rows[2].temperature_celsius == 0.0 and rows[2].humidity_percent == 0
    assert rows[2].feels_like_celsius is None and rows[2].pressure_hpa is None
    assert rows[3].weather_condition == "Rain"


def test_wrong_type_nulls_only_that_field(spark):
    rows = O.usable_observations(topic(spark, [payload(1, humidity="x"), payload(2, humidity=1.5)])).collect()
    for r in rows:
        assert r.humidity_percent is None and r.temperature_celsius == 28.0 and r.pressure_hpa == 1009


def test_unusable_records_and_reasons(spark):
    # Made-up broken values: words, empty text, arrays, truncated JSON, bad bytes, no id.
    recs = ["nope", "", "[1,2,3]", "{}", '{"id": 1, "dt": 5', None, b"\xff\xfe{}", payload(None), "null"]
    df = topic(spark, [(r, i) for i, r in enumerate(recs)])
    reasons = {r.offset: r.reason for r in M.quarantine(df).collect()}
    assert reasons == {0: "not_json_object", 1: "not_json_object", 2: "not_json_object", 3: "no_id_or_time",
                       4: "not_json_object", 5: "no_value", 6: "not_json_object", 7: "no_id_or_time",
                       8: "not_json_object"}
    assert O.usable_observations(df).count() == 0


def test_truncated_json_yields_no_partial_fields(spark):
    text = json.dumps(payload(1))[:-40]
    row = M.decode(topic(spark, [text])).collect()[0]
    assert row.id is None and row.coord is None and row.dt is None


def test_local_midnight_and_fractional_offset(spark):
    rows = O.usable_observations(topic(spark, [
        payload(1, dt_s=1704128399), payload(2, dt_s=1704128400, timezone=19800),
    ]), with_hour=True).orderBy("city_id").collect()
    assert (rows[0].date, rows[0].hour) == ("2024-01-01", "23")
    assert (rows[1].date, rows[1].hour) == ("2024-01-02", "00")
    assert rows[1].timezone_hours == 5.5


def test_repeated_poll_keeps_first_arrival(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    recs = [
        (payload(1, name="Late copy"), 5, 0, t0 + dt.timedelta(minutes=5)),
        (payload(1, name="First"), 9, 1, t0),
        (payload(1, name="Same time, higher partition"), 1, 2, t0),
    ]
    out = O.observations(topic(spark, recs)).collect()
    assert len(out) == 1 and out[0].city_name == "First"
    again = O.deduplicate(O.observations(topic(spark, recs)))
    assert again.count() == 1


def test_fill_replaces_nan(spark):
    df = spark.createDataFrame([(1, float("nan"), None)], "city_id int, rain_1h_mm double, weather_condition string")
    r = O.fill_defaults(df, {"rain_1h_mm": 0.0, "weather_condition": "Unknown"}).collect()[0]
    assert r.rain_1h_mm == 0.0 and r.weather_condition == "Unknown"


def test_late_marking_uses_prior_records_only(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    base = 1704100000
    recs = [
        (payload(1, dt_s=base + 3600), 0, 0, t0),
        (payload(2, dt_s=base + 3000), 1, 0, t0 + dt.timedelta(seconds=1)),
        (payload(3, dt_s=base + 2999), 2, 0, t0 + dt.timedelta(seconds=2)),
        (payload(4, dt_s=base + 2998), 3, 0, t0 + dt.timedelta(days=1)),
    ]
    late = {r.city_id: r.lag_seconds for r in M.late_messages(topic(spark, recs)).collect()}
    assert late == {2: 600, 3: 601, 4: 602}


def test_unknown_fields_are_reported(spark):
    recs = [payload(1, snow={"1h": 1.0}), payload(2, rain=None, extra=None)]
    recs[1]["rain"] = {"3h": 2.0}
    got = {r.field: r.records for r in M.unknown_payload_fields(topic(spark, recs)).collect()}
    assert got == {"snow": 1, "rain.3h": 1, "extra": 1}


def test_daily_summary_laws(spark, sf001):
    from stratus.operators import summaries as S
    from stratus.plans.topic import observations

    obs = observations(spark, sf001)
    s = S.daily_summary(obs)
    bad = s.where(
        (F.col("min_temperature") > F.col("avg_temperature")) | (F.col("avg_temperature") > F.col("max_temperature"))
        | (F.col("min_wind_speed") > F.col("avg_wind_speed")) | (F.col("avg_wind_speed") > F.col("max_wind_speed"))
    )
    assert bad.count() == 0
    assert s.agg(F.sum("measurement_count")).first()[0] == obs.count()


def test_only_strict_json_documents_are_read(spark):
    # Made-up broken values around a good record.
    good = json.dumps(payload(1))
    broken = [good + " and more", good + good, good + "," + good, good + "] x", good + "} x", good.replace('"', "'"), good + ' , "x": 1']
    df = topic(spark, [(t, i) for i, t in enumerate([*broken, f" {good}\n"])])
    assert {r.offset: r.reason for r in M.quarantine(df).collect()} == {i: "not_json_object" for i in range(len(broken))}
    assert [r.offset for r in M.decode(df).where("name is not null or id is not null").collect()] == [len(broken)]


def test_values_of_another_json_type_are_null(spark):
    # Made-up mistyped fields: text for a number, numbers and an object for text.
    weather = [{"id": 1, "main": 5, "description": "123", "icon": None}]
    records = [payload(1, name=123, temp="NaN", weather=weather, base={"a": 1}), payload(2, name="123", sys={"country": True, "type": 1})]
    first, second = M.decode(topic(spark, records)).orderBy("offset").collect()
    assert (first.id, first.name, first.base, first.main.temp, first.main.pressure) == (1, None, None, None, 1009)
    assert tuple(first.weather[0]) == (1, None, "123", None)
    assert (second.name, second.sys.country, second.sys.type) == ("123", None, 1)


def test_text_that_looks_like_another_type_is_told_from_it(spark):
    texts = ["12", "-1.5e3", "true", "false", "{}", "[1]", "", "null", "03d", "6th of October City"]
    others = [12, -1500.0, True, False, {}, [1], None]
    weather = lambda x: [{"id": 1, "main": "Rain", "description": "rain"}, {"id": 2, "main": x, "description": x}]
    recs = [payload(name=x, weather=weather(x), sys={"country": x}) for x in [*texts, *others]]
    rows = M.decode(topic(spark, recs), keep=("offset",)).orderBy("offset").collect()
    want = [*texts, *[None] * len(others)]
    assert [r.name for r in rows] == [r.weather[1].main for r in rows] == [r.sys.country for r in rows] == want
    assert all(r.id == 7 and r.weather[0].main == "Rain" for r in rows)
