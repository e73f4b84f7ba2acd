"""Results do not depend on ANSI mode or on the session time zone."""

from stratus.operators import summaries as S
from stratus.plans import reports
from stratus.plans.topic import observations


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_same_results_without_ansi_and_in_utc(spark, odd):
    def run():
        obs = observations(spark, odd)
        return _rows(S.daily_summary(obs)), _rows(obs), _rows(reports.hourly_city_profile(spark, odd))

    base = run()
    old_ansi, old_tz = spark.conf.get("spark.sql.ansi.enabled"), spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert run() == base
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        summary, _, profile = run()
        assert summary == base[0] and profile == base[2]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_tz)
