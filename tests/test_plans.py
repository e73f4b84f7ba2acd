"""Physical plans have the shape the design relies on."""

import os

from stratus.operators import summaries as S
from stratus.plans import daily
from stratus.plans.topic import messages, observations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_has_no_global_sort_and_prunes_columns(spark, sf001):
    plan = _plan(daily.daily_summary(spark, sf001))
    assert "rangepartitioning" not in plan
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp,value:binary>" in plan


def test_each_value_is_parsed_once(spark, sf001):
    plan = _plan(observations(spark, sf001))
    assert plan.count("from_json(") == 1


def test_summary_is_a_partial_then_final_aggregate(spark, sf001):
    plan = _plan(S.daily_summary(observations(spark, sf001)))
    assert plan.count("HashAggregate") >= 2
    assert messages(spark, sf001).columns[0] == "topic"
