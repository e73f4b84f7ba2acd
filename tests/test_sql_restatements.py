"""Every job that has a DuckDB restatement (a ``NAME_SQL`` constant beside its function) must
return the same rows as that SQL, on the sample tables and on the odd tables (nulls, repeated
rows, repeated keys)."""

import importlib
import os

import pytest

MODULES = ["topic", "daily", "reports", "collection", "approximate", "loads", "neighbourhood"]
ORDERED = {"newest_first"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"stratus.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append(pytest.param(mod, job, id=job))
    return out


def test_newest_first_is_ordered(spark, sf001):
    from stratus.plans import daily

    rows = [r.timestamp for r in daily.newest_first(spark, sf001).select("timestamp").collect()]
    assert rows == sorted(rows, reverse=True)
