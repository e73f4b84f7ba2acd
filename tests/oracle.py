"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _micros(dtype, c):
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    return c


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [_micros(f.dataType, F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields]
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    return names, rows


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _canonical_json(v):
    if v is None:
        return None
    text = bytes.fromhex(v).decode("utf-8") if isinstance(v, str) and not v.lstrip().startswith("{") else v
    return json.dumps(_numbers_as_float(json.loads(text)), sort_keys=True)


def _numbers_as_float(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_numbers_as_float(x) for x in v]
    return {k: _numbers_as_float(x) for k, x in v.items()}


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False, json_cols: tuple = ()) -> int:
    names, expected = duckdb_rows(sql, tables_dir)
    got = spark_rows(df)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    idx = [names.index(c) for c in json_cols]
    if idx:

        def fix(r):
            return tuple(_canonical_json(x) if i in idx else x for i, x in enumerate(r))

        got, expected = [fix(r) for r in got], [fix(r) for r in expected]
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} duckdb {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    bad = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(got)
