"""Table contracts: the stored tables' rules, applied to DataFrames before a write.

A database rejects a whole write for one bad row; these operators instead report every rule a
row breaks, so accepted rows load and rejected rows are set aside with their reasons. Decimal
checks round half up to the declared scale first (``try_cast``), as the stored column would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    required: bool = False
    decimal: tuple[int, int] | None = None
    max_chars: int | None = None
    integer: bool = False


# The stored fact table, in column order (generated key and load time excluded).
MEASUREMENT_RULES = [
    Rule("city_id", required=True),
    Rule("timestamp", required=True),
    Rule("temperature_celsius", required=True, decimal=(4, 1)),
    Rule("feels_like_celsius", required=True, decimal=(4, 1)),
    Rule("temp_min_celsius", required=True, decimal=(4, 1)),
    Rule("temp_max_celsius", required=True, decimal=(4, 1)),
    Rule("pressure_hpa", required=True),
    Rule("humidity_percent", required=True),
    Rule("wind_speed_mps", required=True, decimal=(5, 2)),
    Rule("wind_direction_deg"),
    Rule("wind_gust_mps", decimal=(5, 2)),
    Rule("rain_1h_mm", decimal=(5, 2)),
    Rule("cloud_coverage_percent", required=True),
    Rule("weather_condition", required=True, max_chars=50),
    Rule("weather_description", required=True, max_chars=100),
    Rule("sunrise_time"),
    Rule("sunset_time"),
]

# The stored daily summary table, in column order.
SUMMARY_RULES = (
    [Rule("city_id", required=True), Rule("aggregate_date", required=True)]
    + [Rule(c, required=True, decimal=(4, 1)) for c in (
        "avg_temperature", "max_temperature", "min_temperature", "avg_feels_like", "max_feels_like", "min_feels_like")]
    + [Rule(c, required=True, decimal=(8, 2)) for c in ("avg_pressure", "max_pressure", "min_pressure")]
    + [Rule(c, required=True, decimal=(5, 2)) for c in (
        "avg_humidity", "max_humidity", "min_humidity", "avg_wind_speed", "max_wind_speed", "min_wind_speed")]
    + [Rule("max_wind_gust", decimal=(5, 2)), Rule("total_rainfall", decimal=(8, 2)),
       Rule("measurement_count", required=True, integer=True)]
)

# The stored city table.
CITY_RULES = [
    Rule("city_id", required=True),
    Rule("city_name", required=True, max_chars=100),
    Rule("latitude", required=True, decimal=(9, 6)),
    Rule("longitude", required=True, decimal=(9, 6)),
]


def overflows(rule: Rule) -> Column | None:
    c = F.col(rule.column)
    if rule.decimal:
        return c.isNotNull() & c.try_cast(f"decimal({rule.decimal[0]},{rule.decimal[1]})").isNull()
    if rule.integer:
        return c.isNotNull() & c.try_cast("int").isNull()
    return None


def column_reasons(rule: Rule) -> list[Column]:
    """At most one reason per column: null, else overflow, else too long."""
    c = F.col(rule.column)
    out = []
    if rule.required:
        out.append((c.isNull(), f"null:{rule.column}"))
    o = overflows(rule)
    if o is not None:
        out.append((o, f"overflow:{rule.column}"))
    if rule.max_chars:
        out.append((F.char_length(c) > rule.max_chars, f"too_long:{rule.column}"))
    if not out:
        return []
    expr = None
    for cond, label in out:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return [expr]


def reasons_for(rules: list[Rule], extra: list[Column] | None = None, order: str = "column") -> Column:
    """An array of every broken rule, in the given order, nulls removed."""
    if order == "column":
        items = [r for rule in rules for r in column_reasons(rule)]
    else:
        items = []
        for kind in ("null", "too_long", "overflow"):
            for rule in rules:
                c = F.col(rule.column)
                if kind == "null" and rule.required and rule.column != "city_id":
                    items.append(F.when(c.isNull(), F.lit(f"null:{rule.column}")))
                if kind == "too_long" and rule.max_chars:
                    items.append(F.when(F.char_length(c) > rule.max_chars, F.lit(f"too_long:{rule.column}")))
                if kind == "overflow" and overflows(rule) is not None:
                    items.append(F.when(overflows(rule), F.lit(f"overflow:{rule.column}")))
    return F.array_compact(F.array(*items, *(extra or [])))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with their counts (a grouped count, combined map-side)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def check(df: DataFrame, rules: list[Rule], keys: list[str] | None = None, order: str = "column") -> DataFrame:
    """``df`` with ``reasons`` (array) and ``accepted``; ``keys`` adds a ``duplicate_key`` reason."""
    extra = []
    src = df
    if keys:
        dup = duplicate_keys(df, keys).select(*keys, F.lit(True).alias("_dup"))
        src = df.join(dup, keys, "left")
        extra = [F.when(F.col("_dup"), F.lit("duplicate_key"))]
    out = src.withColumn("reasons", reasons_for(rules, extra, order))
    out = out.withColumn("accepted", F.size("reasons") == 0)
    return out.drop("_dup") if keys else out


def conform(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Cast the declared decimal and integer columns, rounding half up (run on accepted rows)."""
    casts = {}
    for r in rules:
        if r.decimal:
            casts[r.column] = F.col(r.column).try_cast(f"decimal({r.decimal[0]},{r.decimal[1]})")
        elif r.integer:
            casts[r.column] = F.col(r.column).try_cast("int")
    return df.withColumns(casts)


def orphans(child: DataFrame, parent: DataFrame, key: str = "city_id") -> DataFrame:
    """Child rows whose key is missing from the parent (left anti join)."""
    return child.join(parent.select(key), key, "left_anti")


def with_surrogate_key(df: DataFrame, name: str, above: int) -> DataFrame:
    """A unique 64-bit key per row, every value greater than ``above``; gaps are allowed.

    Keys come from partition index and row position, so no shuffle or single task is needed.
    Materialise ``df`` first (``checkpoint``) when the keys must not change on recomputation.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(above + 1)).alias(name), *df.columns)


# Column defaults of the stored tables, used when a load omits the column.
TABLE_DEFAULTS = {
    "weather_measurements": {"rain_1h_mm": 0, "created_at": "load_time"},
    "weather_daily_aggregates": {"total_rainfall": 0, "updated_at": "load_time"},
}


def apply_defaults(df: DataFrame, table: str, load_time) -> DataFrame:
    """Supply the table's defaults for columns ``df`` omits; explicit nulls in present columns stay."""
    missing = {}
    for column, value in TABLE_DEFAULTS.get(table, {}).items():
        if column not in df.columns:
            missing[column] = F.lit(load_time).cast("timestamp") if value == "load_time" else F.lit(value)
    return df.withColumns(missing) if missing else df
