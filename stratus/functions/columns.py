"""Scalar column functions of the observation pipeline.

Every function here builds a Catalyst expression from built-in functions, so it is evaluated on the
executors inside generated code and never calls back into Python. None depends on the session time
zone: local days and hours come from epoch arithmetic and ``convert_timezone`` with an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schemas import PAYLOAD_SCHEMA

# The pipeline's zone: it defines what a local day is (UTC+7, no daylight saving).
DEFAULT_TZ = "Asia/Ho_Chi_Minh"

KELVIN_OFFSET = 273.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(value) -> Column:
    """Message bytes read as UTF-8 text (no validation; the JSON parser replaces bad bytes)."""
    return _col(value).cast("string")


def as_valid_text(value) -> Column:
    """Message bytes decoded as UTF-8 with every invalid byte replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def _with_variants(kind: T.DataType) -> T.DataType:
    """``kind`` with variants for strings: the parser would turn a number into text where it expects a string."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _whole_object(text, fields: T.StructType) -> Column:
    """``fields`` (a bigint ``dt`` among them) of text that is one whole JSON object, else null, in one parse.

    Parsers stop at the end of the first value, so the text is read as the first element of an array
    whose second element holds the text's own hash: anything after the object takes the hash's place.
    """
    own_hash = F.xxhash64(_col(text))
    marked = F.concat(F.lit("["), _col(text), F.lit(',{"dt":'), own_hash.cast("string"), F.lit("}]"))
    array = F.from_json(marked, T.ArrayType(fields), _PARSE_OPTIONS)
    whole = lambda a: (F.size(a) == 2) & (F.get(a, 1)["dt"] == own_hash)
    return F.get(F.transform(F.array(array), lambda a: F.when(whole(a), F.get(a, 0))), 0)


def parsed_payload(text, fields: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Text read against the payload schema, or some of its ``fields`` (``dt`` among them); null unless it is one whole JSON object.

    A field whose JSON type does not fit its column is null on its own. Text fields are variants,
    which :func:`payload_field` turns into strings.
    """
    return _whole_object(text, _with_variants(fields))


def payload_field(value, kind: T.DataType) -> Column:
    """A field of :func:`parsed_payload` in its declared type; text that was not a JSON string is null."""
    value = _col(value)
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: payload_field(x, kind.elementType))
    if isinstance(kind, T.StructType) and _with_variants(kind) != kind:
        return F.when(value.isNotNull(), F.struct(*[payload_field(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    return value


def one_value(text) -> Column:
    """Whether JSON text holds one value with nothing after it.

    Parsers stop at the end of the first value, so the text is read as the first element of an array
    whose second element is the text's own hash: anything after the value takes the hash's place.
    """
    own_hash = F.xxhash64(_col(text)).cast("string")
    array = F.concat(F.lit("["), _col(text), F.lit(","), own_hash, F.lit("]"))
    return F.coalesce(F.get_json_object(array, "$[1]") == own_hash, F.lit(False))


def is_json_object(text) -> Column:
    """Whether text is a JSON document whose top level is an object.

    The strict parser also refuses repeated names; at the top level they are allowed here.
    """
    names = F.json_object_keys(_col(text))
    strict = F.try_parse_json(_col(text)).isNotNull() | (F.size(names) > F.size(F.array_distinct(names)))
    return names.isNotNull() & strict & one_value(text)


def is_object_text(text) -> Column:
    """Whether text is one JSON object by the grammar alone, which allows repeated names at any depth."""
    return _whole_object(text, T.StructType([PAYLOAD_SCHEMA["dt"]])).isNotNull()


def primary_condition(weather, field: str) -> Column:
    """A field of the first weather element; null when the array is null or empty (any ANSI mode)."""
    return F.get(_col(weather), 0).getField(field)


def round_coordinate(x) -> Column:
    """Two decimals, half away from zero on the double's shortest decimal form (1.005 -> 1.01)."""
    return F.round(_col(x), 2)


def kelvin_to_celsius(k, rounded: bool = True) -> Column:
    """Kelvin to Celsius; rounded to a whole degree (half away from zero), still a double."""
    c = _col(k) - F.lit(KELVIN_OFFSET)
    return F.round(c, 0) if rounded else c


def from_epoch(seconds) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(_col(seconds))


def offset_hours(seconds) -> Column:
    """UTC offset in seconds to hours, as a double (19800 -> 5.5)."""
    return _col(seconds) / F.lit(3600.0)


def local_wallclock(seconds, tz: str = DEFAULT_TZ) -> Column:
    """Zone-less local wall-clock time of epoch seconds in ``tz``."""
    utc = F.timestamp_add("SECOND", _col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def _wallclock_of(ts, tz: str) -> Column:
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(seconds, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd`` of epoch seconds in the pipeline's zone, whatever the row's own offset."""
    return F.date_format(local_wallclock(seconds, tz), "yyyy-MM-dd")


def local_hour(seconds, tz: str = DEFAULT_TZ) -> Column:
    """Two-digit local hour, ``00`` to ``23``."""
    return F.date_format(local_wallclock(seconds, tz), "HH")


def local_date_of(ts, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd`` of an instant in ``tz``."""
    return F.date_format(_wallclock_of(ts, tz), "yyyy-MM-dd")


def local_hour_of(ts, tz: str = DEFAULT_TZ) -> Column:
    """Local hour 0 to 23 of an instant in ``tz``, as an int."""
    return F.hour(_wallclock_of(ts, tz))


def ingest_stamp(ts, tz: str = DEFAULT_TZ) -> Column:
    """The fetch time as zone-less local ISO text with microseconds, e.g. ``2026-03-01T07:00:41.000123``."""
    return F.date_format(_wallclock_of(ts, tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def observation_url(base: str, lat, lon) -> Column:
    """Request URL of the current observation at a position; the transport adds the key."""
    return F.concat(F.lit(base + "?lat="), F.url_encode(_col(lat)), F.lit("&lon="), F.url_encode(_col(lon)))


def place_url(base: str, name, limit) -> Column:
    """Request URL of a place-name search with a candidate limit; the transport adds the key."""
    return F.concat(F.lit(base + "?q="), F.url_encode(_col(name)), F.lit("&limit="), _col(limit).cast("string"))
