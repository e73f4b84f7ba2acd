"""Column functions: each takes and returns a Spark Column and stays inside whole-stage codegen."""

from stratus.functions.columns import (
    DEFAULT_TZ,
    as_text,
    as_valid_text,
    from_epoch,
    haversine_km,
    ingest_stamp,
    is_json_object,
    is_object_text,
    kelvin_to_celsius,
    local_date,
    local_date_of,
    local_hour,
    local_hour_of,
    local_wallclock,
    observation_url,
    offset_hours,
    parsed_payload,
    payload_field,
    place_url,
    primary_condition,
    round_coordinate,
)

__all__ = [
    "DEFAULT_TZ",
    "as_text",
    "as_valid_text",
    "from_epoch",
    "haversine_km",
    "ingest_stamp",
    "is_json_object",
    "is_object_text",
    "kelvin_to_celsius",
    "local_date",
    "local_date_of",
    "local_hour",
    "local_hour_of",
    "local_wallclock",
    "observation_url",
    "offset_hours",
    "parsed_payload",
    "payload_field",
    "place_url",
    "primary_condition",
    "round_coordinate",
]
