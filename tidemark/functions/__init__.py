"""Column functions (all JVM-side expressions, no Python UDFs)."""

from tidemark.functions.time import (
    from_millis,
    to_millis,
    format_millis,
    shift_millis,
    time_diff_ms,
    window_start_ms,
    parse_datetime_strict,
)
from tidemark.functions.text import (
    strip_carriage_returns,
    split_fields,
    field,
    is_integer_text,
    is_decimal_text,
    format_delimited,
    concat_around,
)
from tidemark.functions.json import json_envelope
from tidemark.functions.geo import GeoGrid, CityBox
from tidemark.functions.named import register_functions

__all__ = [
    "from_millis",
    "to_millis",
    "format_millis",
    "shift_millis",
    "time_diff_ms",
    "window_start_ms",
    "parse_datetime_strict",
    "strip_carriage_returns",
    "split_fields",
    "field",
    "is_integer_text",
    "is_decimal_text",
    "format_delimited",
    "concat_around",
    "json_envelope",
    "GeoGrid",
    "CityBox",
    "register_functions",
]
