"""Column expressions used by every job (all JVM-side built-ins)."""

from slotpulse.functions.clock import epoch_floor, interval_index, minute_tick
from slotpulse.functions.messages import (
    MESSAGE_SCHEMA,
    flag_to_int,
    parse_message,
    text_to_event_time,
    value_text,
)
from slotpulse.functions.numbers import checked_int
from slotpulse.functions.wire import WIRE_JSON_OPTIONS, keyed_json

__all__ = [
    "MESSAGE_SCHEMA",
    "WIRE_JSON_OPTIONS",
    "checked_int",
    "epoch_floor",
    "flag_to_int",
    "interval_index",
    "keyed_json",
    "minute_tick",
    "parse_message",
    "text_to_event_time",
    "value_text",
]
