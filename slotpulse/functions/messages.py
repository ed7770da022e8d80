"""Parsing and typing of sensor messages.

A sensor message is one JSON object such as
``{"timestamp":"2026-03-02 06:15:00","nodeID":"f4ce...","payload":{"occupied":"1"}}``.
Every leaf is read as text first and typed afterwards, so a bad value turns
into NULL instead of failing the job or dropping the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed sensor-message schema. Every leaf is text; unknown fields are
# ignored and names are matched case-sensitively.
MESSAGE_SCHEMA = "timestamp STRING, nodeID STRING, payload STRUCT<occupied: STRING>"
_STRUCT_FIELDS = "timestamp: STRING, nodeID: STRING, payload: STRUCT<occupied: STRING>"

_END_MARK = "end of message"

# Lenient integer text: optional sign, digits with an optional fraction, or a
# bare fraction. Anything else (exponents, words, inner spaces) is not a flag.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# ISO date, or date-time with optional fraction and optional Z / +HH:MM zone.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def value_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; NULL stays NULL, empty stays empty.

    Bytes that are not valid UTF-8 (compressed or binary payloads) keep a
    non-NULL text in which each invalid sequence becomes U+FFFD, so every
    downstream string is well formed.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse_message(text: Column | str) -> Column:
    """Parse message text against :data:`MESSAGE_SCHEMA`.

    Returns a struct ``<timestamp, nodeID, payload<occupied>>``, or NULL for
    text that is not exactly one JSON object (truncated, plain text, an array,
    empty, or followed by anything else). A ``payload`` that is not an object
    yields a NULL flag while the other fields stay readable. A JSON string
    gives its content, any other JSON value its JSON text.
    """
    col = F.col(text) if isinstance(text, str) else text
    # The text is read as the first of two array elements, the second being a mark. If anything follows the object
    # in the text, the mark is not the second element, or there are more.
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"nodeID":"{_END_MARK}"}}]')), f"ARRAY<STRUCT<{_STRUCT_FIELDS}>>", options)
    return F.get(F.transform(F.array(elements), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1)).nodeID == _END_MARK), F.get(found, F.lit(0)))), F.lit(0))


def flag_to_int(text: Column | str) -> Column:
    """Lenient cast of the occupied flag text to INT that never fails.

    Spaces around the text are trimmed. Sign and digits with an optional
    fractional part are truncated toward zero ("1.9" -> 1, ".5" -> 0); values
    outside the 32-bit range and any other text give NULL. No 0/1 range check
    is made here.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    # The fraction is cut as text, since a cast would round a long one.
    whole = F.regexp_replace(trimmed, r"[.].*", "")
    return F.when(trimmed.rlike(_DECIMAL_TEXT), F.when(whole.rlike("[0-9]"), whole.try_cast("int")).otherwise(0))


def text_to_event_time(text: Column | str) -> Column:
    """Sensor timestamp text to TIMESTAMP, independent of the session time zone.

    Accepts ``YYYY-MM-DD`` (midnight UTC) and ``YYYY-MM-DD[ T]HH:MM:SS[.f]``
    with an optional ``Z`` or ``+HH:MM`` offset; text without a zone is UTC.
    Epoch numbers, day-first dates, empty text and invalid dates give NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    normalised = (
        F.when(col.rlike(_ISO_DATE), F.concat(col, F.lit("T00:00:00Z")))
        .when(col.rlike(_ISO_DATE_TIME) & ~col.rlike(_HAS_ZONE), F.concat(col, F.lit("Z")))
        .when(col.rlike(_ISO_DATE_TIME), col)
    )
    return normalised.try_cast("timestamp")
