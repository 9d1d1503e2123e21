"""Decoding and encoding of the JSON event lines.

A line is one JSON object with the eight event fields.  Decoding never drops a
line: anything that is not an object (garbage, truncated text, an array, an
empty line, ``null``) becomes a row whose eight fields are all NULL, so that
the archive keeps a trace of every line and quality reports can count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.schemas import EVENT_FIELDS, EVENT_SCHEMA

# Accepted layouts of the event timestamp text: date, 'T' or a space, time,
# an optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# JSON reader options: names and strings may be single-quoted, NaN is a number.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def parse_event_time(text: Column) -> Column:
    """Read an event timestamp text as a UTC instant, NULL when it does not fit.

    The layout is checked first so that looser forms Spark's cast would accept
    (a bare date, ``+0200``, surrounding blanks) stay unparsed.  Text without a
    zone is UTC: a ``Z`` is appended so the session time zone never matters.
    Impossible dates (``2026-02-30``) come out NULL through ``try_cast``.
    """
    zoned = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_LAYOUT), zoned.try_cast("timestamp"))


def decode_events(lines: DataFrame, column: str = "value", keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Decode JSON lines into the eight event fields plus ``event_time``.

    ``keep`` names input columns (``line_id``, ``landed_at`` ...) carried in
    front of the event fields.  Fields are matched by exact name, extra fields
    are ignored, numbers and booleans in text fields keep their literal text,
    a quoted price other than ``"NaN"`` is NULL.  Works on batch and streaming
    DataFrames alike.
    """
    keep = list(keep)
    # The parsed struct is flattened by a generator: predicates on event fields
    # (a window's non-NULL time, a quality filter) then stay above it instead of
    # being pushed below with the parser copied into them, so each line is
    # parsed exactly once.  A NULL struct (an unusable line) gives one row of NULLs.
    parsed = lines.select(*keep, F.inline(F.array(F.from_json(F.col(column), EVENT_SCHEMA, JSON_OPTIONS))))
    # the reader takes the text "Infinity" for a number
    finite = F.when(F.abs("price") != float("inf"), F.col("price"))
    return parsed.withColumns({"price": finite, "event_time": parse_event_time(F.col("timestamp"))})


def all_fields_null(prefix: str = "") -> Column:
    """True when every one of the eight decoded fields is NULL (an undecodable line)."""
    cond = F.lit(True)
    for name in EVENT_FIELDS:
        cond = cond & F.col(prefix + name).isNull()
    return cond


def encode_events(events: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Encode event rows back into JSON object lines in column ``value``.

    The inverse of :func:`decode_events`: NULL fields are written as ``null``
    rather than omitted, text is escaped by the JSON writer and prices keep
    their exact double value (NaN round-trips through the ``"NaN"`` string).
    """
    record = F.struct(*[F.col(name) for name in EVENT_FIELDS])
    return events.select(*keep, F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
