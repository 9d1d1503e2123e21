"""Time bucketing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding the instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(step)) * F.lit(step))


def hour_folder(source_file: Column | str) -> Column:
    """The landing-hour folder ``inbox/DATE/hHH`` of a landed file path."""
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(col, r"^(.*?/\d{4}-\d{2}-\d{2}/h\d{2})/", 1)


def hour_folder_start(folder: Column | str) -> Column:
    """The UTC instant at which a landing-hour folder ``.../DATE/hHH`` begins."""
    col = F.col(folder) if isinstance(folder, str) else folder
    day = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})/h(\d{2})$", 1)
    hour = F.regexp_extract(col, r"(\d{4}-\d{2}-\d{2})/h(\d{2})$", 2)
    return F.concat(day, F.lit("T"), hour, F.lit(":00:00Z")).try_cast("timestamp")
