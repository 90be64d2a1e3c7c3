"""Strict parsing of transaction time text.

Accepted text: ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an optional
fraction and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset, naming a real
date and time.  Anything else (empty, ``NaT``, day-first dates, 30 February,
hour 25, bare numbers) is missing; nothing rolls over.

Two readings of the same text are offered:

* the *local* time, the date and time as written (``timestamp_ntz``), which
  gives calendar parts, and
* the *instant*, the written time minus its offset, with ``Z`` or no zone
  meaning UTC (``timestamp``), which gives elapsed time.

All of it is built from JVM expressions (regular expressions and
``try_make_timestamp*``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d+))?"
    r"(Z|([+-])(\d{2}):(\d{2}))?$"
)

MICROS_PER_DAY = 86_400_000_000


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def _parts(text: Column) -> dict[str, Column]:
    """Fields of a time text, read by position once one pattern match has validated it.

    Only the validating ``rlike`` is a regular expression; every field is a
    fixed-position substring, which keeps parsing cheap per row.
    """
    ok = F.coalesce(text.rlike(TIME_PATTERN), F.lit(False))
    tail = F.substring(text, -6, 6)
    has_offset = ok & F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":")
    zone_len = (F.when(has_offset, F.lit(6))
                .when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(0)))
    # characters 20.. hold an optional ".fraction" before the zone
    frac_len = F.length(text) - F.lit(20) - zone_len
    frac = F.when(frac_len > 0, text.substr(F.lit(21), frac_len)).otherwise(F.lit(""))
    frac6 = F.rpad(frac, 6, "0").substr(1, 6)
    sec = _digits(text, 18, 2)
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), frac6).try_cast("decimal(8,6)")
    hour, minute = _digits(text, 12, 2), _digits(text, 15, 2)
    off_h = F.when(has_offset, _digits(tail, 2, 2)).otherwise(F.lit(0))
    off_m = F.when(has_offset, _digits(tail, 5, 2)).otherwise(F.lit(0))
    sign = F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    valid = ok & (sec < 60) & (hour < 24) & (minute < 60) & (off_h <= 18) & (off_m < 60)
    return {
        "valid": valid, "year": _digits(text, 1, 4), "month": _digits(text, 6, 2),
        "day": _digits(text, 9, 2), "hour": hour, "minute": minute, "seconds": seconds,
        "offset_seconds": sign * (off_h * 3600 + off_m * 60),
    }


def local_time(text: Column | str) -> Column:
    """The date and time as written, offset ignored; null when not parseable."""
    text = F.col(text) if isinstance(text, str) else text
    p = _parts(text)
    ts = F.try_make_timestamp_ntz(p["year"], p["month"], p["day"], p["hour"],
                                  p["minute"], p["seconds"])
    return F.when(p["valid"], ts)


def event_time(text: Column | str) -> Column:
    """The instant named by the text (offset applied, no zone = UTC)."""
    text = F.col(text) if isinstance(text, str) else text
    p = _parts(text)
    utc_fields = F.try_make_timestamp(p["year"], p["month"], p["day"], p["hour"],
                                      p["minute"], p["seconds"], F.lit("UTC"))
    micros = F.unix_micros(utc_fields) - p["offset_seconds"].cast("long") * F.lit(1_000_000)
    return F.when(p["valid"] & utc_fields.isNotNull(), F.timestamp_micros(micros))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (instants), rounded down."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def calendar_parts(local: Column, prefix: str = "txn_") -> dict[str, Column]:
    """Hour, day of month, month and year of a local time."""
    return {
        f"{prefix}hour": F.hour(local).try_cast("int"),
        f"{prefix}day": F.dayofmonth(local).try_cast("int"),
        f"{prefix}month": F.month(local).try_cast("int"),
        f"{prefix}year": F.year(local).try_cast("int"),
    }
