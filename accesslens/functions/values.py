"""Typed values read out of text pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits and nothing else.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"
# The event time layout of the access log.
EVENT_TIME_PATTERN = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def piece(pieces: Column, position: int) -> Column:
    """The 1-based ``position``-th piece, or null when the array is shorter."""
    return F.get(pieces, position - 1)


def strict_long(text: Column) -> Column:
    """``text`` as a signed 64-bit integer, or null.

    Unlike a plain cast, no whitespace, exponent, fraction or unit suffix is
    accepted; values outside 64 bits are null rather than wrapped.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without time zone, or null."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def hour_of(ts: Column) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, independent of the session
    time zone (``date_trunc`` would pass through it and shift wall-clock
    hours that a daylight-saving change skips)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, counted on
    the calendar alone (no time zone)."""
    days = F.datediff(F.to_date(ts), _epoch_date()).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp_ntz`` as the instant with the same wall clock in UTC,
    for operators that need an instant (watermarks, time windows)."""
    return F.timestamp_seconds(wall_clock_seconds(ts))


def instant_wall_clock(ts: Column) -> Column:
    """The inverse of ``wall_clock_instant``, to whole seconds."""
    secs = F.unix_seconds(ts)
    day = F.date_add(_epoch_date(), F.floor(secs / 86400).cast("int"))
    rest = F.pmod(secs, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (rest / 3600).cast("int"),
        (F.pmod(rest, F.lit(3600)) / 60).cast("int"),
        F.pmod(rest, F.lit(60)),
    )


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``, counted
    on the calendar alone."""
    fraction = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint") % F.lit(1_000_000)
    return wall_clock_seconds(ts) * F.lit(1_000_000) + fraction
