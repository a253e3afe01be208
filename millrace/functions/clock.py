"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR_S = 3_600
DAY_S = 86_400

# Metrics are evaluated at fixed intervals (ticks); tick n is n * TICK_S seconds after the epoch.
TICK_S = 15

_ISO_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,6})?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(ts: Column | str, period_s: Column | int) -> Column:
    """Return the number of whole ``period_s``-second periods between the epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / period_s)


def period_start(ts: Column | str, period_s: int) -> Column:
    """Truncate ``ts`` to the start of its ``period_s``-second period."""
    return F.timestamp_seconds(period_number(ts, period_s) * period_s)


def hour_start(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return period_start(ts, HOUR_S)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_number(ts, DAY_S).cast("int"))


def next_tick_number(ts: Column | str) -> Column:
    """Return the number of the first tick strictly after ``ts``, which is the first whose metrics include it."""
    return period_number(ts, TICK_S) + 1


def tick_time(tick: Column | str) -> Column:
    """Convert a tick number to a timestamp."""
    return F.timestamp_seconds(
        (F.col(tick) if isinstance(tick, str) else tick) * TICK_S
    )


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` like ``2024-01-31T08:05:09.000250+00:00``. Timestamps without a time zone are treated as UTC."""
    pattern = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    options = {
        "timeZone": "UTC",
        "timestampFormat": pattern,
        "timestampNTZFormat": pattern,
    }
    return F.when(F.isnotnull(ts), F.to_csv(F.struct(ts), options))


def parse_source_time(text: Column) -> Column:
    """Parse a producer's timestamp string, returning null if it is invalid.

    Accepts epoch seconds (10 digits), epoch milliseconds (13 digits) and ISO-8601 date-times, which
    are treated as UTC unless they include an offset.
    """
    offset_sign = F.substring(text, -6, 1)
    has_offset = offset_sign.isin("+", "-")
    offset_s = (
        F.substring(text, -5, 2).cast("int") * HOUR_S
        + F.substring(text, -2, 2).cast("int") * 60
    )
    to_utc_s = (
        F.when(offset_sign == "+", -offset_s)
        .when(offset_sign == "-", offset_s)
        .otherwise(0)
    )
    zone_length = F.when(has_offset, 6).when(text.endswith("Z"), 1).otherwise(0)
    wall_clock = F.concat(F.left(text, F.length(text) - zone_length), F.lit("Z"))
    return (
        F.when(
            text.rlike(_ISO_TIME),
            add_seconds(wall_clock.try_cast("timestamp"), to_utc_s),
        )
        .when(
            text.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("bigint"))
        )
        .when(text.rlike(r"\A[0-9]{13}\z"), F.timestamp_millis(text.try_cast("bigint")))
    )
