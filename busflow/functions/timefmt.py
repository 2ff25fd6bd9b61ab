"""Time bucketing and UTC text rendering that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def hour_start(ts: Column) -> Column:
    return floor_to(ts, 3600)


def window_start(ts: Column, seconds: int = 15) -> Column:
    """Start of the half-open tumbling window, aligned to 1970-01-01 00:00:00 UTC."""
    return floor_to(ts, seconds)


def window_end(start: Column | str = "window_start", seconds: int = 15) -> Column:
    """The instant at which a window that begins at ``start`` is over."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * 1_000_000))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1000.0)


def utc_seconds_text(ts: Column) -> Column:
    """Render an instant as UTC ``YYYY-MM-DD HH:MM:SS``, truncated to the second."""
    us = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int"))
    sec_of_day = F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        F.format_string("%02d:%02d:%02d", F.floor(sec_of_day / 3600).cast("int"),
                        F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
                        F.pmod(sec_of_day, F.lit(60)))))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall time as a UTC instant."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)
    return F.timestamp_micros(micros)
