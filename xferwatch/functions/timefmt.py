"""Time buckets and the unpadded labels that documents carry, in UTC.

Everything here is arithmetic on microseconds since the epoch, so buckets,
labels and dates are UTC whatever the session's time zone is: UTC has no
daylight-saving shifts, so every UTC day is exactly 86,400 seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of a bucket without zero padding, such as 2016-1-7 9:5:3.
LABEL_PATTERN = "yyyy-M-d H:m:s"
# Label of a day without zero padding, such as 2016-1-7.
DAY_PATTERN = "yyyy-M-d"

GRAIN_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
GRAINS = tuple(GRAIN_MICROS)
_DAY_SECONDS = 86_400


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def _floor_to(us: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``us`` (exact integer arithmetic)."""
    return us - F.pmod(us, F.lit(step))


def time_bucket(ts: Column | str, grain: str = "second") -> Column:
    """Truncate a timestamp to the start of its UTC bucket."""
    if grain not in GRAIN_MICROS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.timestamp_micros(_floor_to(F.unix_micros(_col(ts)), GRAIN_MICROS[grain]))


def _seconds(ts: Column | str) -> Column:
    us = F.unix_micros(_col(ts))
    return (_floor_to(us, 1_000_000) / F.lit(1_000_000)).cast("long")


def _date_of_seconds(secs: Column) -> Column:
    return F.date_from_unix_date((_floor_to(secs, _DAY_SECONDS) / F.lit(_DAY_SECONDS)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return _date_of_seconds(_seconds(ts))


def _date_text(d: Column) -> Column:
    return F.concat_ws("-", F.year(d), F.month(d), F.dayofmonth(d))


def day_label(ts: Column | str) -> Column:
    """The UTC date of a timestamp without zero padding, such as 2016-1-7."""
    return _date_text(utc_date(ts))


def time_label(ts: Column | str) -> Column:
    """A timestamp's UTC time without zero padding, such as 2016-1-7 9:5:3.

    Fractions of a second are dropped.
    """
    secs = _seconds(ts)
    of_day = F.pmod(secs, F.lit(_DAY_SECONDS))
    hours = (of_day / F.lit(3600)).cast("int")
    minutes = F.pmod((of_day / F.lit(60)).cast("int"), F.lit(60))
    seconds = F.pmod(of_day, F.lit(60))
    clock = F.concat_ws(":", hours, minutes, seconds)
    return F.concat_ws(" ", _date_text(_date_of_seconds(secs)), clock)


def label_date(label: Column | str) -> Column:
    """The date of a bucket label (the part before the blank)."""
    return F.to_date(F.substring_index(_col(label), " ", 1), DAY_PATTERN)
