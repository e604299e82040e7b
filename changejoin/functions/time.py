"""UTC calendar boundaries of timestamps, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _start(ts, length: int) -> Column:
    """Where the stretch of `length` microseconds that holds an instant begins; whole numbers only."""
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(length))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.call_function(
        "div", _start(ts, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """The start of the UTC hour holding an instant."""
    return F.timestamp_micros(_start(ts, MICROS_PER_HOUR))
