"""Time conversions that do not depend on the session time zone.

Readings carry epoch microseconds.  Bucketing on the integer keeps hour
and day boundaries in UTC whatever ``spark.sql.session.timeZone`` says,
and stays a cheap arithmetic expression inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros_to_ts(micros: Column | str) -> Column:
    """Epoch microseconds to an instant, exactly (no pass through a double)."""
    return F.timestamp_micros(_c(micros))


def ts_to_micros(ts: Column | str) -> Column:
    """Instant to epoch microseconds."""
    return F.unix_micros(_c(ts))


def floor_micros(micros: Column | str, width: int) -> Column:
    """Start of the ``width``-microsecond bucket holding ``micros``."""
    m = _c(micros)
    return m - F.pmod(m, F.lit(width).cast("long"))


def utc_hour_start(micros: Column | str) -> Column:
    """Start of the UTC hour holding ``micros``, as an instant."""
    return micros_to_ts(floor_micros(micros, MICROS_PER_HOUR))


def utc_date(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(_c(micros) / MICROS_PER_DAY).cast("int"))


def ntz_to_micros(ts: Column | str) -> Column:
    """Wall-clock timestamp to microseconds since 1970-01-01 00:00 of the same clock."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), _c(ts))


def micros_to_ntz(micros: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 to a wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", _c(micros), _epoch_ntz())
