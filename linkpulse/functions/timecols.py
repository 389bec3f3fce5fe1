"""Time bucketing that does not depend on the session time zone.

Buckets are computed from epoch microseconds with integer arithmetic, so a
5-second batch, an hour or a day is the same UTC interval on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one refresh interval of the counter, in seconds.
BATCH_SECONDS = 5

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3600 * _US_PER_SECOND
_US_PER_DAY = 86400 * _US_PER_SECOND


def batch_id(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """``floor(epoch seconds / seconds)``: the refresh interval that a time falls into."""
    us = F.unix_micros(ts)
    width = seconds * _US_PER_SECOND
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("bigint")


def batch_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros(batch * F.lit(seconds * _US_PER_SECOND))


def hour_of(ts: Column) -> Column:
    """The UTC hour a time falls into, as a timestamp."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def day_of(ts: Column) -> Column:
    """The UTC calendar date of a time."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(_US_PER_DAY))) / F.lit(_US_PER_DAY)).cast("int"))


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding ``ts``."""
    us = F.unix_micros(ts)
    width = minutes * 60 * _US_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))
