"""Zone-less time arithmetic.

Fix times are ``timestamp_ntz``. Epoch seconds are computed by subtracting the NTZ epoch
and casting the resulting interval, which keeps microseconds exactly and never consults
the session time zone (``unix_timestamp`` drops fractions, and casting to ``timestamp``
shifts by the zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed ``end - start`` in seconds as ``decimal(18,6)``; NULL if either is NULL."""
    iv = _col(end) - _col(start)
    return iv.cast("interval second").cast("decimal(18,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp, exact, ``decimal(18,6)``."""
    return seconds_between(F.expr(EPOCH_NTZ), ts)


def epoch_seconds_double(ts: Column | str) -> Column:
    """Epoch seconds as the nearest double (the M value of trajectory vertices)."""
    return epoch_seconds(ts).cast("double")


def as_instant(ts: Column | str) -> Column:
    """The zone-less time read as UTC, as a ``timestamp``: for event-time watermarks.

    Streaming watermarks need ``timestamp``; a plain cast would shift by the session
    zone and can fold back at a daylight-saving change, whereas this mapping is monotone.
    """
    micros = (epoch_seconds(ts) * F.lit(1000000)).cast("long")
    return F.timestamp_micros(micros)
