"""Server-local times without a time zone.

Casting a ``timestamp_ntz`` to ``timestamp`` reads it in the session's time
zone, where an hour may be missing or occur twice. These helpers stay with
intervals, so results are the same in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def local_time(value: dt.datetime | Column) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal; a Column as it is."""
    return value if isinstance(value, Column) else F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` as an exact integer, negative if ``end`` comes first."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")
