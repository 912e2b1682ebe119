"""Time arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would shift it by the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // _MICROSECOND


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_ntz_lit(_EPOCH), time)


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    time_of_day = time - time.cast("date").cast("timestamp_ntz")
    return time - (time_of_day - time_of_day.cast("interval hour"))
