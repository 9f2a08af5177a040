"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``timestamp``."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def time_bucket(timestamp: Column, width: timedelta = timedelta(hours=1)) -> Column:
    """Return the index of the timestamp's tumbling window. ``width`` must be whole minutes."""
    days = F.unix_date(timestamp.cast("date")).cast("long")
    minutes = (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    return F.floor(minutes / (width // timedelta(minutes=1)))
