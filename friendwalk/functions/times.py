"""UTC hours and days of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(at: Column) -> Column:
    """The timestamp at which the UTC hour of ``at`` starts."""
    seconds = F.unix_seconds(at)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def utc_day(at: Column) -> Column:
    """The UTC date of ``at``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86_400).cast("int"))
