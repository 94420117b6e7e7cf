"""Calendar parts of timestamps in UTC, whatever the session time zone.

Timestamps are instants; these helpers derive UTC days, months and hours
from the epoch value, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400
_HOUR_SECONDS = 3_600


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / _HOUR_SECONDS) * _HOUR_SECONDS)


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in (fractional) days."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / (_DAY_SECONDS * 1_000_000.0)
