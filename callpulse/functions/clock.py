"""The evaluation time of a query, turned into literals.

Operators never read the wall clock: "now" is an explicit argument, so any result can be replayed.
Timestamps are UTC (the session time zone is UTC), so literals are built from text, not from
Python datetimes that would pick up the local zone of the Python process.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("T", " ").replace("Z", ""))


@dataclass(frozen=True)
class Clock:
    """An evaluation instant (UTC) and the literals every detector derives from it."""

    as_of: dt.datetime

    @classmethod
    def of(cls, value) -> "Clock":
        return value if isinstance(value, Clock) else cls(_parse(value))

    @property
    def date(self) -> dt.date:
        return self.as_of.date()

    @property
    def minute_of_day(self) -> int:
        return self.as_of.hour * 60 + self.as_of.minute

    @property
    def hour_start(self) -> dt.datetime:
        return self.as_of.replace(minute=0, second=0, microsecond=0)

    def ts(self) -> Column:
        return timestamp_lit(self.as_of)

    def hour_start_lit(self) -> Column:
        return timestamp_lit(self.hour_start)


def timestamp_lit(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def minute_of_day(ts: Column) -> Column:
    """hour × 60 + minute; a call counts "up to the evaluation minute" when this is ≤ the cut."""
    return F.hour(ts) * 60 + F.minute(ts)
