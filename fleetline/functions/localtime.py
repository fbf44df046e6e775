"""Stored office time to local time, and the week anchors of the weekly report.

Stored times are wall-clock values of the UTC+8 office.  Each country's local
time is that value, cut to whole seconds, minus a fixed number of minutes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes to subtract from UTC+8 office time to get each country's local time:
# Bangladesh, Sri Lanka, Myanmar, Nepal, Pakistan.  Any other code has no offset.
VENTURE_OFFSET_MINUTES = {"BD": 120, "LK": 150, "MM": 90, "NP": 135, "PK": 180}

# Country codes that have an offset.
KNOWN_VENTURES = sorted(VENTURE_OFFSET_MINUTES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_to_seconds(ts: Column | str) -> Column:
    """Drop the fraction of a second from a timestamp_ntz, keeping its type."""
    t = _col(ts)
    micros = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)
    return F.timestamp_add("MICROSECOND", -micros, t)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def venture_offset(venture: Column | str, offsets: dict[str, int] | None = None) -> Column:
    """Offset in minutes for a country code; NULL for codes without one."""
    offsets = VENTURE_OFFSET_MINUTES if offsets is None else offsets
    v = _col(venture)
    expr = None
    for code, minutes in offsets.items():
        expr = (F.when(v == F.lit(code), F.lit(minutes)) if expr is None
                else expr.when(v == F.lit(code), F.lit(minutes)))
    return expr


def to_local_time(
    ts: Column | str, venture: Column | str, offsets: dict[str, int] | None = None
) -> Column:
    """Local time of a stored office time: whole seconds, minus the country's offset.

    NULL when the time is NULL or the country has no offset.
    """
    return F.timestamp_add("MINUTE", -venture_offset(venture, offsets), cut_to_seconds(ts))


@dataclass(frozen=True)
class WeekAnchors:
    """Dates the weekly report derives from its ``as_of`` day."""

    this_monday: dt.date
    last_sunday: dt.date
    last_monday: dt.date

    @property
    def snapshot_ds(self) -> str:
        """Partition key of last Sunday's package snapshot."""
        return self.last_sunday.strftime("%Y%m%d")

    @property
    def log_ds(self) -> str:
        """Partition key of this Monday's status logs."""
        return self.this_monday.strftime("%Y%m%d")

    @property
    def window_start(self) -> dt.datetime:
        return dt.datetime.combine(self.last_monday, dt.time())

    @property
    def window_end(self) -> dt.datetime:
        return dt.datetime.combine(self.this_monday, dt.time())


def week_anchors(as_of: dt.date | str) -> WeekAnchors:
    """This Monday, last Sunday and last Monday for a run on ``as_of`` (Monday = day 0)."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    monday = day - dt.timedelta(days=day.weekday())
    return WeekAnchors(monday, monday - dt.timedelta(days=1), monday - dt.timedelta(days=7))
