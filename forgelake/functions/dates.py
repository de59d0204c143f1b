"""Date and time expressions.

Document dates are ISO-8601 text such as ``2024-01-01T10:00:00Z`` or with a
``+05:30`` offset.  Two readings are used:

- *local* (``timestamp_ntz``): the written date and time, offset dropped.  This is
  how the warehouse stores times.
- *UTC* (``timestamp``): the instant, offset applied; the session is pinned to UTC.

Unreadable text (``2024-02-30T25:61:00Z``) reads as null instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_ts(text: Column | str) -> Column:
    """Text to ``timestamp_ntz`` keeping the written wall time; null when unreadable or without a full date."""
    t = _c(text)
    return F.when(t.rlike(_DAY_TEXT), t.try_cast("timestamp_ntz"))


def utc_ts(text: Column | str) -> Column:
    """Text to an instant (``timestamp``), honouring the offset; null when unreadable or without a full date."""
    t = _c(text)
    return F.when(t.rlike(_DAY_TEXT), t.try_cast("timestamp"))


def readable(text: Column | str) -> Column:
    """True when ``text`` is null or reads as a date-time (used by load checks)."""
    t = _c(text)
    return t.isNull() | local_ts(t).isNotNull()


def day_from_text(text: Column | str) -> Column:
    """The calendar date written by the first ten characters, null unless a real date."""
    t = _c(text)
    head = F.substring(t, 1, 10)
    return F.when(t.rlike(_DAY_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def weekday(d: Column | str) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(_c(d))


def epoch_seconds(d: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's midnight (64-bit)."""
    return F.unix_date(_c(d)).cast("long") * F.lit(86400)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal holding exactly the given wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def instant(value: dt.datetime) -> Column:
    """A ``timestamp`` literal for a UTC instant (naive values are taken as UTC)."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours as a double, for wall-clock (``timestamp_ntz``) values."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(3.6e9)


def midnight(d: Column | str) -> Column:
    """The date as a ``timestamp_ntz`` at 00:00."""
    return _c(d).cast("timestamp_ntz")
