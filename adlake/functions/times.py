"""Time texts and time arithmetic, all in UTC.

Three readings of a time text are in use:

* ``lake_time``: how the raw-to-lake load reads ``occurred_at``.  Surrounding
  white space is ignored, the date and time may be separated by a space or a
  ``T``, and an optional fraction holds 1 to 6 digits.
* ``wire_time``: what the capture endpoints accept.  Exactly
  ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of exactly 3 digits.
* ``metric_time``: the ``at`` field of a delivered metric record.  Exactly
  ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1 to 6 digits.

In each case the text must also name a real calendar date and time; anything
else reads as null.  The form is checked with a pattern first, and the
calendar by a cast, which yields null for month 13, June 31 or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms (ASCII digits only).
LAKE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"
METRIC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
SURROUNDING_SPACE = r"^\s+|\s+\z"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _as_utc(text: Column) -> Column:
    # The zone suffix makes the reading independent of the session time zone.
    return F.concat(F.replace(text, F.lit("T"), F.lit(" ")), F.lit("Z")).try_cast("timestamp")


def _checked(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), _as_utc(text))


def lake_time(text: Column | str) -> Column:
    """``occurred_at`` as the lake load reads it; null when unreadable."""
    t = F.col(text) if isinstance(text, str) else text
    # Most texts have no space around them; looking for it takes longer than all the rest.
    return F.when(t.rlike(LAKE_TIME_PATTERN), _as_utc(t)).otherwise(
        _checked(F.regexp_replace(t, SURROUNDING_SPACE, ""), LAKE_TIME_PATTERN))


def wire_time(text: Column | str) -> Column:
    """``occurred_at`` as the capture endpoints accept it; null when refused."""
    return _checked(F.col(text) if isinstance(text, str) else text, WIRE_TIME_PATTERN)


def metric_time(text: Column | str) -> Column:
    """``at`` of a delivered metric record; null when unreadable."""
    return _checked(F.col(text) if isinstance(text, str) else text, METRIC_TIME_PATTERN)


def day_of(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real date, as a date; null otherwise."""
    return F.when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def day_text(ts: Column | str) -> Column:
    """The UTC day of a timestamp as ``yyyy-MM-dd``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd")


def minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def period_start(ts: Column | str, seconds: int) -> Column:
    """Start of the fixed period of ``seconds`` (aligned to the epoch) holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    if seconds == 60:
        return F.date_trunc("minute", c)
    if seconds == 86400:
        return F.date_trunc("day", c)
    epoch = F.unix_micros(c)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(epoch - F.pmod(epoch, step))


def month_start(year: int, month: int) -> Column:
    """The first instant of a UTC month; ``month`` may be 13 for the January after the year."""
    parts = [F.lit(n) for n in (year + (month - 1) // 12, (month - 1) % 12 + 1, 1, 0, 0, 0)]
    return F.make_timestamp(*parts, F.lit("UTC"))
