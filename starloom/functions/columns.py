"""Column expressions shared by the accident star-schema jobs.

Every function here returns a ``pyspark.sql.Column`` built only from
built-in Spark functions, so the expressions stay inside whole-stage codegen
and behave the same with ANSI mode on or off (lenient conversions go through
``try_cast``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a timestamp: date, one space, time, optional fraction of a
# second (up to nanoseconds).  Anything else reads as NULL.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.fraction]`` as a zone-free timestamp.

    Impossible dates, other layouts and NULL give NULL instead of an error.
    The strict shape check keeps the lenient string-to-timestamp cast from
    accepting partial forms such as a bare date.  A column that is already a
    zone-free timestamp reads back as itself.
    """
    c = _col(text).cast("string")
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def to_float(text: Column | str) -> Column:
    """Convert text to a 32-bit float; text that is not a number gives NULL."""
    return _col(text).try_cast("float")


def day_slot(ts: Column | str) -> Column:
    """Six-hour slot of the day: hours 0-5, 6-11, 12-17, 18-23 give 0 to 3."""
    return F.floor(F.hour(_col(ts)) / 6).cast("int")


def second_of_day(ts: Column | str) -> Column:
    """Seconds since midnight, with the fraction of a second cut off."""
    c = _col(ts)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, each time first cut to whole seconds.

    Computed from calendar days and seconds of the day, so no time zone is
    involved and the result is exact for zone-free timestamps.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * SECONDS_PER_DAY + (second_of_day(e) - second_of_day(s)).cast("long")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, halves rounded away from zero, as double."""
    return F.round(whole_seconds_between(start, end) / 60.0, 0).cast("double")


def flag_count(*flags: Column | str) -> Column:
    """Number of true flags; NULL when any flag is NULL."""
    return reduce(lambda a, b: a + b, [_col(f).cast("int") for f in flags])


def any_null(*cols: Column | str) -> Column:
    """True when at least one of the columns is NULL."""
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


def all_null(*cols: Column | str) -> Column:
    """True when every one of the columns is NULL."""
    return reduce(lambda a, b: a & b, [_col(c).isNull() for c in cols])


def null_safe_equal_all(left: list[Column], right: list[Column]) -> Column:
    """Conjunction of null-safe equalities, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])
