"""Date parsing, labels and trailing periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 12, 0, 0)
EPOCH_TEXT = "01/01/1970 00:00"
DAY_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}\z"


def as_of_value(as_of: dt.datetime | str | None) -> dt.datetime:
    """The reporting time as a datetime (default 2024-06-30 12:00:00)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return dt.datetime.fromisoformat(as_of)
    return as_of


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def is_day_first(c: Column) -> Column:
    """True when the text has the form d/M/yyyy H:m and nothing else."""
    return c.rlike(DAY_FIRST)


DAY_FIRST_PARTS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"


def parse_day_first(c: Column) -> Column:
    """Day-first d/M/yyyy H:m text as a wall-clock timestamp; null otherwise.

    The fields are assembled directly into a TIMESTAMP_NTZ, so the result
    never depends on the session time zone; impossible dates give null.
    """
    part = lambda i: F.regexp_extract(c, DAY_FIRST_PARTS, i).cast("int")
    parsed = F.try_make_timestamp_ntz(years=part(3), months=part(2), days=part(1), hours=part(4), mins=part(5),
                                      secs=F.lit(0))
    return F.when(is_day_first(c), parsed)


def since(c: Column, as_of: dt.datetime, days: int) -> Column:
    """started_at >= as_of - days, with no upper bound."""
    return c >= ts_lit(as_of - dt.timedelta(days=days))


def between_days(c: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """Both ends optional and inclusive."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c <= ts_lit(end))
    return cond


def short_label(c: Column) -> Column:
    """dd/MM HH:mm, the year left out."""
    return F.date_format(c, "dd/MM HH:mm")


def iso_day(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
