"""Date and time expressions.

Request logs carry dates as text, so every date goes through ``exact_day``:
only ``yyyy-MM-dd`` naming a real calendar day parses; anything else is NULL
instead of failing the job under ANSI mode.

UTC calendar arithmetic is done on epoch numbers so that results never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_exact_day(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd`` and names a real day; NULL text gives False."""
    return exact_day(text).isNotNull()


def exact_day(text: Column) -> Column:
    """The DATE named by ``text`` when it is exact ``yyyy-MM-dd`` text, else NULL."""
    # Text of this form means the same to a cast as to a date pattern, and a cast reads it many times faster.
    return F.when(text.rlike(_DAY_TEXT), text.try_cast("date"))


def search_span(start: Column, end: Column) -> tuple[Column, Column]:
    """Half-open night range ``[lo, hi)`` that a search for ``start``..``end`` occupies.

    Searches never check date order: reversed endpoints are swapped and a
    zero-length range occupies its single night, the way SQL ``OVERLAPS``
    treats equal endpoints as an instant.
    """
    lo = F.least(start, end)
    hi = F.greatest(start, end, F.date_add(lo, 1))
    return lo, hi


def day_number(d: Column) -> Column:
    """Days since 1970-01-01 of a DATE column."""
    return F.unix_date(d)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of a DATE."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))


def month_start(d: Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(d, "MM")
