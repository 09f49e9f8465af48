"""Date and time expressions shared by the analyses.

Timestamps carry no zone (``timestamp_ntz``); every helper here works on the
wall-clock value, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the order time text: 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

MICROS_PER_DAY = 86_400_000_000


def parse_order_time(text: Column) -> Column:
    """Order time text to ``timestamp_ntz``; any other text, or an impossible
    date or time, gives null. A bare date means midnight."""
    return F.when(text.rlike(ORDER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ts_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (floor).

    Thirty days and 23 hours give 30; minus one hour gives -1.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def week_ending_sunday(day: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sun")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two first-of-month dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def month_list(first_month: str, last_month: str) -> list[str]:
    """First days of the months from ``first_month`` to ``last_month`` ('YYYY-MM')."""
    year, month = (int(p) for p in first_month.split("-")[:2])
    end_year, end_month = (int(p) for p in last_month.split("-")[:2])
    out = []
    while (year, month) <= (end_year, end_month):
        out.append(f"{year:04d}-{month:02d}-01")
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out
