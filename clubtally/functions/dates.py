"""Date and time expressions for billing years and ledger windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    raise TypeError(f"not a date: {value!r}")


def same_year(c, as_of=None) -> Column:
    """True when the date falls in the calendar year of ``as_of``.

    ``as_of`` defaults to the current date, as a daily job would use.
    """
    ref = F.current_date() if as_of is None else _date(as_of)
    return F.year(c if isinstance(c, Column) else F.col(c)) == F.year(ref)


def trailing_month_bounds(as_of) -> tuple[Column, Column]:
    """``[start, end)`` of the month that ends the day after ``as_of``.

    ``end`` is ``as_of`` plus one day; ``start`` is one calendar month
    earlier, clamped to the last day of a shorter month.
    """
    end = F.date_add(_date(as_of), 1)
    return F.add_months(end, -1), end


def parse_service_time(c) -> Column:
    """UTC time text ``YYYY-MM-DDTHH:MM:SSZ`` as a zone-less timestamp.

    The final ``Z`` is dropped and the wall-clock value kept, without any
    shift; unparseable text gives null.
    """
    c = c if isinstance(c, Column) else F.col(c)
    return F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz")


def split_timestamp(c) -> tuple[Column, Column]:
    """ISO date text and ``HH:MM:SS`` time text of a zone-less timestamp."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.date_format(c, "yyyy-MM-dd"), F.date_format(c, "HH:mm:ss")
