"""Calendar conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def epoch_seconds_to_date(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """UTC calendar date of epoch seconds: 0 -> 1970-01-01, -1 -> 1969-12-31, NULL -> NULL.

    The day number is computed with integer arithmetic (``floor`` division through ``pmod``), so
    the session time zone never enters. Date and timestamp inputs are cast straight to a date;
    text that is not a whole number gives NULL instead of raising.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    seconds = col.try_cast("long")
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")
