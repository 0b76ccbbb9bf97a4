"""Calendar arithmetic that does not depend on the session's time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return F.months_between(month_start(end_date), month_start(start_date)).cast("int")


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the last day of each month in the range, capping the final one at ``end_date``."""
    dates = []
    for month_index in range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    ):
        year = month_index // 12
        month = month_index % 12 + 1
        dates.append(
            min(date(year, month, calendar.monthrange(year, month)[1]), end_date)
        )
    return dates
