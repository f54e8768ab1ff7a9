"""Date parsing and calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(text: Column | str) -> Column:
    """Parse text written exactly ``YYYY-MM-DD`` as a real calendar day, else null.

    ``2024-1-5``, ``05/01/2024`` and ``2024-02-30`` all give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def date_key(d: Column | str) -> Column:
    """Integer ``YYYYMMDD`` as bigint; null for a null date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_attributes(d: Column | str) -> list[Column]:
    """The ten columns of the date dimension, derived from the date alone.

    WEEK_NUM is the ISO week paired with the calendar year, so 2024-12-30
    is week 1 of 2024. WEEKDAY_NUM counts Monday as 1.
    """
    d = F.col(d) if isinstance(d, str) else d
    return [
        date_key(d).alias("DATE_KEY"),
        d.alias("FULL_DATE"),
        F.dayofmonth(d).alias("DAY_NUM"),
        F.month(d).alias("MONTH_NUM"),
        F.date_format(d, "MMMM").alias("MONTH_NAME"),
        F.quarter(d).alias("QUARTER"),
        F.year(d).alias("YEAR_NUM"),
        F.weekofyear(d).alias("WEEK_NUM"),
        (F.weekday(d) + 1).alias("WEEKDAY_NUM"),
        F.date_format(d, "EEEE").alias("WEEKDAY"),
    ]


def utc_date(ts: Column | str, session_time_zone: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone))
