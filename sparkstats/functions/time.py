"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def day_index(day: Column, start: str) -> Column:
    """Days from ``start`` (ISO date) to ``day``."""
    return F.unix_date(day) - F.unix_date(F.lit(start).cast("date"))


def yymmddhh_hours(text: Column) -> Column:
    """Hours since 1970-01-01 00:00 of an hour written as 'YYMMDDHH' (20YY); null if unparsable."""
    yy, mm, dd, hh = (F.substring(text, a, 2).try_cast("int") for a in (1, 3, 5, 7))
    day = F.try_to_date(F.format_string("20%02d-%02d-%02d", yy, mm, dd), "yyyy-MM-dd")
    ok = (F.length(text) == 8) & hh.between(0, 23)
    return F.when(ok, F.unix_date(day).cast("long") * 24 + hh)


def yymmddhh_hour_index(text: Column, start_yymmddhh: str) -> Column:
    """Hours from ``start_yymmddhh`` to ``text``, both written as 'YYMMDDHH'."""
    return yymmddhh_hours(text) - yymmddhh_hours(F.lit(start_yymmddhh))
