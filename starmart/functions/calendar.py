"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(col: Column | str) -> Column:
    """``yyyyMMdd`` as an int; NULL for a NULL date."""
    return F.date_format(_col(col), "yyyyMMdd").cast("int")


def date_of_key(col: Column | str) -> Column:
    """The date that a ``yyyyMMdd`` key stands for; NULL for NULL."""
    key = _col(col)
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(col), "yyyy-MM")


def calendar_attributes(col: Column | str) -> list[Column]:
    """The calendar columns of the date dimension, derived from one date column.

    Week numbers are ISO-8601 weeks (2021-01-03 is week 53) while ``year`` stays the
    calendar year, so the pair (year, week_of_year) is not a valid grouping.
    """
    d = _col(col)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekofyear(d).alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        year_month(d).alias("year_month"),
    ]


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``birth`` to ``on`` (negative if ``on`` is earlier).

    A birthday counts as reached on its month and day, so someone born on 29 February
    completes a year on 1 March of a common year.
    """
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
