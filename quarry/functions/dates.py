"""Parsing and bucketing of calendar dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_all

# Accepted sale-date layouts: (shape the trimmed text must fully match, Spark pattern).
SALE_DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{4}-[A-Za-z]{3}-[0-9]{2}$", "yyyy-MMM-dd"),
]


def parse_mixed_date(col: Column | str, formats=SALE_DATE_FORMATS) -> Column:
    """Text to DATE trying each layout in turn; anything else, or an impossible day, is NULL."""
    c = strip_all(col)
    attempts = [F.when(c.rlike(shape), F.try_to_date(c, pattern)) for shape, pattern in formats]
    return F.coalesce(*attempts)


def month_label(date_col: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(date_col, "yyyy-MM")


def week_ending_sunday(date_col: Column) -> Column:
    """Sunday closing the Monday-to-Sunday week that holds the date."""
    return F.next_day(F.date_sub(date_col, 1), "Sun")


def month_end(date_col: Column) -> Column:
    return F.last_day(date_col)


def month_name(date_col: Column) -> Column:
    return F.date_format(date_col, "MMMM")


def day_name(date_col: Column) -> Column:
    return F.date_format(date_col, "EEEE")
