"""Calendar attributes of a date column, as used by the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str) -> list[Column]:
    """date_key, day, month, year, quarter, day_of_week (1 = Sunday), full day and
    month names, is_weekend (false for NULL) and ISO week_of_year.

    The year stays the calendar year while the week is ISO, so 2024-12-30 is
    week 1 of year 2024.
    """
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return [
        d.alias("date_key"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.coalesce(dow.isin(1, 7), F.lit(False)).alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
    ]


def is_weekend(date_col: str | Column) -> Column:
    """True for Saturday or Sunday, NULL for a NULL date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.dayofweek(d).isin(1, 7)
