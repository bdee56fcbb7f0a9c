"""Calendar parts for the date dimension and weekly cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(day: Column) -> dict[str, Column]:
    """Calendar parts of a date, keyed by output column name.

    ``day_of_week`` runs from 0 (Sunday) to 6 (Saturday); Spark's own
    ``dayofweek`` starts at 1 for Sunday.  ``week_of_year`` is the ISO-8601
    week while ``year`` stays the calendar year.
    """
    dow = (F.dayofweek(day) - 1).cast("int")
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day_of_month": F.dayofmonth(day).cast("int"),
        "day_of_week": dow,
        "week_of_year": F.weekofyear(day).cast("int"),
        "quarter": F.quarter(day).cast("int"),
        "is_weekend": dow.isin(0, 6),
    }


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")
