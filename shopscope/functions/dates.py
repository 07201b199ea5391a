"""Calendar helpers for log dates and the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column | str) -> Column:
    """The date of text that is exactly ``yyyy-MM-dd`` and a real calendar day, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def season(d: Column) -> Column:
    """Meteorological season of a date: winter is December to February."""
    m = F.month(d)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isin(9, 10, 11), "autumn")
    )


def date_parts(d: Column) -> list[Column]:
    """Key (yyyymmdd as int), two-digit day and month, four-digit year and season."""
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("id_dim_date"),
        d.alias("log_date"),
        F.date_format(d, "dd").alias("day"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "yyyy").alias("year"),
        season(d).alias("season"),
    ]
