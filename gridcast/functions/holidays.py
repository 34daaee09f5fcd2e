"""National statutory holiday calendar, generated as a Spark DataFrame.

Movable feasts follow Easter Sunday, computed per year with the Gregorian
computus (the anonymous Gregorian algorithm, as published by Meeus) in
integer column arithmetic, so the calendar for any span of years is one
``sequence`` explode and a few projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date statutory holidays: (month, day, label).
FIXED_HOLIDAYS = [
    (1, 1, "New Year's Day"),
    (1, 6, "Epiphany"),
    (5, 1, "Labour Day"),
    (5, 3, "Constitution Day"),
    (8, 15, "Assumption Day"),
    (11, 1, "All Saints' Day"),
    (11, 11, "Independence Day"),
    (12, 25, "Christmas Day"),
    (12, 26, "Second Day of Christmas"),
]

# Movable statutory holidays: (days after Easter Sunday, label).
EASTER_OFFSETS = [
    (0, "Easter Sunday"),
    (1, "Easter Monday"),
    (49, "Pentecost Sunday"),
    (60, "Corpus Christi"),
]


def easter_sunday(year: Column) -> Column:
    """Date of Gregorian Easter Sunday for an integer ``year`` column."""
    y = year
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def holiday_calendar_for_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """All statutory holidays of the years in ``years``: one row per distinct day.

    Returns ``(day date, holiday_name string)``; a day that two rules name
    keeps the first name in rule order.
    """
    fixed = F.array(
        *[
            F.struct(
                F.make_date(F.col(year_col), F.lit(m), F.lit(d)).alias("day"),
                F.lit(name).alias("holiday_name"),
                F.lit(n).alias("rule"),
            )
            for n, (m, d, name) in enumerate(FIXED_HOLIDAYS)
        ]
    )
    easter = easter_sunday(F.col(year_col))
    movable = F.array(
        *[
            F.struct(
                F.date_add(easter, off).alias("day"),
                F.lit(name).alias("holiday_name"),
                F.lit(len(FIXED_HOLIDAYS) + n).alias("rule"),
            )
            for n, (off, name) in enumerate(EASTER_OFFSETS)
        ]
    )
    days = years.select(F.explode(F.concat(fixed, movable)).alias("h")).select("h.*")
    return (
        days.groupBy("day")
        .agg(F.min(F.struct("rule", "holiday_name")).alias("first"))
        .select("day", F.col("first.holiday_name").alias("holiday_name"))
    )

