"""Calendar fields, their cyclical encodings and holiday flags."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week-ending Fridays of the four retail holidays, used when a dataset has no holiday calendar.
DEFAULT_CALENDAR = {
    "super_bowl": ("2010-02-12", "2011-02-11", "2012-02-10", "2013-02-08"),
    "labor_day": ("2010-09-10", "2011-09-09", "2012-09-07", "2013-09-06"),
    "thanksgiving": ("2010-11-26", "2011-11-25", "2012-11-23", "2013-11-29"),
    "christmas": ("2010-12-31", "2011-12-30", "2012-12-28", "2013-12-27"),
}
HOLIDAYS = tuple(DEFAULT_CALENDAR)
HOLIDAY_COLUMNS = [f"is_{name}" for name in HOLIDAYS]

_FIELDS = {
    "cal_year": F.year,
    "cal_month": F.month,
    "iso_week": F.weekofyear,
    "day_of_year": F.dayofyear,
    "cal_quarter": F.quarter,
}
CALENDAR_COLUMNS = [*_FIELDS, "week_sin", "week_cos", "month_sin", "month_cos"]


def default_holiday_weeks() -> list[tuple[date, str]]:
    return [
        (date.fromisoformat(day), name)
        for name, days in DEFAULT_CALENDAR.items()
        for day in days
    ]


def calendar_fields(date_col: Column) -> dict[str, Column]:
    """Derive calendar columns from a date. Only the week is ISO: 2010-01-01 is in year 2010 and week 53."""
    return {
        **{name: extract(date_col) for name, extract in _FIELDS.items()},
        **cyclical_encoding("week", F.weekofyear(date_col), 52),
        **cyclical_encoding("month", F.month(date_col), 12),
    }


def cyclical_encoding(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine, so the end of a period is adjacent to its start."""
    angle = value * math.tau / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def holiday_flags(
    holiday_col: Column, names: Sequence[str] = HOLIDAYS
) -> dict[str, Column]:
    """One-hot encode the week's holiday name, which is null in non-holiday weeks."""
    return {f"is_{name}": holiday_col.eqNullSafe(name).cast("int") for name in names}
