"""Calendar expressions: date parts, payday distances and cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(date: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_c(date))


def date_parts(date: Column | str = "date") -> dict[str, Column]:
    d = _c(date)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "weekday": weekday(d)}


def payday_features(day: Column | str = "day", wday: Column | str = "weekday") -> dict[str, Column]:
    """Distances to the paydays at the turn and the middle of the month.

    ``d1`` treats every month as 31 days long, so day 31 is one day from the
    next month's first.
    """
    day, wday = _c(day), _c(wday)
    d1 = F.least(day - 1, F.lit(32) - day)
    return {"d1": d1, "d15": F.abs(day - 15),
            "payday_dow": d1 * (wday + 1) / F.lit(7.0)}


def cyclical_features(month: Column | str = "month", wday: Column | str = "weekday",
                      day: Column | str = "day") -> dict[str, Column]:
    """Sine and cosine encodings of month of year, weekday and day of month."""
    month, wday, day = _c(month), _c(wday), _c(day)
    two_pi = 2 * math.pi
    return {
        "m_s": F.sin(two_pi * month / 12), "m_c": F.cos(two_pi * month / 12),
        "dw_s": F.sin(two_pi * wday / 7), "dw_c": F.cos(two_pi * wday / 7),
        "dm_s": F.sin(two_pi * day / 31), "dm_c": F.cos(two_pi * day / 31),
    }
