"""US federal holidays as a column expression."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, lit, when

from reelmart.functions._column import ColumnOrName
from reelmart.functions.dates import FRIDAY, MONDAY, THURSDAY, day_of

# The year in which the rules below took effect.
FIRST_YEAR = 1986

# Holidays on a fixed date: (month, day, first year).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, FIRST_YEAR),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, FIRST_YEAR),
    "Veterans Day": (11, 11, FIRST_YEAR),
    "Christmas Day": (12, 25, FIRST_YEAR),
}

# Holidays on a given weekday: (month, weekday, earliest day of the month it can fall on).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15),
    "Washington's Birthday": (2, MONDAY, 15),
    "Memorial Day": (5, MONDAY, 25),
    "Labor Day": (9, MONDAY, 1),
    "Columbus Day": (10, MONDAY, 8),
    "Thanksgiving": (11, THURSDAY, 22),
}


def is_holiday(value: ColumnOrName) -> Column:
    """Return true for a federal holiday or its observed date; null before 1986.

    A fixed-date holiday is observed on the preceding Friday if it falls on a Saturday, and on the
    following Monday if on a Sunday. This can cross a year boundary: 2021-12-31 is a holiday.
    """
    day = day_of(value)
    year = F.year(day)
    code = _encode_day(F.month(day), dayofmonth(day), F.weekday(day))
    is_match = lit(False)
    for first_year, codes in _build_holiday_codes().items():
        is_match |= (year >= first_year) & code.isin(codes)
    return when(year >= FIRST_YEAR, is_match)


def _encode_day(month, day, weekday):
    """Encode month, day and weekday as a single integer key for holiday lookups."""
    return month * 1000 + day * 10 + weekday


def _build_holiday_codes() -> dict[int, list[int]]:
    """Precompute holiday codes by first effective year, so each row needs only a set lookup."""
    codes = defaultdict(list)
    for month, day, first_year in FIXED_HOLIDAYS.values():
        before, after = (
            date(first_year, month, day) + timedelta(days=offset) for offset in (-1, 1)
        )
        codes[first_year] += [_encode_day(month, day, weekday) for weekday in range(7)]
        codes[first_year].append(_encode_day(before.month, before.day, FRIDAY))
        codes[first_year].append(_encode_day(after.month, after.day, MONDAY))
    for month, weekday, earliest in FLOATING_HOLIDAYS.values():
        codes[FIRST_YEAR] += [
            _encode_day(month, day, weekday) for day in range(earliest, earliest + 7)
        ]
    return codes
