"""Date and calendar expressions.

They accept dates, timezone-naive timestamps and ISO strings. Values are never converted to
timezone-aware timestamps, so the session time zone cannot shift a row to another date.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_sub,
    dayofmonth,
    extract,
    get,
    lit,
    month,
    raise_error,
    regexp_extract,
    substring_index,
    weekday,
    weekofyear,
    when,
    year,
)

from reelmart.functions._column import ColumnOrName, as_column

# English day names, indexed by Spark's weekday() (Monday = 0).
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

# yyyy-MM-dd (year 1 or later), with an optional time and optional surrounding spaces.
_DATE_PATTERN = (
    r"\A *((?!0000)\d{4}-\d\d-\d\d)(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
)


def day_of(value: ColumnOrName) -> Column:
    """Return the date part of a date or timestamp."""
    return as_column(value).cast("date")


def to_calendar_date(value: ColumnOrName) -> Column:
    """Cast to a date. Malformed strings fail the job regardless of ANSI mode."""
    value = as_column(value)
    day = value.try_cast("date")
    error = raise_error(concat(lit("Not a date: "), value.cast("string")))
    return when(value.isNull() | day.isNotNull(), day).otherwise(error)


def parse_date_text(text: ColumnOrName) -> Column:
    """Parse a raw date string, returning null if it is not a valid ISO date.

    Stricter than a cast, which would parse '2024-03' as 1 March and ignore a malformed time.
    """
    return regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def date_key(value: ColumnOrName) -> Column:
    """Return the yyyyMMdd integer key that joins facts to the date dimension."""
    return month_key(value) * 100 + dayofmonth(day_of(value))


def month_key(value: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    day = day_of(value)
    return year(day) * 100 + month(day)


def month_label(value: ColumnOrName) -> Column:
    """Return the month as a yyyy-MM string, as used in partition directory names."""
    return substring_index(day_of(value).cast("string"), "-", 2)


def day_name(value: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(DAY_NAMES), weekday(day_of(value)))


def is_weekend(value: ColumnOrName) -> Column:
    return weekday(day_of(value)) >= SATURDAY


def iso_week(value: ColumnOrName) -> Column:
    """Return the ISO 8601 week, 1 to 53. Use it with `iso_year`, not the calendar year."""
    return weekofyear(day_of(value))


def iso_year(value: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), day_of(value))


def week_start(value: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    day = day_of(value)
    return date_sub(day, weekday(day))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from `start` to `end`, truncated toward zero."""
    elapsed = as_column(end) - as_column(start)
    return call_function("div", elapsed, lit(timedelta(seconds=1)))
