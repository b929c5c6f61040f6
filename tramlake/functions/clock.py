"""Expressions for timetable times such as ``7:05:00`` or ``25:10:30``; hours may exceed 23."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, substring, substring_index, when

from tramlake.functions import ColumnOrName, as_column

CLOCK_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"

# Inclusive hour range of each time-of-day category. All other hours default to night.
MORNING_PEAK = (6, 8)
AFTERNOON_PEAK = (15, 17)
HOUR_CATEGORIES = {
    "morning_peak": MORNING_PEAK,
    "midday": (9, 14),
    "afternoon_peak": AFTERNOON_PEAK,
    "evening": (18, 21),
}
DEFAULT_HOUR_CATEGORY = "night"

HourCategories = Mapping[str, tuple[int, int]]


def is_valid_clock_time(clock_time: ColumnOrName) -> Column:
    """Check whether the string exactly matches H:MM:SS or HH:MM:SS."""
    return as_column(clock_time).rlike(CLOCK_TIME_PATTERN)


def clock_seconds_unchecked(clock_time: ColumnOrName) -> Column:
    """Convert an already validated time string to seconds since midnight."""
    minutes = substring(clock_time, -5, 2).try_cast("int")
    seconds = substring(clock_time, -2, 2).try_cast("int")
    return _parse_hours(clock_time) * 3600 + minutes * 60 + seconds


def clock_seconds(clock_time: ColumnOrName) -> Column:
    """Convert a time string to seconds since midnight of the service day, or null if invalid."""
    return when(is_valid_clock_time(clock_time), clock_seconds_unchecked(clock_time))


def clock_hour(clock_time: ColumnOrName) -> Column:
    """Return the hour of day (0 to 23) of a time string, or null if invalid."""
    return when(is_valid_clock_time(clock_time), _parse_hours(clock_time) % 24)


def minute_of_day(seconds: ColumnOrName) -> Column:
    """Convert seconds since midnight to the minute of day (0 to 1439)."""
    return (floor(as_column(seconds) / 60) % 1440).cast("int")


def time_of_day_category(
    hour: ColumnOrName, categories: HourCategories = HOUR_CATEGORIES
) -> Column:
    """Return the first category whose range contains the hour, or the default category."""
    hour = as_column(hour)
    cases = [
        when(hour.between(start, end), name)
        for name, (start, end) in categories.items()
    ]
    return coalesce(*cases, when(hour.isNotNull(), DEFAULT_HOUR_CATEGORY))


def is_rush_hour(hour: ColumnOrName) -> Column:
    """Check whether the hour is in the morning or afternoon peak."""
    peaks = (MORNING_PEAK, AFTERNOON_PEAK)
    return as_column(hour).isin(
        [h for start, end in peaks for h in range(start, end + 1)]
    )


def _parse_hours(clock_time: ColumnOrName) -> Column:
    return substring_index(clock_time, ":", 1).try_cast("int")
