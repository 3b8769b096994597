"""Exchange-local time expressions. Timestamps are naive, so the session time zone has no effect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    lit,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    substring,
    substring_index,
    unix_date,
    when,
)

from halfpast.settings import DateRange

QUARTER_HOUR = dt.timedelta(minutes=15)

# First and last regular bars (09:45 and 16:00), as 15-minute slots since midnight.
FIRST_SLOT, LAST_SLOT = 39, 64

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_REGULAR_TIMES = [
    f"{n // 4:02}:{n % 4 * 15:02}:00" for n in range(FIRST_SLOT, LAST_SLOT + 1)
]


def is_time_of_day(time_str: Column) -> Column:
    """Return whether a string matches ``HH:MM:SS``, with up to six optional fractional digits."""
    # Fast path: most bars have regular times, so a set lookup avoids the regex.
    return time_str.isin(_REGULAR_TIMES) | time_str.rlike(_TIME_OF_DAY_PATTERN)


def compose_timestamp(day: Column, time_str: Column) -> Column:
    """Combine a date and a time-of-day string into a timestamp."""
    epoch_day_ts = concat(lit("1970-01-01 "), time_str).try_cast("timestamp_ntz")
    return epoch_day_ts + unix_date(day).cast("interval day")


def _midnight() -> Column:
    return col("trade_date").cast("timestamp_ntz")


def at_time(time: dt.time) -> Column:
    """Return the timestamp for the given time on the row's trade date."""
    return _midnight() + expr(f"INTERVAL '{time.isoformat()}' HOUR TO SECOND")


def is_after(cutoff: dt.time) -> Column:
    """Return whether the bar timestamp is strictly after the cutoff."""
    return col("ts") > at_time(cutoff)


def is_at(time: dt.time) -> Column:
    """Return whether the bar timestamp is exactly at the given time."""
    return col("ts") == at_time(time)


def slot_number(width: dt.timedelta = QUARTER_HOUR) -> Column:
    """Return the number of ``width`` intervals from midnight to the bar timestamp, rounded up."""
    elapsed = col("ts") - _midnight() + lit(width - dt.timedelta(microseconds=1))
    return call_function("div", elapsed, lit(width)).cast("int")


def slot_end(slot: Column) -> Column:
    """Return the end timestamp of a 15-minute slot on the row's trade date."""
    return _midnight() + slot * lit(QUARTER_HOUR)


def parse_file_name_date(name: Column) -> Column:
    """Parse the trailing ``YYYYMMDD`` or ``YYYY-MM-DD`` of a CSV file stem, ignoring any prefix."""
    stem = replace(substring_index(name, ".csv", 1), lit("-"))
    return _insert_date_dashes(substring(stem, -8, 8)).try_cast("date")


def parse_date(date_str: Column) -> Column:
    """Parse a ``YYYY-MM-DD``, ``YYYYMMDD`` or ``MM/DD/YYYY`` date; return null otherwise."""
    # Casting an ISO date is several times faster than parsing with a pattern.
    return (
        when(
            date_str.contains("/"),
            regexp_replace(date_str, _US_DATE_PATTERN, "$3-$1-$2").try_cast("date"),
        )
        .when(
            octet_length(date_str) == 8, _insert_date_dashes(date_str).try_cast("date")
        )
        .when(octet_length(date_str) >= 10, date_str.try_cast("date"))
    )


def _insert_date_dashes(digits: Column) -> Column:
    return overlay(overlay(digits, lit("-"), 7, 0), lit("-"), 5, 0)


def is_within(day: Column, date_range: DateRange) -> Column:
    """Return whether a date falls within an inclusive range."""
    start, end = (
        lit(bound.isoformat()).cast("date")
        for bound in (date_range.start, date_range.end)
    )
    return day.between(start, end)
