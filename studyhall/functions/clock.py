"""Campus wall-clock arithmetic. Times are integer seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    substring_index,
    trunc,
    unix_date,
    when,
)

HOUR = 3_600
NOON = 12 * HOUR
DAY = 24 * HOUR

TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_time(text: Column) -> Column:
    """Parse a strict ``HH:mm:ss`` string into seconds since midnight, or null if it is invalid."""
    return when(text.rlike(rf"\A{TIME_OF_DAY}\z"), time_to_seconds(text))


def time_to_seconds(text: Column) -> Column:
    """Convert an already validated ``TIME_OF_DAY`` string, optionally padded, to seconds since midnight."""
    digits = replace(text, lit(":")).try_cast("int")
    return (
        (digits / 10_000).cast("int") * HOUR
        + (digits / 100).cast("int") % 100 * 60
        + digits % 100
    )


def format_time(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (hour_of_day(seconds), (seconds % HOUR / 60).cast("int"), seconds % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def hour_of_day(seconds: Column) -> Column:
    """Extract the hour (0 to 23) from seconds since midnight."""
    return (seconds / HOUR).cast("int")


def to_epoch_seconds(date_col: str = "date", time_col: str = "time") -> Column:
    """Combine date and time-of-day columns into seconds since 1970-01-01."""
    return unix_date(date_col).cast("bigint") * DAY + col(time_col)


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(seconds / DAY).cast("int"))


def epoch_to_time_of_day(seconds: Column) -> Column:
    """Convert epoch seconds to seconds since midnight."""
    return pmod(seconds, DAY).cast("int")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(trunc(date, "month").cast("string"), "-", 2)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between two times of day. An ``end`` before ``start`` is treated as the next day."""
    return end - start + when(end < start, DAY).otherwise(0)
