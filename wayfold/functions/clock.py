"""Column expressions for GPS logger time formats: date/time strings and fractional serial days.

Times are processed as integer Unix epoch seconds, which is much cheaper than timestamp
arithmetic, and returned as timestamps without a time zone (``timestamp_ntz``). No result depends
on the session time zone or on daylight-saving rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column

HOUR_S = 3_600
DAY_S = 86_400
LOCAL_OFFSET_S = 8 * HOUR_S

# Serial days count from 1899-12-30. These are the values for 1970-01-01 and Monday 1900-01-01.
SERIAL_OF_UNIX_EPOCH = 25_569
SERIAL_OF_FIRST_MONDAY = 2

# yyyy-MM-dd and HH:mm:ss in ASCII digits. Casts alone would also accept strings such as "14:05".
_DATE_PATTERN = r"(?!0000)\d{4}-[01]\d-[0-3]\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_date(date_str: ColumnOrName) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid.

    Trailing characters are ignored because some loggers append ``00:00:00``.
    """
    matches_pattern = as_column(date_str).rlike(rf"\A{_DATE_PATTERN}")
    return F.when(matches_pattern, F.substring(date_str, 1, 10).try_cast("date"))


def is_time_of_day(time_str: ColumnOrName) -> Column:
    """Check whether the entire string is a valid ``HH:mm:ss`` time."""
    return as_column(time_str).rlike(rf"\A{_TIME_PATTERN}\z")


def parse_seconds(date_str: ColumnOrName, time_str: ColumnOrName) -> Column:
    """Parse date and time strings into epoch seconds, returning null unless both are valid."""
    hours, minutes, seconds = (
        F.substring(time_str, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    time_of_day = F.when(
        is_time_of_day(time_str), hours * HOUR_S + minutes * 60 + seconds
    )
    return F.unix_date(parse_date(date_str)).cast("bigint") * DAY_S + time_of_day


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, as a decimal with microsecond precision."""
    return seconds_between(_unix_epoch(), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return _unix_epoch() + F.expr("INTERVAL 1 SECOND") * as_column(seconds)


def to_epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to whole days since the Unix epoch."""
    return F.floor(as_column(seconds) / DAY_S).cast("int")


def date_from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(to_epoch_day(seconds))


def hour_from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Extract the hour of the day (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(seconds, DAY_S) / HOUR_S).cast("int")


def week_index(serial_day: ColumnOrName) -> Column:
    """Count Monday-to-Sunday weeks since 1900-01-01. Unlike ISO weeks, these never reset."""
    return ((as_column(serial_day) - SERIAL_OF_FIRST_MONDAY) / 7).try_cast("bigint")


def week_start_date(index: ColumnOrName) -> Column:
    """Return the start date of a :func:`week_index`, or null if the index is out of range."""
    index = as_column(index)
    epoch_day = index * 7 + (SERIAL_OF_FIRST_MONDAY - SERIAL_OF_UNIX_EPOCH)
    return F.when(index.between(-90_000, 400_000), F.date_from_unix_date(epoch_day))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def format_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp that has no fractional seconds as ``HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), " ", -1)
