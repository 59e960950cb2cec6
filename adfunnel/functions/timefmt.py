"""Wall-clock and epoch time handling, all as built-in column expressions.

Wall-clock values stay TIMESTAMP_NTZ from parse to output, so results never
depend on the session time zone.  Epochs are converted with an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wall-clock text: date, a space, a time, and an optional fraction of a second.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_wallclock(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional fraction as TIMESTAMP_NTZ, else NULL."""
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def format_wallclock(ts: Column) -> Column:
    """TIMESTAMP_NTZ as 'yyyy-MM-dd HH:mm:ss' (fraction dropped)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def same_day(a: Column, b: Column) -> Column:
    return F.to_date(a) == F.to_date(b)


def same_hour(a: Column, b: Column) -> Column:
    """Same hour, date included."""
    return same_day(a, b) & (F.hour(a) == F.hour(b))


def same_minute(a: Column, b: Column) -> Column:
    """Same minute, date included."""
    return same_hour(a, b) & (F.minute(a) == F.minute(b))


#: Epoch milliseconds a day inside 0001-01-01 and 9999-12-31, so that no time zone leaves these years.
FIRST_MILLIS, LAST_MILLIS = -62_135_510_400_000, 253_402_214_400_000


def local_time_of_millis(millis: Column, zone: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ in ``zone`` of an epoch in milliseconds; NULL outside the years 1 to 9999."""
    readable = millis.between(FIRST_MILLIS, LAST_MILLIS)
    utc = F.when(readable, F.timestamp_add("MILLISECOND", F.when(readable, millis), epoch_ntz()))
    if zone.upper() in ("UTC", "Z", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_time_of_seconds(seconds: Column, zone: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ in ``zone`` of an epoch in seconds."""
    return local_time_of_millis(seconds * F.lit(1000), zone)


def integer_text(text: Column) -> Column:
    """BIGINT of a text holding only an optionally signed integer, else NULL."""
    return F.when(text.rlike(r"^-?\d+$"), text.try_cast("bigint"))
