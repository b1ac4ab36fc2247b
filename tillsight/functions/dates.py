"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONTH_FIRST_TIME = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)


def timestamp_literal(value: date | str | None) -> Column:
    """Build a `timestamp_ntz` literal, passed as a string to avoid time zone conversion."""
    return F.lit(value and str(value)).cast("timestamp_ntz")


def quarter_start(col_name: str) -> Column:
    """Return the first day of the calendar quarter for a date or timestamp."""
    return F.trunc(F.col(col_name).cast("date"), "quarter")


def month_end(col_name: str) -> Column:
    """Return the last day of the month for a date or timestamp."""
    return F.last_day(F.col(col_name).cast("date"))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would use the session time zone."""
    midnight = F.col(col_name).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(col_name))


def days_before(timestamp: Column, days: Column | int) -> Column:
    """Subtract the given number of 24-hour periods from a timestamp."""
    return timestamp - F.make_dt_interval(F.lit(days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps. `datediff` would count date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def to_utc_wall_time(instant: Column) -> Column:
    """Convert an instant to UTC wall-clock time as a `timestamp_ntz`."""
    return timestamp_literal("1970-01-01") + (instant - F.timestamp_seconds(F.lit(0)))


def parse_export_time(text: Column, time_format: str | None = None) -> Column:
    """Read `2023-01-05 09:30:00` or, month first, `1/5/2023 9:30`; anything else gives null.

    A Spark datetime pattern such as `dd.MM.yyyy HH:mm` replaces those two formats.
    """
    if time_format:
        utc_timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X")
        )
        return to_utc_wall_time(utc_timestamp)
    iso_text = F.when(text.rlike(ISO_TIME), text).when(
        text.rlike(MONTH_FIRST_TIME),
        F.regexp_replace(text, MONTH_FIRST_TIME, "$3-$1-$2 $4:00"),
    )
    return iso_text.try_cast("timestamp_ntz")
