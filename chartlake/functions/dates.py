"""Strict date parsing and UTC date part extraction.

Malformed input returns null instead of failing the job. Results do not depend on the session
time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Casts accept many formats, so validate the format first. The cast rejects invalid calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format; null if invalid."""
    timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), timestamp)


def parse_iso_instant(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-ddTHH:mm:ssZ`` format; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ltz"),
    )


def format_iso_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)
    return F.concat(F.translate(utc_ntz.cast("string"), " ", "T"), F.lit("Z"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Extract the UTC hour of day (0 to 23) from a timestamp."""
    return F.pmod(epoch_hour(timestamp), HOURS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Extract the UTC date from a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / (SECONDS_PER_HOUR * HOURS_PER_DAY))
    return F.date_from_unix_date(epoch_days)


def in_utc_date_range(
    timestamp_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Build an inclusive UTC date range filter that supports predicate pushdown.

    Either bound can be ``None`` for an open-ended range.
    """
    condition = F.lit(True)
    if start_date:
        condition &= F.col(timestamp_col) >= datetime.combine(start_date, time.min, UTC)
    if end_date:
        condition &= F.col(timestamp_col) <= datetime.combine(end_date, time.max, UTC)
    return condition


def enclosing_periods(date_col: Column) -> Column:
    """Return a date's year, quarter, month and day as (level, period_start, label) structs."""
    periods = {
        "year": (F.trunc(date_col, "year"), F.year(date_col).cast("string")),
        "quarter": (F.trunc(date_col, "quarter"), quarter_label(date_col)),
        "month": (F.trunc(date_col, "month"), month_label(date_col)),
        "day": (date_col, F.dayofmonth(date_col).cast("string")),
    }
    return F.array(
        *(
            F.struct(
                F.lit(level).alias("level"),
                start.alias("period_start"),
                label.alias("label"),
            )
            for level, (start, label) in periods.items()
        )
    )


def quarter_label(date_col: Column) -> Column:
    """Return the quarter label for a date, such as ``Qtr 3``."""
    return F.format_string("Qtr %d", F.quarter(date_col))


def month_label(date_col: Column) -> Column:
    """Return the full English month name for a date."""
    return F.date_format(date_col, "MMMM")
