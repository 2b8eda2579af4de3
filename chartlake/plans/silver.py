"""Silver layer: bronze data with parsed dates and derived categories.

All transformations are row-level, so they also work on streaming DataFrames. Invalid values become
null; rows are never dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.functions.dates import parse_date, parse_utc_time, utc_date, utc_hour
from chartlake.functions.numbers import divide_half_up


def artists(bronze_df: DataFrame, run_date: date) -> DataFrame:
    """Add the latest release date, months since release as of ``run_date``, and listener tier."""
    months_since_release = release_age(F.expr(f"DATE '{run_date.isoformat()}'"))
    return (
        bronze_df.withColumn("latest_release_date", F.expr(rules.RELEASE_DATE))
        .withColumn("months_since_release", months_since_release)
        .withColumn("listener_tier", F.expr(rules.LISTENER_TIER))
        .drop("latest_release_year", "latest_release_month")
    )


def release_age(as_of_date: Column) -> Column:
    """Return the months from ``latest_release_date`` to ``as_of_date``, rounded to one decimal."""
    return (
        divide_half_up(
            F.datediff(as_of_date, "latest_release_date") * 10, rules.DAYS_PER_MONTH
        )
        / 10
    )


def tracks(bronze_df: DataFrame) -> DataFrame:
    """Convert the duration to minutes, rounded to two decimals, and add energy level and mood."""
    hundredths_of_a_minute = divide_half_up(F.col("duration_ms"), 600)
    derived_cols = {
        "duration_min": hundredths_of_a_minute / 100,
        "energy_level": F.expr(rules.ENERGY_LEVEL),
        "mood": F.expr(rules.MOOD),
    }
    return bronze_df.withColumns(derived_cols).drop("duration_ms")


def chart_history(bronze_df: DataFrame) -> DataFrame:
    """Parse ``week_date`` and flag top-ten and rising entries."""
    return with_chart_flags(
        bronze_df.withColumn("week_date", parse_date(F.col("week_date")))
    )


def with_chart_flags(entries: DataFrame) -> DataFrame:
    """Add the ``is_top10`` and ``is_rising`` flags. ``is_rising`` is null if the trend is null."""
    return entries.selectExpr(
        "*", f"{rules.IS_TOP10} AS is_top10", f"{rules.IS_RISING} AS is_rising"
    )


def streaming_events(bronze_df: DataFrame) -> DataFrame:
    """Parse the timestamp of play count events and add the UTC date and hour."""
    parsed_df = bronze_df.withColumn("timestamp", parse_utc_time(F.col("timestamp")))
    return parsed_df.withColumns(
        {"event_date": utc_date("timestamp"), "hour_of_day": utc_hour("timestamp")}
    )


def player_events(events: DataFrame) -> DataFrame:
    """Convert the numeric ``completed`` flag of stored player events to a boolean."""
    return events.withColumn("completed", F.expr("completed != 0"))


def to_file_event_rows(raw_events: DataFrame) -> DataFrame:
    """Convert player events read from files to the event table schema, recording the source file."""
    lineage_exprs = "bigint(NULL) AS message_id", "_metadata.file_path AS source_file"
    return player_events(raw_events.selectExpr("*", *lineage_exprs))
