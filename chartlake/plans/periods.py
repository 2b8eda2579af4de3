"""Date dimension for live events, and event metrics rolled up along the date hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import rules
from chartlake.functions.dates import (
    enclosing_periods,
    month_label,
    quarter_label,
    utc_date,
)
from chartlake.functions.numbers import sum_or_zero


def calendar(events: DataFrame) -> DataFrame:
    """Return one row per day of the full UTC years the events span, or no rows for empty input."""
    first_year, last_year = (
        F.year(utc_date(agg_fn("event_timestamp"))) for agg_fn in (F.min, F.max)
    )
    year_range = events.agg(
        first_year.alias("first_year"), last_year.alias("last_year")
    )
    dates = year_range.selectExpr(
        "explode(sequence(make_date(first_year, 1, 1), make_date(last_year, 12, 31))) calendar_date"
    )
    date_col = F.col("calendar_date")
    return dates.select(
        date_col,
        F.year(date_col).cast("bigint").alias("year"),
        F.quarter(date_col).cast("bigint").alias("quarter_no"),
        quarter_label(date_col).alias("quarter"),
        F.month(date_col).cast("bigint").alias("month_no"),
        month_label(date_col).alias("month"),
        F.dayofmonth(date_col).cast("bigint").alias("day"),
    )


def rollup_by_period(events: DataFrame) -> DataFrame:
    """Aggregate event counts and listening time for each year, quarter, month and day with events.

    Events are aggregated by day once, then rolled up to the longer periods.
    """
    metrics = {
        "total_events": F.count("*"),
        "live_streams": F.count_if(F.expr(rules.IS_STREAM)),
        "completed_streams": F.count_if(F.expr(rules.IS_COMPLETED_STREAM)),
        "duration_sec": sum_or_zero("stream_duration_sec"),
    }
    daily_totals = events.groupBy(utc_date("event_timestamp").alias("day")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        daily_totals.select(F.inline(enclosing_periods(F.col("day"))), *metrics)
        .groupBy("level", "period_start", "label")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
