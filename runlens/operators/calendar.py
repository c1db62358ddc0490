"""Build the calendar dimension and trailing windows over daily rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import date_key, date_from_key

# Lookback from today that the calendar covers when no event has a date.
EMPTY_CALENDAR_PADDING = timedelta(days=30)


def derive_calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar columns for a date, using ISO weeks, calendar years and Sunday as day 1."""
    return {
        "date_key": date_key(day),
        "calendar_date": day,
        "year": F.year(day).cast("smallint"),
        "quarter": F.quarter(day).cast("tinyint"),
        "month_number": F.month(day).cast("tinyint"),
        "month_name": F.date_format(day, "MMMM"),
        "week_of_year": F.weekofyear(day).cast("tinyint"),
        "day_of_month": F.dayofmonth(day).cast("tinyint"),
        "day_of_week": F.dayofweek(day).cast("tinyint"),
        "day_name": F.date_format(day, "EEEE"),
    }


def compute_date_bounds(df: DataFrame, today: date) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of the input's ``date_key`` range."""
    return df.agg(
        F.coalesce(
            date_from_key(F.min("date_key")), F.lit(today - EMPTY_CALENDAR_PADDING)
        ).alias("first_day"),
        F.coalesce(date_from_key(F.max("date_key")), F.lit(today)).alias("last_day"),
    )


def build_date_spine(bounds: DataFrame) -> DataFrame:
    """Return one row per ``day`` from ``first_day`` to ``last_day``, inclusive."""
    return bounds.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))


def build_calendar(df: DataFrame, today: date) -> DataFrame:
    """Build a contiguous calendar dimension covering the input's ``date_key`` range."""
    return (
        build_date_spine(compute_date_bounds(df, today))
        .withColumns(derive_calendar_attributes(F.col("day")))
        .drop("day")
    )


def explode_trailing_window(
    daily: DataFrame, day_column: str, window_days: int
) -> DataFrame:
    """Replicate each row across ``window_days`` days, starting with its own, and add its ``age`` in days.

    Grouping the result by day aggregates over a trailing window, even if the input has missing days.
    """
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    return exploded.withColumn(day_column, F.date_add(day_column, F.col("age")))
