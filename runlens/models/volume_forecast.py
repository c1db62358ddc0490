"""Forecast next week's hourly raw row counts per category."""

import json
import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import folded
from runlens.functions.times import truncate_to_hour, timestamp_literal
from runlens.session import pin

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_MEAN_BLEND_WEIGHT = 0.125
# Days below this fraction of the median volume are treated as outages and excluded from training.
_OUTAGE_THRESHOLD_RATIO = 0.25


def aggregate_hourly_volume(raw: DataFrame) -> DataFrame:
    """Count raw ``rows`` per normalized category and ingestion hour."""
    hour = truncate_to_hour(F.col("ingest_utc")).alias("hour_utc")
    return raw.groupBy(folded("category"), hour).agg(F.count("*").alias("rows"))


def forecast_volume(
    volume: DataFrame,
    start: datetime,
    horizon: timedelta = timedelta(days=7),
    half_life: timedelta = timedelta(days=28),
) -> DataFrame:
    """Return hourly forecast and actual row counts from ``start`` onwards for each category seen before it.

    The forecast is the category's hour-of-day baseline multiplied by the overall day-of-week level. It is trained
    on the full history excluding outages, with daily weights that decay exponentially by ``half_life``.
    ``start`` must be on the hour, and data at or after it never affects the forecast.
    """
    hour = F.col("hour_utc")
    day_offset = F.floor(
        (hour - timestamp_literal(start)).cast("bigint") / _DAY.total_seconds()
    )
    is_history = hour < timestamp_literal(start)
    volume = pin(volume)
    # This list and the daily levels have one entry per day, so they are small enough to collect or broadcast.
    history_days = volume.where(is_history).agg(F.collect_set(day_offset)).first()[0]
    hourly = _fill_missing_hours(
        volume, is_history, start, [*history_days, *range(math.ceil(horizon / _DAY))]
    )
    hourly = pin(
        hourly.where(hour < timestamp_literal(start + horizon)).withColumn(
            "day", day_offset
        )
    )

    weight = F.pow(
        F.lit(2.0), (F.col("day") - max(history_days, default=0)) / (half_life / _DAY)
    )
    training_columns = {"relative": F.col("rows") / F.col("level"), "weight": weight}
    weighted = hourly.join(
        F.broadcast(_compute_daily_levels(hourly)), "day"
    ).withColumns(
        {
            name: F.when(F.col("teaches"), value)
            for name, value in training_columns.items()
        }
    )
    forecast = _with_seasonal_baseline(weighted).withColumn(
        "forecast_rows", F.coalesce(F.col("usual") * F.col("level"), F.lit(0.0))
    )
    future = forecast.where(~is_history)
    return future.select(
        "category", "hour_utc", F.col("rows").alias("actual_rows"), "forecast_rows"
    )


def _with_seasonal_baseline(hourly: DataFrame) -> DataFrame:
    """Add ``usual``, the baseline of ``relative`` per category and hour of day.

    The baseline is mostly the weighted median, which is robust to spikes and minimizes absolute error. Blending in
    a small share of the weighted mean keeps sparse categories from being forecast as zero.
    """
    seasonal_window = Window.partitionBy("category", F.hour("hour_utc"))
    relative = F.col("relative")
    weight = F.col("weight")
    cumulative = hourly.withColumns(
        {
            "total": F.sum(weight).over(seasonal_window),
            "so_far": F.sum(weight).over(seasonal_window.orderBy(relative)),
        }
    )
    median = F.min(F.when(2 * F.col("so_far") >= F.col("total"), relative)).over(
        seasonal_window
    )
    mean = F.try_divide(
        F.sum(weight * relative).over(seasonal_window),
        F.sum(weight).over(seasonal_window),
    )
    return cumulative.withColumn(
        "usual", (1 - _MEAN_BLEND_WEIGHT) * median + _MEAN_BLEND_WEIGHT * mean
    )


def _fill_missing_hours(
    volume: DataFrame, is_history: Column, start: datetime, day_offsets: list[int]
) -> DataFrame:
    """Return zero-filled hourly volume on the given day offsets from ``start`` for each category with history."""
    categories = volume.where(is_history).select("category").distinct()
    category_days = categories.withColumn(
        "day", F.explode(F.from_json(F.lit(json.dumps(day_offsets)), "array<int>"))
    )
    day_start = timestamp_literal(start) + F.make_dt_interval(F.col("day"))
    day_hours = F.sequence(day_start, day_start + F.lit(_DAY - _HOUR), F.lit(_HOUR))
    hour_spine = category_days.select(
        "category", F.explode(day_hours).alias("hour_utc")
    )
    grouped = hour_spine.unionByName(volume, allowMissingColumns=True).groupBy(
        "category", "hour_utc"
    )
    hourly_counts = grouped.agg(
        F.zeroifnull(F.sum("rows")).alias("rows"),
        F.bool_or(F.isnull("rows")).alias("is_wanted"),
    )
    return hourly_counts.where("is_wanted").drop("is_wanted")


def _compute_daily_levels(hourly: DataFrame) -> DataFrame:
    """Return each day offset's expected total volume (``level``) and whether it is used for training (``teaches``)."""
    row_count = F.col("rows")
    daily = hourly.groupBy("day").agg(
        F.sum(row_count).alias("rows"), F.weekday(F.min("hour_utc")).alias("weekday")
    )
    day_type_window = Window.partitionBy(F.col("weekday") >= 5)
    is_active_history = (F.col("day") < 0) & (row_count > 0)
    outage_threshold = _OUTAGE_THRESHOLD_RATIO * F.median(
        F.when(is_active_history, row_count)
    ).over(day_type_window)
    daily = daily.withColumn(
        "teaches", is_active_history & (row_count >= outage_threshold)
    )

    # A few weeks give few samples per day of week, so average its median with that of its day type (workday or weekend).
    median = F.median(F.when(F.col("teaches"), row_count))
    day_type_median = median.over(day_type_window)
    weekday_median = median.over(Window.partitionBy("weekday"))
    return daily.select(
        "day",
        "teaches",
        F.coalesce((day_type_median + weekday_median) / 2, day_type_median).alias(
            "level"
        ),
    )
