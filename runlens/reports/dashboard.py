"""Dashboard reports. Most take pre-aggregated totals from ``event_totals`` or ``aggregate_fact_totals``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.json_text import is_scalar, object_entries
from runlens.functions.measures import (
    MEASURE_NAMES,
    TOTALS_SCHEMA,
    derive_measures_from_totals,
    success_rate_from_counts,
    sum_or_zero,
    roll_up_totals,
    aggregate_event_totals,
)
from runlens.functions.statuses import is_failure
from runlens.functions.text import fold
from runlens.operators.calendar import build_calendar, explode_trailing_window
from runlens.operators.measures import rollup_measures, slice_measures
from runlens.operators.quantiles import with_rank_by_count
from runlens.session import pin


def summarize_by_day(
    totals: DataFrame, today: date, trailing_days: int = 7
) -> DataFrame:
    """Compute the measures and a trailing success rate for every calendar day, including days without events."""
    daily_totals = pin(
        totals.dropna(subset=["date_key"])
        .groupBy("date_key", "calendar_date")
        .agg(*roll_up_totals())
    )
    trailing_rate_column = f"success_rate_{trailing_days}d"
    daily_stats = (
        explode_trailing_window(daily_totals, "calendar_date", trailing_days)
        .groupBy("calendar_date")
        .agg(
            *(
                sum_or_zero(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in TOTALS_SCHEMA
            ),
            success_rate_from_counts(F.sum("events"), F.sum("failures")).alias(
                trailing_rate_column
            ),
        )
    )
    all_days = (
        build_calendar(daily_totals, today)
        .join(daily_stats, "calendar_date", "left")
        .fillna(0, [*TOTALS_SCHEMA, trailing_rate_column])
    )
    return all_days.select(
        "date_key",
        "calendar_date",
        "day_name",
        *derive_measures_from_totals(),
        trailing_rate_column,
    )


def summarize_by_entity(totals: DataFrame) -> DataFrame:
    """Compute the measures per run or activity name, ranked by failure count within each entity type."""
    entity_columns = ["entity_key", "entity_type", "entity_name"]
    entity_measures = pin(
        slice_measures(totals, entity_columns).withColumn("peers", fold("entity_type"))
    )
    ranked = with_rank_by_count(entity_measures, ["peers"], "failures", "rank")
    rank = F.when(F.col("entity_key").isNotNull(), F.col("rank"))
    return ranked.select(*entity_columns, *MEASURE_NAMES, rank.alias("failure_rank"))


def summarize_by_status(totals: DataFrame) -> DataFrame:
    """Compute the measures per status. ``failures`` ignores the status filter, while the ``own_`` columns apply it."""
    own_failures = F.when(is_failure(), F.col("events")).otherwise(0)
    return slice_measures(totals, ["status_key", "status"]).withColumns(
        {
            "own_failures": own_failures,
            "own_success_rate": success_rate_from_counts(F.col("events"), own_failures),
        }
    )


def summarize_by_resource_hierarchy(totals: DataFrame) -> DataFrame:
    """Roll up the measures by subscription, resource group and resource, including the grand total."""
    levels = ["subscription_id", "resource_group_name", "resource_id"]
    return rollup_measures(
        totals.withColumns({name: fold(name) for name in levels}), levels
    )


def top_failing_operations(totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the operations with the most failures, excluding null keys and breaking ties by the smallest key."""
    operation_columns = ["operation_key", "operation_name"]
    sort_order = [F.desc("failures"), F.asc("operation_key")]
    failing_operations = slice_measures(
        totals, operation_columns, where=F.col("operation_key").isNotNull()
    ).where(F.col("failures") > 0)
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return (
        failing_operations.orderBy(*sort_order)
        .limit(limit)
        .select(rank.alias("failure_rank"), *operation_columns, *MEASURE_NAMES)
    )


def summarize_by_tag(events: DataFrame) -> DataFrame:
    """Compute the measures per normalized tag. A tag is a top-level entry of ``tags_json`` with a scalar value."""
    scalar_entries = F.filter(
        object_entries(F.col("tags_json")), lambda entry: is_scalar(entry["value"])
    )
    tags = F.transform(
        scalar_entries,
        lambda entry: F.struct(
            fold(entry["key"]).alias("tag_key"),
            fold(entry["value"].cast("string")).alias("tag_value"),
        ),
    )
    # Many events share the same tags_json, so aggregate first to parse each distinct string only once.
    exploded_tags = (
        events.groupBy("tags_json")
        .agg(*aggregate_event_totals())
        .select(*TOTALS_SCHEMA, F.inline(F.array_distinct(tags)))
    )
    totals = exploded_tags.groupBy("tag_key", "tag_value").agg(*roll_up_totals())
    return totals.select("tag_key", "tag_value", *derive_measures_from_totals())
