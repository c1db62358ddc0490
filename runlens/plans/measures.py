"""Jobs that report the five measures: events, failures, success rate, mean duration and mean latency."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.measures import MEASURE_INPUT_COLUMNS
from runlens.functions.text import is_one_of
from runlens.operators.events import ACTIVITY
from runlens.operators.measures import (
    cube_measures,
    event_totals,
    rollup_measures,
    slice_measures,
)
from runlens.plans.star import TODAY
from runlens.reports import dashboard
from runlens.schemas import (
    CATEGORY,
    ENTITY,
    OPERATION,
    RESOURCE,
    SEVERITY,
    SOURCE,
    STATUS,
    Dimension,
)
from runlens.sources.dataset import Dataset


def headline_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five measures over the entire fact table."""
    return slice_measures(_load_totals(spark, data_dir))


def measures_by_day(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the measures for every calendar day, with a trailing seven-day success rate."""
    return dashboard.summarize_by_day(_load_totals(spark, data_dir, dated=True), today)


def measures_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by year, quarter, month and week, including the grand total."""
    return rollup_measures(
        _load_totals(spark, data_dir, dated=True),
        ["year", "quarter", "month_number", "week_of_year"],
    )


def measures_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures for each run or activity name, ranked by failure count."""
    return dashboard.summarize_by_entity(_load_totals(spark, data_dir, ENTITY))


def measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per status, reporting failures both with and without the status filter."""
    return dashboard.summarize_by_status(_load_totals(spark, data_dir))


def measures_resource_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the measures by subscription, resource group and resource, including the grand total."""
    return dashboard.summarize_by_resource_hierarchy(
        _load_totals(spark, data_dir, RESOURCE)
    )


def measures_source_severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the measures over source, severity and category."""
    return cube_measures(
        _load_totals(spark, data_dir, SOURCE, SEVERITY, CATEGORY),
        ["source", "severity", "category"],
    )


def measures_with_slicers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2024, 12, 31),
    entity_types: Iterable[str] = (ACTIVITY,),
    statuses: Iterable[str] = ("Succeeded", "Cancelled"),
) -> DataFrame:
    """Compute the measures per resource with slicers applied on date, entity type and status."""
    slicer_filter = F.col("calendar_date").between(first_day, last_day) & is_one_of(
        "entity_type", entity_types
    )
    totals = _load_totals(spark, data_dir, ENTITY, RESOURCE, dated=True)
    return slice_measures(
        totals,
        ["resource_key", "resource_name"],
        where=slicer_filter,
        statuses=statuses,
    )


def top_failing_operations(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the operations with the most failures, along with their measures."""
    return dashboard.top_failing_operations(
        _load_totals(spark, data_dir, OPERATION), limit
    )


def measures_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per tag, such as team or environment, to attribute workload and failures to owners."""
    return dashboard.summarize_by_tag(
        Dataset(spark, data_dir).events("tags_json", *MEASURE_INPUT_COLUMNS)
    )


def _load_totals(
    spark: SparkSession, data_dir: str, *dimensions: Dimension, dated: bool = False
) -> DataFrame:
    """Load event totals grouped by status and the given stored dimensions, and by day if ``dated`` is set."""
    data = Dataset(spark, data_dir)
    natural_keys = [
        name for dimension in dimensions for name in dimension.event_columns
    ]
    events = data.events(
        *MEASURE_INPUT_COLUMNS, *natural_keys, *(["date_key"] if dated else [])
    )
    return event_totals(events, data.dimensions(STATUS, *dimensions))
