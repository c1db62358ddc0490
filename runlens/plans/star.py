"""Jobs that load the star schema, assign surrogate keys and validate it. Loads use copies of the stored dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.measures import MEASURE_INPUT_COLUMNS, aggregate_event_totals
from runlens.functions.text import fold
from runlens.loads import star
from runlens.loads.inbox import OffsetTracker
from runlens.loads.raw import append_deterministically
from runlens.operators.events import EVENT_CATEGORIES, normalize_events
from runlens.operators.fact import build_fact_rows, resolve_surrogate_keys
from runlens.operators.measures import enrich_totals, slice_measures
from runlens.reports import star_audit
from runlens.schemas import (
    CATEGORY,
    DIMENSION_TABLES,
    DIMENSIONS,
    ENTITY,
    MEMBER_COLUMNS,
    NATURAL_KEY_COLUMNS,
    OPERATION,
    RESOURCE,
    SEVERITY,
    SOURCE,
    STATUS,
    Dimension,
)
from runlens.session import run_concurrently, new_workspace_path, pin
from runlens.sources.dataset import RAW_TABLE, Dataset
from runlens.sources.raw_table import RawTable
from runlens.sources.star_store import StarStore

TODAY = date(2025, 1, 15)
"""Default end date of the calendar when no event has a date."""


def telemetry_end_to_end(
    spark: SparkSession, data_dir: str, today: date = TODAY, work_dir: str | None = None
) -> DataFrame:
    """Ingest pending broker messages, refresh the dimensions, and compute the measures per entity type."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "telemetry", fixed=[RAW_TABLE, *DIMENSION_TABLES]
    )
    raw = RawTable(spark, f"{work_dir}/raw", base=data.raw())
    store = StarStore(spark, f"{work_dir}/star")

    def ingest() -> None:
        for messages, batch_label in OffsetTracker(
            spark, f"{work_dir}/inbox"
        ).deliveries(data.messages()):
            append_deterministically(messages, raw, batch_label)

    run_concurrently(spark, [ingest, lambda: store.adopt(data.dimensions())])

    # Use grouping sets to get both the report totals and the distinct dimension values in one pass over the payloads.
    events = normalize_events(
        raw.read(EVENT_CATEGORIES),
        [*star.DIMENSION_INPUT_COLUMNS, *MEASURE_INPUT_COLUMNS],
    )
    report_columns = [*ENTITY.event_columns, *STATUS.event_columns]
    grouping_sets = [
        report_columns,
        *(
            [name]
            for name in star.DIMENSION_INPUT_COLUMNS
            if name not in report_columns
        ),
    ]
    is_reported = (F.grouping("status") == 0).alias("is_reported")
    grouped_events = events.groupingSets(grouping_sets, *star.DIMENSION_INPUT_COLUMNS)
    totals = pin(
        grouped_events.agg(is_reported, *aggregate_event_totals(with_failures=False))
    )
    star.load_all_dimensions(totals, store, today)
    enriched_totals = enrich_totals(
        totals.where("is_reported").drop("date_key"), store.dimensions([ENTITY, STATUS])
    )
    return slice_measures(
        enriched_totals.withColumn("entity_type", fold("entity_type")), ["entity_type"]
    )


def fact_events_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact row per event, with surrogate keys looked up in the stored dimensions."""
    data = Dataset(spark, data_dir)
    return build_fact_rows(data.events(), data.dimensions())


def load_all_dimensions(
    spark: SparkSession, data_dir: str, today: date = TODAY, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension, insert new members into the other seven dimensions, and count the changes."""
    data = Dataset(spark, data_dir)
    store = _create_working_copy(data, work_dir)
    batch_label = star.load_all_dimensions(
        data.events(*star.DIMENSION_INPUT_COLUMNS), store, today
    )
    return star_audit.summarize_load(
        store.calendar.read(),
        {dim: store.after_load(dim, batch_label) for dim in DIMENSIONS},
    )


def load_dim_date(
    spark: SparkSession, data_dir: str, today: date = TODAY, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension to cover the events' date range without gaps."""
    store = StarStore(spark, work_dir or new_workspace_path(spark, "star"))
    star.load_calendar(Dataset(spark, data_dir).events("date_key"), store, today)
    return store.calendar.read()


def load_dim_source(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new event sources into the source dimension."""
    return _load_dimension(Dataset(spark, data_dir), SOURCE, work_dir)


def load_dim_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new statuses into the status dimension."""
    return _load_dimension(Dataset(spark, data_dir), STATUS, work_dir)


def load_dim_severity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new log levels into the severity dimension."""
    return _load_dimension(Dataset(spark, data_dir), SEVERITY, work_dir)


def load_dim_category(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new event categories into the category dimension."""
    return _load_dimension(Dataset(spark, data_dir), CATEGORY, work_dir)


def load_dim_operation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new operation names into the operation dimension."""
    return _load_dimension(Dataset(spark, data_dir), OPERATION, work_dir)


def load_dim_entity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new run and activity names into the entity dimension."""
    return _load_dimension(Dataset(spark, data_dir), ENTITY, work_dir)


def load_dim_resource(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert new resources into the resource dimension, with attributes parsed from their IDs."""
    return _load_dimension(Dataset(spark, data_dir), RESOURCE, work_dir)


def star_initial_build(
    spark: SparkSession, data_dir: str, today: date = TODAY, work_dir: str | None = None
) -> DataFrame:
    """Build and write the star schema from the raw table alone, then join the stored fact rows to the dimensions."""
    data = Dataset(spark, data_dir)
    store = StarStore(spark, data.work_folder(work_dir, "star", fixed=[RAW_TABLE]))
    star.load_all_dimensions(data.events(*star.DIMENSION_INPUT_COLUMNS), store, today)
    star.append_fact(data.events(), store, "initial")
    resolved = resolve_surrogate_keys(
        store.fact.read().join(store.calendar.read(), "date_key", "left"),
        store.dimensions(),
    )
    return resolved.select("raw_id", "calendar_date", *MEMBER_COLUMNS)


def dimension_constraint_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, then count rows that violate key, uniqueness, not-null or length constraints."""
    data = Dataset(spark, data_dir)
    store = _create_working_copy(data, work_dir)
    star.load_members(data.events(*NATURAL_KEY_COLUMNS), store)
    return star_audit.check_constraints(store.dimensions())


def unkeyed_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored dimension for staleness: events without a surrogate key, and missing or unused members."""
    data = Dataset(spark, data_dir)
    return star_audit.check_staleness(
        data.events(*NATURAL_KEY_COLUMNS), data.dimensions()
    )


def _create_working_copy(
    data: Dataset, work_dir: str | None, *dimensions: Dimension
) -> StarStore:
    store = StarStore(
        data.spark, data.work_folder(work_dir, "star", fixed=DIMENSION_TABLES)
    )
    store.adopt(data.dimensions(*dimensions))
    return store


def _load_dimension(
    data: Dataset, dimension: Dimension, work_dir: str | None
) -> DataFrame:
    store = _create_working_copy(data, work_dir, dimension)
    batch_label = star.load_members(
        data.events(*dimension.event_columns), store, [dimension]
    )
    return store.after_load(dimension, batch_label)
