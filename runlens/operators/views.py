"""Expose the layers of the data model as temporary views for SQL users."""

from pyspark.sql import DataFrame

from runlens.operators.dimensions import Dimensions
from runlens.operators.events import (
    is_activity,
    is_run,
    normalize_events,
    unwrap_payloads,
)
from runlens.operators.fact import build_fact_rows
from runlens.operators.latest import (
    LATEST_VIEW_INPUTS,
    get_latest_activity_per_run,
    get_latest_run_events,
)
from runlens.schemas import ACTIVITY_COLUMNS, EVENT_COLUMNS, RUN_COLUMNS


def register_views(
    raw: DataFrame,
    dimensions: Dimensions,
    calendar: DataFrame | None = None,
    pascal_case: bool = False,
) -> list[str]:
    """Register the seven views and return their names. Dimensions and calendar are also registered as ``dim_<name>``.

    With ``pascal_case``, columns are named like ``PipelineRunId``, as reporting tools often expect.
    """
    events = normalize_events(raw, [*EVENT_COLUMNS, *ACTIVITY_COLUMNS])
    state_events = normalize_events(raw, LATEST_VIEW_INPUTS)
    views = {
        "raw_unwrapped": unwrap_payloads(raw),
        "activity_runs_normalized": events.where(is_activity()).select(
            *ACTIVITY_COLUMNS
        ),
        "runs_normalized": events.where(is_run()).select(*RUN_COLUMNS),
        "events_normalized": events.select(*EVENT_COLUMNS),
        "runs_latest": get_latest_run_events(state_events),
        "activity_latest_per_run": get_latest_activity_per_run(state_events),
        "fact_events_keyed": build_fact_rows(events, dimensions),
    }
    dimension_tables = {
        dimension.table_name: members for dimension, members in dimensions.items()
    }
    if calendar is not None:
        dimension_tables["dim_date"] = calendar
    for name, df in (views | dimension_tables).items():
        view_df = (
            df.toDF(*(column.title().replace("_", "") for column in df.columns))
            if pascal_case
            else df
        )
        view_df.createOrReplaceTempView(name)
    return list(views)
