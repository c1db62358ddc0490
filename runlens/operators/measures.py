"""Compute the five measures, sliced by star schema attributes.

Events are pre-aggregated before the dimension joins, so joins process one row per combination
of values rather than one per event and are unaffected by skew. Only the dimensions that are
passed in are joined. The status dimension is required: failures are identified from the status
*dimension member*, so a status that hasn't been loaded yet does not count as a failure.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.measures import (
    TOTALS_SCHEMA,
    derive_measures_from_totals,
    roll_up_totals,
    aggregate_event_totals,
)
from runlens.functions.statuses import is_failure
from runlens.functions.text import fold, is_one_of
from runlens.functions.times import date_from_key
from runlens.operators.calendar import derive_calendar_attributes
from runlens.operators.dimensions import Dimensions
from runlens.operators.fact import resolve_surrogate_keys, with_dimension_attributes
from runlens.schemas import STATUS


def aggregate_totals(df: DataFrame, group_columns: Iterable[str]) -> DataFrame:
    """Aggregate event or fact rows into totals, grouped by the given columns and ``date_key`` if present."""
    date_columns = ["date_key"] if "date_key" in df.columns else []
    return df.groupBy(*group_columns, *date_columns).agg(
        *aggregate_event_totals(with_failures=False)
    )


def _with_failure_count(totals: DataFrame) -> DataFrame:
    if "date_key" in totals.columns:
        totals = totals.withColumns(
            derive_calendar_attributes(date_from_key(F.col("date_key")))
        )
    return totals.withColumn(
        "failures", F.when(is_failure(), F.col("events")).otherwise(0)
    )


def enrich_totals(totals: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add surrogate keys, dimension and calendar attributes, and failure counts to totals per natural key."""
    return _with_failure_count(with_dimension_attributes(totals, dimensions))


def event_totals(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate normalized events into totals with surrogate keys and dimension and calendar attributes."""
    natural_keys = [
        name for dimension in dimensions for name in dimension.event_columns
    ]
    return enrich_totals(aggregate_totals(events, natural_keys), dimensions)


def aggregate_fact_totals(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute the equivalent of ``event_totals`` from fact rows that already have surrogate keys."""
    return _with_failure_count(
        resolve_surrogate_keys(
            aggregate_totals(fact, [dimension.key for dimension in dimensions]),
            dimensions,
        )
    )


def slice_measures(
    totals: DataFrame,
    by: Sequence[str] = (),
    where: Column | None = None,
    statuses: Iterable[str] | None = None,
    keep_status_filter: bool = False,
) -> DataFrame:
    """Compute the five measures for each group that has events, or one grand total row if ``by`` is empty.

    ``statuses`` filters on status, and ``where`` filters on any other attribute.
    Strings that are equal after ``fold`` form one group, labeled with the minimum original value.

    The failure measure applies its own status filter, overriding any filter or grouping on status:
    when sliced by status, every row shows the same failure count and the success rate can be negative.
    With ``keep_status_filter``, failures are counted within the slice like the other measures.
    """
    if where is not None:
        totals = totals.where(where)
    if statuses is not None:
        status_filter = is_one_of("status", statuses)
        masked_columns = [
            name for name in TOTALS_SCHEMA if keep_status_filter or name != "failures"
        ]
        totals = totals.withColumns(
            {name: F.when(status_filter, F.col(name)) for name in masked_columns}
        )
    string_keys = [
        name
        for name, data_type in totals.dtypes
        if name in by and data_type == "string"
    ]
    grouped_df = totals.groupBy(
        *(fold(name) if name in string_keys else name for name in by)
    ).agg(*(F.min(name).alias(name) for name in string_keys), *roll_up_totals())

    non_status_keys = [name for name in by if name not in STATUS.schema]
    if len(non_status_keys) < len(by) and not keep_status_filter:
        # Each window partition holds only one row per status dimension member.
        grouped_df = grouped_df.withColumn(
            "failures", F.sum("failures").over(Window.partitionBy(*non_status_keys))
        )
    if by:
        grouped_df = grouped_df.where(F.col("events") > 0)
    return grouped_df.select(*by, *derive_measures_from_totals())


def rollup_measures(totals: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute the five measures at every ``depth`` of a hierarchy, where depth 0 is the grand total."""
    depth = F.lit(len(levels)) - F.bit_count(F.grouping_id())
    rollup_df = (
        _with_null_row(totals, levels)
        .rollup(*levels)
        .agg(depth.alias("depth"), *roll_up_totals())
    )
    return rollup_df.where((F.col("events") > 0) | (F.col("depth") == 0)).select(
        "depth", *levels, *derive_measures_from_totals()
    )


def cube_measures(totals: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the five measures for every subset of the attributes, identified by the ``by_<attribute>`` flags."""
    grouping_flags = {f"by_{name}": F.grouping(name) == 0 for name in attributes}
    cube = _with_null_row(totals, attributes).cube(*attributes)
    cube = cube.agg(
        *(flag.alias(name) for name, flag in grouping_flags.items()), *roll_up_totals()
    )
    is_grand_total = ~F.array_contains(F.array(*grouping_flags), True)
    return cube.where((F.col("events") > 0) | is_grand_total).select(
        *grouping_flags, *attributes, *derive_measures_from_totals()
    )


def _with_null_row(totals: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Append an all-null row, because Spark's rollup and cube return no grand total for empty input."""
    null_row_df = totals.sparkSession.range(1, numPartitions=1).select()
    return totals.select(*attributes, *TOTALS_SCHEMA).unionByName(
        null_row_df, allowMissingColumns=True
    )
