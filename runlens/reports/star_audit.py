"""Dimension table audits: load summaries, staleness and constraint violations.

Each audit unions all dimensions into one DataFrame, so it needs only a few aggregations regardless
of the number of dimensions.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.measures import sum_or_zero
from runlens.operators.dimensions import (
    Dimensions,
    normalized_natural_key,
    union_stored_members,
    aggregate_key_variants,
)
from runlens.schemas import Dimension


def summarize_load(calendar: DataFrame, loaded_dimensions: Dimensions) -> DataFrame:
    """Count each dimension's members before and after a load, using their ``is_new`` flag."""
    keys = {
        "date": calendar.select(
            F.col("date_key").alias("key"), F.lit(True).alias("is_new")
        )
    }
    keys |= {
        dim.name: df.select(F.col(dim.key).alias("key"), "is_new")
        for dim, df in loaded_dimensions.items()
    }
    members = _union_with_placeholders(
        [df.withColumn("dimension", F.lit(name)) for name, df in keys.items()], keys
    )
    return members.groupBy("dimension").agg(
        F.count_if(~F.col("is_new")).alias("members_before"),
        F.count_if("is_new").alias("members_added"),
        F.count("is_new").alias("members_after"),
        F.max("key").cast("bigint").alias("max_key"),
    )


def check_constraints(dimensions: Dimensions) -> DataFrame:
    """Count the rows in each dimension that violate primary key, uniqueness, not-null or length constraints."""
    members = _union_with_placeholders(
        [_select_constraint_inputs(dim, df) for dim, df in dimensions.items()],
        (dim.name for dim in dimensions),
    )
    # Count each member twice: once by surrogate key and once by natural key.
    key_values = F.create_map(
        F.lit(True),
        F.array(F.col("key").cast("string")),
        F.lit(False),
        normalized_natural_key(),
    )
    key_counts = (
        members.select("*", F.explode(key_values).alias("by_key", "value"))
        .groupBy("dimension", "by_key", "value")
        .agg(
            F.count("spelling").alias("rows"),
            F.count_if("has_null").alias("null_rows"),
            F.count_if("too_long").alias("too_long_rows"),
        )
    )
    is_surrogate_key = F.col("by_key")
    is_duplicate = F.col("rows") > 1
    return key_counts.groupBy("dimension").agg(
        _sum_where(is_surrogate_key, "rows").alias("members"),
        _sum_where(is_surrogate_key & is_duplicate, "rows").alias("duplicate_key_rows"),
        _sum_where(~is_surrogate_key & is_duplicate, "rows").alias(
            "duplicate_member_rows"
        ),
        _sum_where(is_surrogate_key, "null_rows").alias("null_rows"),
        _sum_where(is_surrogate_key, "too_long_rows").alias("too_long_rows"),
    )


def check_staleness(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """For each dimension, count matched and unmatched events, missing members and unused members."""
    members = (
        _union_with_placeholders(
            [
                aggregate_key_variants(events, dimensions),
                union_stored_members(dimensions),
            ],
            (dim.name for dim in dimensions),
        )
        .groupBy("dimension", normalized_natural_key())
        .agg(sum_or_zero("events").alias("events"), F.count("key").alias("rows"))
    )
    has_null = F.exists("identity", F.isnull)
    is_used = F.col("events") > 0
    is_stored = F.col("rows") > 0
    is_matched = ~has_null & is_used & is_stored
    is_missing = ~has_null & is_used & ~is_stored
    return members.groupBy("dimension").agg(
        _sum_where(is_matched, "events").alias("keyed_events"),
        _sum_where(has_null, "events").alias("null_value_events"),
        _sum_where(is_missing, "events").alias("unloaded_events"),
        F.count_if(is_missing).alias("unloaded_members"),
        # Among duplicate members, events reference only the one with the smallest surrogate key.
        (F.sum("rows") - F.count_if(is_matched)).alias("unused_members"),
    )


def _select_constraint_inputs(dimension: Dimension, df: DataFrame) -> DataFrame:
    is_null = F.array(*map(F.isnull, (dimension.key, *dimension.natural_key)))
    is_too_long = F.array(
        *(F.length(name) > width for name, width in dimension.widths.items())
    )
    return df.select(
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("key"),
        F.array(*dimension.natural_key).alias("spelling"),
        F.array_contains(is_null, True).alias("has_null"),
        F.array_contains(is_too_long, True).alias("too_long"),
    )


def _union_with_placeholders(dfs: list[DataFrame], names: Iterable[str]) -> DataFrame:
    """Union the DataFrames, adding a null placeholder row per name so that empty dimensions are still reported."""
    placeholders = (
        dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(names))).alias("dimension"))
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [*dfs, placeholders],
    )


def _sum_where(condition: Column, column: str) -> Column:
    return sum_or_zero(F.when(condition, F.col(column)))
