"""Detect new members of the insert-only dimensions and assign their surrogate keys.

Dimensions are stacked into one DataFrame, where each row has its ``dimension`` name and its natural
key parts in the ``spelling`` array. Processing all seven therefore takes no more passes than one.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.resource_ids import parse_resource_id
from runlens.functions.text import fold
from runlens.operators.ordering import assign_row_numbers
from runlens.schemas import RESOURCE, Dimension
from runlens.session import pin

Dimensions = Mapping[Dimension, DataFrame]
"""Dimension tables of a star schema, keyed by their definitions."""


def normalized_natural_key() -> Column:
    """Return the normalized natural key that all spelling variants of a member share."""
    return F.transform("spelling", fold).alias("identity")


def aggregate_key_variants(
    events: DataFrame, dimensions: Iterable[Dimension], *extra_aggs: Column
) -> DataFrame:
    """Return the ``events`` count and ``extra_aggs`` per natural key variant, including those with null parts."""
    key_structs = (
        F.struct(
            F.lit(dim.name).alias("dimension"),
            F.array(*dim.event_columns).alias("spelling"),
        )
        for dim in dimensions
    )
    stacked = events.select("*", F.inline(F.array(*key_structs)))
    return stacked.groupBy("dimension", "spelling").agg(
        F.count("*").alias("events"), *extra_aggs
    )


def union_stored_members(stored_dimensions: Dimensions) -> DataFrame:
    """Union the members of the stored dimensions, each with its surrogate ``key``."""
    member_dfs = (
        members.select(F.lit(dim.name), dim.key, F.array(*dim.natural_key)).toDF(
            "dimension", "key", "spelling"
        )
        for dim, members in stored_dimensions.items()
    )
    return reduce(lambda left, right: left.union(right), member_dfs)


def deduplicate_members(key_variants: DataFrame) -> DataFrame:
    """Return one row per member, keeping its smallest spelling. Keys with a null part are dropped."""
    non_null_keys = key_variants.where(F.forall("spelling", F.isnotnull))
    return non_null_keys.groupBy("dimension", normalized_natural_key()).agg(
        F.min("spelling").alias("spelling")
    )


def find_new_members(
    key_variants: DataFrame, stored_dimensions: Dimensions
) -> DataFrame:
    """Return the members in ``key_variants`` that are missing from the stored dimensions."""
    existing_keys = union_stored_members(stored_dimensions).select(
        "dimension", normalized_natural_key()
    )
    return deduplicate_members(key_variants).join(
        existing_keys, ["dimension", "identity"], "left_anti"
    )


def assign_surrogate_keys(
    new_members: DataFrame, stored_dimensions: Dimensions
) -> Dimensions:
    """Return new rows for each dimension that has any. Keys continue from the stored maximum, in normalized key order."""
    numbered, count = assign_row_numbers(
        pin(new_members.orderBy("dimension", "identity")), "number"
    )
    if not count:
        return {}
    all_members = numbered.unionByName(
        union_stored_members(stored_dimensions), allowMissingColumns=True
    )
    offsets = dict(
        all_members.groupBy("dimension")
        .agg(F.zeroifnull(F.max("key")) + 1 - F.min("number"))
        .collect()
    )
    return {
        dim: _build_dimension_rows(dim, numbered, offsets[dim.name])
        for dim in stored_dimensions
        if offsets.get(dim.name) is not None
    }


def _build_dimension_rows(
    dimension: Dimension, numbered: DataFrame, key_offset: int
) -> DataFrame:
    members = numbered.where(F.col("dimension") == dimension.name).select(
        (F.col("number") + key_offset).alias(dimension.key),
        *(
            F.get("spelling", index).alias(name)
            for index, name in enumerate(dimension.natural_key)
        ),
    )
    return (
        members.withColumns(parse_resource_id(F.col("resource_id")))
        if dimension is RESOURCE
        else members
    )
