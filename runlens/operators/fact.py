"""Build the star schema's fact table by replacing the events' natural keys with surrogate keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import fold
from runlens.functions.times import date_key
from runlens.operators.dimensions import Dimensions
from runlens.operators.joins import join_lookup
from runlens.schemas import FACT_SCHEMA, Dimension

MAX_BROADCAST_BYTES = 128 << 20
"""Maximum estimated in-memory size of a dimension's keys for a broadcast join."""

_BYTES_PER_MEMBER = 96


def _join_dimension(
    rows: DataFrame,
    dimension: Dimension,
    members: DataFrame,
    attributes: Sequence[str],
    is_small: bool = False,
) -> DataFrame:
    """Replace a natural key with its surrogate key and attributes. Duplicate members resolve to the smallest key.

    The lookup is unique on the join key, so Spark eliminates the join when its columns are unused.
    """
    join_keys = [f"_folded_{name}" for name in dimension.natural_key]
    if is_small:
        members = members.coalesce(
            1
        )  # Small enough to aggregate in one task, which avoids a shuffle.
    lookup = members.groupBy(
        *(
            fold(name).alias(join_key)
            for name, join_key in zip(dimension.natural_key, join_keys)
        )
    ).agg(
        F.min(dimension.key).alias(dimension.key),
        *(F.min_by(name, dimension.key).alias(name) for name in attributes),
    )
    keyed = rows.withColumns(dict(zip(join_keys, map(fold, dimension.event_columns))))
    keyed = keyed.drop(*dimension.event_columns)
    if is_small:
        return keyed.join(F.broadcast(lookup), join_keys, "left").drop(*join_keys)
    return join_lookup(keyed, lookup, join_keys).drop(*join_keys)


def with_surrogate_keys(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace natural keys with surrogate keys. Unmatched values get null; no rows are dropped or duplicated."""
    for dimension, members in dimensions.items():
        rows = _join_dimension(rows, dimension, members, [])
    return rows


def with_dimension_attributes(rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Replace natural keys as ``with_surrogate_keys`` does, and add the stored dimension attributes."""
    for dimension, members in dimensions.items():
        rows = _join_dimension(rows, dimension, members, list(dimension.widths))
    return rows


def build_fact_rows(
    events: DataFrame, dimensions: Dimensions, keep: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from normalized events and all seven dimensions, passing through the ``keep`` columns.

    Events are wide, so they are shuffled at most once. Dimensions with an estimated size within
    ``MAX_BROADCAST_BYTES`` are broadcast. If several are larger, their surrogate keys are looked up on the
    distinct natural key combinations, which are then joined back to the events in a single join.
    """
    key_bytes = _estimate_key_bytes(dimensions)
    large_dimensions = {
        dim: members
        for dim, members in dimensions.items()
        if key_bytes[dim] > MAX_BROADCAST_BYTES
    }
    rows = events.withColumn("date_key", date_key(F.col("event_time_utc")))
    if len(large_dimensions) > 1:
        key_columns = [name for dim in large_dimensions for name in dim.event_columns]
        key_combinations = (
            events.select(*key_columns)
            .distinct()
            .withColumn("_values", F.struct(*key_columns))
        )
        keyed = rows.withColumn("_values", F.struct(*key_columns)).drop(*key_columns)
        rows = join_lookup(
            keyed, with_surrogate_keys(key_combinations, large_dimensions), ["_values"]
        )
    else:
        rows = with_surrogate_keys(rows, large_dimensions)
    for dim in (dim for dim in dimensions if dim not in large_dimensions):
        rows = _join_dimension(rows, dim, dimensions[dim], [], is_small=True)
    return rows.select(*FACT_SCHEMA, *keep)


def _estimate_key_bytes(dimensions: Dimensions) -> dict[Dimension, int]:
    key_dfs = (
        members.selectExpr(
            f"'{dim.name}' AS name",
            f"concat_ws('', {', '.join(dim.natural_key)}) AS text",
        )
        for dim, members in dimensions.items()
    )
    size_sql = f"sum(octet_length(text) + {_BYTES_PER_MEMBER})"
    size_exprs = (
        F.expr(f"{size_sql} FILTER (WHERE name = '{dim.name}')") for dim in dimensions
    )
    sizes = (
        reduce(lambda left, right: left.union(right), key_dfs).agg(*size_exprs).first()
    )
    return {dim: size or 0 for dim, size in zip(dimensions, sizes)}


def resolve_surrogate_keys(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add dimension attributes by left-joining each dimension on its surrogate key."""
    for dimension, members in dimensions.items():
        fact = fact.join(members, dimension.key, "left")
    return fact
