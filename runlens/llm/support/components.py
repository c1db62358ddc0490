"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.support.scratch import Scratch
from runlens.operators.joins import join_lookup


def with_connected_components(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a ``component`` column holding a representative of each ``node``'s component in ``edges_df`` (a, b).

    Each iteration merges every node into its neighbour with the lowest seeded hash. This contracts any graph
    by a constant factor, so the number of iterations is logarithmic, even for long chains.
    """
    mapping_dfs = []
    edges_df = scratch.store(_deduplicate_links(edges_df, F.col("a"), F.col("b")))
    while not edges_df.isEmpty():
        # Use each seed twice: two iterations with the same hash order collapse a star graph of any size.
        mapping_dfs.append(
            scratch.store(
                _select_min_hash_neighbours(edges_df, seed=len(mapping_dfs) // 2)
            )
        )
        for endpoint in "ab":
            edges_df = join_lookup(
                edges_df,
                mapping_dfs[-1].toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
            )
        edges_df = scratch.store(
            _deduplicate_links(edges_df, F.col("new_a"), F.col("new_b"))
        )

    nodes_df = nodes_df.withColumn("component", F.col("node"))
    resolved_df = None
    for mapping_df in reversed([nodes_df, *mapping_dfs]):
        resolved_df = (
            mapping_df
            if resolved_df is None
            else _propagate_components(mapping_df, resolved_df)
        )
    return resolved_df


def _deduplicate_links(edges_df: DataFrame, a: Column, b: Column) -> DataFrame:
    return (
        edges_df.where(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _select_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    candidates_df = edges_df.withColumn(
        "node", F.explode(F.array("a", "b"))
    ).withColumn("offer", F.explode(F.array("a", "b")))
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _propagate_components(mapping_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        mapping_df, resolved_df.toDF("component", "_final"), ["component"]
    )
    return joined_df.withColumn("component", F.coalesce("_final", "component")).drop(
        "_final"
    )
