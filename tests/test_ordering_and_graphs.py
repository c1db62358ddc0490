"""Test the distributed ordering and graph operators against pure Python reference implementations."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader

from runlens.operators.graphs import find_roots, find_nearest_origins
from runlens.operators.ordering import (
    OrderedGroups,
    assign_row_numbers,
    sort_materialized,
)
from runlens.session import pin
from tests.builders import make_df, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_numbers_follow_sort_order_across_partitions_and_filters(spark):
    sorted_df = sort_materialized(pin(spark.range(1000, numPartitions=7)), F.desc("id"))
    numbered_df, count = assign_row_numbers(
        sorted_df.where("id < 100 OR id >= 900"), "number", after=2**40
    )
    assert count == 200
    assert values(numbered_df, "number", "id") == list(
        enumerate([*range(999, 899, -1), *range(99, -1, -1)], 2**40 + 1)
    )


def test_rows_with_identical_sort_keys_are_spread_across_partitions(spark):
    sorted_df = sort_materialized(
        pin(spark.range(4000).selectExpr("id % 1 AS same")), "same"
    )
    assert (
        max(values(sorted_df.groupBy(F.spark_partition_id()).count(), "count")) < 2000
    )


def test_running_aggregates_span_slices_of_skewed_groups(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "12")
    rng = Random(1)
    keys = ["hot"] * 6 + ["warm"] * 3 + ["a", "b", "c", "d", "e"]
    amounts = [None] * 400 + list(range(-99, 99))
    rows = [
        (rng.choice(keys), position, rng.choice(amounts)) for position in range(600)
    ]
    df = make_df(spark, {"key": "string", "place": "int", "value": "int"}, rows)
    ordered_groups = OrderedGroups.of(df, ["key"], ["place"])
    assert (
        ordered_groups.hot.where("key = 'hot'").select("_slice").distinct().count() > 4
    )
    assert not ordered_groups.ordinary.isEmpty()

    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        preceding = []
        for _, position, value in group:
            expected.append(
                (
                    position,
                    min(preceding, default=None),
                    max(preceding, default=None),
                    sum(preceding),
                )
            )
            preceding += [] if value is None else [value]
    with_min_max = ordered_groups.with_earlier_min("least", "value").with_earlier_max(
        "most", "value"
    )
    assert values(
        with_min_max.with_earlier_sum("sum", "value").rows(),
        "place",
        "least",
        "most",
        "sum",
    ) == sorted(expected)


def test_find_roots_handles_long_chains_wide_trees_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= dict.fromkeys(range(400, 600), 399)
    parents |= {700: 701, 701: 702, 702: 700, 703: 702, 704: 703, 800: 801, 801: 800}
    expected = [(node, 0, node) for node in range(1, 300)] + [
        (node, 399, 1) for node in range(400, 600)
    ]
    roots_df = find_roots(
        make_df(spark, {"node": "int", "parent": "int"}, list(parents.items()))
    )
    assert values(roots_df, "node", "root", "depth") == expected


def test_find_nearest_origins_matches_bfs_with_bounded_lookback(spark, monkeypatch):
    paths_per_read = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        paths_per_read.append(len(paths))
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    rng = Random(2)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(130)]
    edges += [(node, node + 1) for node in range(100, 120)]
    origins, nearest = [3, 5, 8, 100, 999], {}
    for origin in origins:
        visited, frontier, hops = set(), {origin}, 0
        while frontier:
            nearest |= {
                node: min(nearest.get(node, (hops, origin)), (hops, origin))
                for node in frontier
            }
            visited |= frontier
            frontier, hops = {
                dst for src, dst in edges if src in frontier
            } - visited, hops + 1

    origins_df = make_df(spark, {"node": "int"}, [(origin,) for origin in origins])
    reachable_df = find_nearest_origins(
        make_df(spark, {"tail": "int", "head": "int"}, edges), origins_df
    )
    assert values(reachable_df, "node", "hops", "origin") == sorted(
        (node, *best) for node, best in nearest.items()
    )
    assert max(paths_per_read[:-1]) == 9 and paths_per_read[-1] > 20
