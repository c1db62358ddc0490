"""Distributed row numbering and running aggregates that never move a whole table or large group to one task."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.session import pin

MIN_HOT_ROWS = 10_000
"""Groups with at most this many rows are too small to be worth splitting."""

_SLICE_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def sort_materialized(
    materialized_df: DataFrame, *order: Column | str, tasks: int | None = None
) -> DataFrame:
    """Globally sort a materialized DataFrame and materialize the result. Even ties are spread across partitions.

    If ``tasks`` is omitted, Spark chooses the number of partitions from the data size.
    """
    sort_keys = [*order, "_tie"]
    with_tiebreaker = materialized_df.withColumn(
        "_tie", F.monotonically_increasing_id()
    )
    partitioned_df = (
        with_tiebreaker.repartitionByRange(*sort_keys)
        if tasks is None
        else with_tiebreaker.repartitionByRange(tasks, *sort_keys)
    )
    return pin(partitioned_df.sortWithinPartitions(*sort_keys).drop("_tie"))


def assign_row_numbers(
    materialized_df: DataFrame, name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``after + 1`` in their current order, and return them with the row count.

    Each partition is offset by the sizes of the preceding partitions. The input must come from ``pin``,
    with only filters or projections applied since: that fixes the row positions, so a retried task
    assigns the same numbers.
    """
    partition_sizes = dict(
        materialized_df.groupBy(F.spark_partition_id()).count().collect()
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=after + 1,
        )
    )
    partition_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.spark_partition_id()
    )
    row_number = partition_offset + F.monotonically_increasing_id().bitwiseAND(
        _ROW_IN_PARTITION_MASK
    )
    return materialized_df.withColumn(name, row_number), sum(partition_sizes.values())


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows that support skew-tolerant running aggregates over preceding rows.

    A window sorts each group in a single task, and one run, resource or broker partition can hold
    a third of all rows, so only non-skewed groups use a plain window. A *hot* group, one with more
    rows than the per-task average, is range-partitioned into slices. Each slice has its own window,
    and one partial aggregate per slice carries the running value into the following slices.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    by: Sequence[str]
    order: Sequence[Column | str]
    slices: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Materialize the rows and detect hot groups. The ``by`` columns must not be null."""
        rows, by = pin(rows), list(by)
        group_sizes = rows.groupBy(*by).count()
        total_rows, max_group_size = group_sizes.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        skew_threshold = max(math.ceil(total_rows / num_partitions), MIN_HOT_ROWS)
        if max_group_size <= skew_threshold:
            return cls(rows, None, by, order)
        # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
        hot_keys = F.broadcast(
            pin(group_sizes.where(F.col("count") > skew_threshold).select(*by))
        )
        num_slices = math.ceil(total_rows / skew_threshold)
        hot_df = sort_materialized(
            rows.join(hot_keys, by, "left_semi"), *by, *order, tasks=num_slices
        )
        ordinary_df = rows.join(hot_keys, by, "left_anti")
        return cls(
            ordinary_df,
            hot_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()),
            by,
            order,
            num_slices,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(_SLICE_COLUMN))
        )

    def where(self, condition: Column) -> "OrderedGroups":
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot_df)

    def with_earlier_max(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the maximum over the group's preceding rows, or null if there are none.

        For a struct that starts with the ordering columns, this is the previous row's value, like ``lag``.
        """
        return self._with_earlier(name, value, F.max, F.greatest)

    def with_earlier_min(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the minimum over the group's preceding rows, or null if there are none."""
        return self._with_earlier(name, value, F.min, F.least)

    def with_earlier_sum(self, name: str, value: Column | str) -> "OrderedGroups":
        """Add the sum over the group's preceding rows, or 0 if there are none."""
        return self._with_earlier(
            name, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def _with_earlier(
        self,
        name: str,
        value: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        preceding_window = (
            Window.partitionBy(*self.by)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ordinary_df = self.ordinary.withColumn(
            name, combine(aggregate(value).over(preceding_window), F.lit(None))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        # Hot groups are contiguous, so there are fewer partial aggregates than slices plus hot groups.
        partials_df = self.hot.groupBy(*self.by, _SLICE_COLUMN).agg(
            aggregate(value).alias("_carried")
        )
        carryover_df = F.broadcast(
            partials_df.withColumn(
                "_carried",
                aggregate("_carried").over(preceding_window.orderBy(_SLICE_COLUMN)),
            )
        )
        within_slice = aggregate(value).over(
            preceding_window.partitionBy(*self.by, _SLICE_COLUMN)
        )
        joined_df = self.hot.join(
            carryover_df, [*self.by, _SLICE_COLUMN]
        ).repartitionById(self.slices, _SLICE_COLUMN)
        hot_df = joined_df.withColumn(name, combine(within_slice, F.col("_carried")))
        return replace(self, ordinary=ordinary_df, hot=hot_df.drop("_carried"))
