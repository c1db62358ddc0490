"""A history table for time-based lookups from streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.joins import join_lookup
from runlens.schemas import Schema
from runlens.sources.table import Table

_PERIODS_PER_PARTITION = 512


def _period_partition() -> Column:
    return F.floor(F.col("period") / _PERIODS_PER_PARTITION)


class PeriodTable:
    """A table partitioned by ranges of consecutive ``period`` numbers.

    Partition pruning limits a micro-batch to the partitions it needs, so its cost doesn't grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._rows = Table(
            spark,
            path,
            {**schema, "period": "bigint", "block": "bigint"},
            partition_by=["block"],
        )

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append rows unless ``label`` is already committed, and return the rows stored under that label."""
        self._rows.append(df.withColumn("block", _period_partition()), label)
        return self._rows.read(label).drop("block")

    def matching(self, periods: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Inner-join stored rows to ``periods``, which must be unique on ``join_keys`` and ``period`` and is read twice."""
        partitions = [
            partition
            for (partition,) in periods.select(_period_partition()).distinct().collect()
        ]
        pruned_df = (
            self._rows.read().where(F.col("block").isin(partitions)).drop("block")
        )
        return join_lookup(pruned_df, periods, [*join_keys, "period"], "inner")
