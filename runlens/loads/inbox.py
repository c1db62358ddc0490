"""Offset tracking for exactly-once consumption of broker messages across batch job runs."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schemas import Schema
from runlens.session import pin
from runlens.sources.dataset import ChangedInputError
from runlens.sources.table import Table, label_of, number_of

_OFFSET_RANGE_SCHEMA: Schema = {
    "partition_id": "bigint",
    "after": "bigint",
    "up_to": "bigint",
    "numbers": "bigint",
}


class OffsetTracker:
    """Tracks the consumed offset of each broker partition.

    A *delivery* is a batch defined by one range of sequence numbers per partition. The ranges are committed before
    the batch is yielded, so its label identifies the same messages across retries, even if new ones have arrived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ranges = Table(spark, path, _OFFSET_RANGE_SCHEMA)

    def deliveries(self, messages: DataFrame) -> Iterator[tuple[DataFrame, str]]:
        """Yield ``(messages, label)`` for the last delivery, which may be partly loaded, then for any new messages.

        Redelivered messages that an earlier run consumed are skipped. A late message that fills a gap below the
        committed offset raises ``ChangedInputError``.
        """
        last_commit = next(self._ranges.commits(), None)
        if last_commit is None:
            self._ranges.replace(
                _compute_next_offset_ranges(
                    messages.withColumn("up_to", F.lit(None).cast("bigint"))
                ),
                _format_delivery_label(1),
            )
            yield messages, _format_delivery_label(1)
            return
        yield self._delivered(messages), label_of(last_commit)

        with_offsets = messages.join(self._ranges.read(), "partition_id", "left")
        with_idle_partitions = with_offsets.unionByName(
            self._ranges.read(), allowMissingColumns=True
        )
        count_through_offset = F.count_distinct(
            F.when(F.col("sequence_no") <= F.col("up_to"), F.col("sequence_no"))
        )
        next_ranges = pin(
            _compute_next_offset_ranges(
                with_idle_partitions,
                (count_through_offset > F.max("numbers")).alias("filled"),
            )
        )
        has_late_messages, has_new_messages = next_ranges.agg(
            F.max("filled"), F.max(~F.equal_null("after", "up_to"))
        ).first()
        if has_late_messages:
            raise ChangedInputError(
                "New messages lie behind the position up to which their partition was read."
            )
        if has_new_messages:
            label = _format_delivery_label(number_of(last_commit) + 1)
            self._ranges.replace(next_ranges, label)
            yield self._delivered(messages), label

    def _delivered(self, messages: DataFrame) -> DataFrame:
        sequence_no = F.col("sequence_no")
        in_range = (F.isnull("after") | (sequence_no > F.col("after"))) & (
            sequence_no <= F.col("up_to")
        )
        return (
            messages.join(self._ranges.read(), "partition_id")
            .where(in_range)
            .select(*messages.columns)
        )


def _format_delivery_label(number: int) -> str:
    return f"delivery-{number}"


def _compute_next_offset_ranges(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each partition's next offset range and ``extra_aggs`` from messages joined to their ``up_to`` offset."""
    return messages.groupBy("partition_id").agg(
        *extra_aggs,
        F.max("up_to").alias("after"),
        F.max(F.greatest("sequence_no", "up_to")).alias("up_to"),
        F.count_distinct("sequence_no").alias("numbers"),
    )
