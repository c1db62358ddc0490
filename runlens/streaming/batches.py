"""Micro-batch helpers shared by all streaming jobs.

Each job returns a ``DataStreamWriter``, so the caller chooses the trigger:
``.trigger(processingTime="1 minute").start()`` for a long-running query, or ``run_until_caught_up``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from runlens.session import pin


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Call ``handler(batch_df, label)`` for each micro-batch.

    On restart, Spark replays the unfinished batch. It gets the same label, so tables that have
    already committed it skip the write. Labels are unique across checkpoints.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        handle_batch
    )


def for_each_update(
    aggregated_df: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str
) -> DataStreamWriter:
    """Apply ``for_each_batch`` to a streaming aggregation in update output mode.

    State only advances when a batch is computed, so each batch is materialized even if every table skips the write.
    """
    return for_each_batch(
        aggregated_df, lambda batch_df, label: handler(pin(batch_df), label), checkpoint
    ).outputMode("update")


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Resume a streaming job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
