"""Apply the out-of-order event policy to a stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from runlens.operators.ingest import flatten_envelopes
from runlens.operators.out_of_order import (
    ADJUSTED_SCHEMA,
    PROGRESS_SCHEMA,
    DEFAULT_TOLERANCE,
    adjust_out_of_order,
    advance_progress,
)
from runlens.schemas import RECORD_POSITION_SCHEMA
from runlens.sources.table import Table
from runlens.streaming.batches import for_each_batch


class AdjustedRecords:
    """Store each record's broker position with its adjusted event time.

    The only state is one row per broker partition. It is stored in a table rather than in per-key
    streaming state, which would shuffle all of a partition's records to a single task.
    """

    def __init__(
        self, spark: SparkSession, path: str, tolerance: timedelta = DEFAULT_TOLERANCE
    ):
        self._records = Table(spark, f"{path}/records", ADJUSTED_SCHEMA)
        self._progress = Table(spark, f"{path}/progress", PROGRESS_SCHEMA)
        self._checkpoint = f"{path}/checkpoint"
        self._tolerance = tolerance

    def follow(self, messages: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The source must deliver each partition in ``sequence_no`` order."""
        records = flatten_envelopes(messages).select(
            *RECORD_POSITION_SCHEMA, "event_time_utc"
        )
        return for_each_batch(records, self._apply, self._checkpoint)

    def read(self) -> DataFrame:
        return self._records.read()

    def _apply(self, records: DataFrame, label: str) -> None:
        # Progress is committed last, so a retried batch still reads the previous progress.
        progress = self._progress.read()
        if not self._records.has(label):
            self._records.append(
                adjust_out_of_order(records, self._tolerance, progress), label
            )
        self._progress.replace(
            advance_progress(progress, self._records.read(label)), label
        )
