"""Replay a stored table into a streaming job that requires ordered input.

Table files are unordered, so the rows are staged once. Jobs that don't depend on order read the table directly.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from runlens.sources.folders import Folder
from runlens.streaming.batches import run_until_caught_up


class Replay:
    """Delivers the rows of a table, unchanged, to a stream in chunks of roughly equal size.

    Chunks are ordered by ``position``, a non-null integer. Rows with the same position land in the same
    chunk. ``num_chunks`` is a minimum and is increased as needed to keep each chunk to about ``max_rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        position: Column,
        path: str,
        num_chunks: int = 2,
        max_rows: int = 2_000_000,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = Folder(self._spark, path)

        num_chunks = max(num_chunks, math.ceil(rows.count() / max_rows))
        quantiles = [index / num_chunks for index in range(1, num_chunks + 1)]
        upper_bounds = rows.agg(
            F.percentile_approx(position, quantiles, 100 * num_chunks)
        ).first()[0] or [0]
        splits = [-math.inf, *sorted({bound + 0.5 for bound in upper_bounds}), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="instalment"
        )
        bucketed_df = bucketizer.transform(rows.withColumn("_position", position)).drop(
            "_position"
        )
        staged_df = bucketed_df.withColumn(
            "instalment", F.format_string("%010.0f", "instalment")
        )
        staged_df.write.partitionBy("instalment").parquet(path)
        self._waiting = sorted(self._folder.names_descending("instalment=*"))

    def stream(self) -> DataFrame:
        inbox = Folder(self._spark, f"{self._folder.path}/inbox")
        inbox.create()
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(inbox.path)
        )

    def deliver(self) -> bool:
        """Move the next chunk into the stream's input directory. Return False if no chunks remain."""
        if not self._waiting:
            return False
        partition_dir = self._waiting.pop(0)
        self._folder.rename(partition_dir, f"inbox/{partition_dir}")
        return True


def run_replay(writer: DataStreamWriter, replays: Sequence[Replay]) -> None:
    """Run a streaming query over the replayed streams, stopping after each chunk and resuming for the next."""
    while sum(replay.deliver() for replay in replays):
        run_until_caught_up(writer)
