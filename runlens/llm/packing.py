"""Sequence packing of document pieces using the sum-of-squares bin packing heuristic (Csirik et al., 2006)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.support.columns import ColumnAliaser
from runlens.llm.support.workers import distribute_library
from runlens.session import pin

_NO_FIT = np.iinfo(np.int32).max
_PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


class OpenSequences:
    """Partially filled sequences, indexed by their remaining capacity (gap).

    Each piece is placed to minimise the sum, over all gap sizes, of the squared number of sequences with that
    gap. Ties go to the tightest fit. This keeps gaps of all sizes available, so later pieces can fill them
    exactly. A new sequence is opened only when a piece fits in no existing one.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int32)
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        gap = self._best_gap(length)
        if gap is None:
            gap, sequence = self._capacity, self.opened
            self.opened += 1
        else:
            sequence = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int | None:
        if length == self._capacity:
            return None
        source_counts = self._counts[length:]
        target_counts = self._counts[:-length]
        cost_delta = 2 * (target_counts - source_counts + 1)
        cost_delta[0] -= 1  # A full sequence is no longer open, so it adds no cost.
        cost_delta[source_counts == 0] = _NO_FIT
        remaining = int(cost_delta.argmin())
        return None if cost_delta[remaining] == _NO_FIT else length + remaining


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_task: int = 50_000,
    id: str = "doc_id",
    length: str = "length",
) -> DataFrame:
    """Pack pieces into sequences, adding each piece's ``sequence_id`` and ``offset`` (contiguous from 0).

    Pieces are hash-partitioned into groups of about ``pieces_per_task``, so partitions have the same length
    distribution. Each task packs one partition, longest piece first, streaming the lengths and holding only the
    open sequences in memory. Partitioning adds less than one extra sequence per partition. The placements are then
    joined back to the pieces, so packing memory doesn't depend on payload columns such as token ids.

    Ties are broken by ``id``, then by input order. Null ids and duplicate rows are packed like any other row.
    Empty input gives empty output. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. Other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    aliaser = ColumnAliaser(pieces, id=id, length=length)
    pinned = pin(aliaser.rows.withColumn("row", F.monotonically_increasing_id()))
    total_count, valid_count = pinned.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length within 1 to {capacity}."
        )
    num_partitions = max(math.ceil(total_count / pieces_per_task), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        for batch in batches:
            placements = np.array(
                [sequences.place(n) for n in batch["length"].to_pylist()], np.int64
            ).reshape(-1, 2)
            sequence_ids = placements[:, 0] * num_partitions + batch["lot"].to_numpy()
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": sequence_ids,
                    "offset": placements[:, 1],
                }
            )

    distribute_library(pieces.sparkSession)
    partition_id = (
        F.pmod(F.xxhash64("row"), F.lit(num_partitions)).cast("int").alias("lot")
    )
    partitioned = pinned.select("row", "id", "length", partition_id).repartitionById(
        num_partitions, "lot"
    )
    placed = partitioned.sortWithinPartitions(F.desc("length"), "id", "row").mapInArrow(
        pack_partition, _PLACEMENT_SCHEMA
    )
    # Force a sort-merge join: Spark can underestimate the size of the pinned DataFrame and broadcast it.
    return aliaser.restore(
        pinned.join(placed.hint("merge"), "row"), "sequence_id", "offset"
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
