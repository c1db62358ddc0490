"""Block-level sampling of data sources to match target mixture weights.

Each source's documents are concatenated in a seeded order into one stream of words, which is split into
fixed-length blocks. Each output shard samples from a multinomial how many of its slots each source fills. A
source's n-th slot gets the block that a pseudorandom permutation maps n to, with a new permutation for every
epoch. The schedule uses only index arithmetic; documents are attached afterwards by a join on the block index.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.support.arrays import splitmix64, concat_ranges
from runlens.llm.support.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    ColumnAliaser,
    integer_divide,
)
from runlens.llm.support.keys import KeyList, content_hash
from runlens.llm.support.workers import distribute_library
from runlens.operators.ordering import OrderedGroups
from runlens.session import pin

MAX_SOURCES = 100_000
"""Limits the size of the source table, which every task holds in memory."""

Weights = Mapping[str | None, float] | Sequence[float]

_SLOT_SCHEMA = (
    "shard bigint, slot bigint, stream bigint, epoch bigint, block bigint, words bigint"
)
_SHARDS_PER_TASK = 16
_FEISTEL_ROUNDS = 6


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over a cap of ``max_epochs * size``."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    shares = [Fraction(weight) for weight in weights]
    budget = Fraction(volume) * sum(sizes)
    remaining_shares = sum(shares)
    targets = [0.0] * len(sizes)
    for index in sorted(
        (i for i, share in enumerate(shares) if share),
        key=lambda i: caps[i] / shares[i],
    ):
        target = min(caps[index], budget * shares[index] / remaining_shares)
        targets[index], budget, remaining_shares = (
            float(target),
            budget - target,
            remaining_shares - shares[index],
        )
    return targets


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking for results that fall out of range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    result = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = result[pending] >> half_bits[pending]
        right = result[pending] & mask[pending]
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending], round_idx), right) & mask[pending]
            )
        result[pending] = (left << half_bits[pending]) | right
        pending = pending[result[pending].astype(np.int64) >= sizes[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class BlockSchedule:
    """Assigns blocks to shard slots, sampling ``quotas`` words from streams of ``sizes`` words.

    Each task plans a few shards from an equal share of every quota. Its shards sample in turn from the remainder
    of that share, so per-shard counts vary randomly while the totals are met exactly.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of slots that each stream fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def tasks(self) -> int:
        return math.ceil(self.draws.sum() / (self.shard_blocks * _SHARDS_PER_TASK))

    def slots(self, task_id: int) -> Iterator[pa.RecordBatch]:
        draws, num_tasks = self.draws, self.tasks
        num_shards = math.ceil(draws.sum() / (self.shard_blocks * num_tasks))
        rounding_offsets = np.random.default_rng(self.seed).integers(
            num_tasks, size=len(draws)
        )
        cursor, end = (
            (draws * boundary + rounding_offsets) // num_tasks
            for boundary in (task_id, task_id + 1)
        )
        for shard_idx in range(num_shards):
            shard_id = task_id * num_shards + shard_idx
            rng = np.random.default_rng([self.seed, shard_id])
            counts = _sample_capped_multinomial(
                rng, (end - cursor).sum() // (num_shards - shard_idx), end - cursor
            )
            slot_cols = {
                "shard": np.full(counts.sum(), shard_id),
                "slot": rng.permutation(counts.sum()),
            }
            streams = np.repeat(np.arange(len(draws)), counts)
            yield pa.record_batch(
                slot_cols | self._filling(streams, concat_ranges(cursor, counts))
            )
            cursor = cursor + counts

    def _filling(self, streams: np.ndarray, draws: np.ndarray) -> dict[str, np.ndarray]:
        """Map draws to blocks. A partial block comes last in each epoch; the final draw is truncated to the quota."""
        sizes = self.sizes[streams]
        epochs, positions = np.divmod(draws, self._blocks(sizes))
        keys = splitmix64(
            splitmix64(np.full(len(draws), self.seed, np.uint64), streams + 1),
            epochs + 1,
        )
        is_full = positions < sizes // self.block_words
        blocks = positions.copy()
        blocks[is_full] = permute_indexes(
            positions[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        remaining = (
            np.minimum(sizes, self.quotas[streams] - epochs * sizes)
            - positions * self.block_words
        )
        return {
            "stream": streams,
            "epoch": epochs,
            "block": blocks,
            "words": np.minimum(remaining, self.block_words),
        }

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_trials: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``capacities``, resampling any trials that exceed a capacity."""
    counts = np.zeros_like(capacities)
    while pending_trials := num_trials - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(pending_trials, remaining / remaining.sum()), remaining
        )
    return counts


class Mixture:
    """A weighted mixture of documents in which every source meets its target, rounded to a whole word.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence that is
    cycled over the sources in code point order, nulls last. The total budget is ``volume`` times the corpus word
    count, and no word is sampled more than ``ceil(max_epochs)`` times. The result is deterministic for the same
    rows and seed.

    Null is treated as a regular source. Null or empty texts have no words and are never sampled, and long texts
    span multiple blocks. Every row is a document, even if its id is null or duplicated. Empty input gives an
    empty mixture. Other columns appear only in ``passages``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: float = 2.0,
        block_words: int = 1024,
        shard_blocks: int = 4096,
        seed: int = 0,
        id: str = "doc_id",
        source: str = "source",
        text: str = "text",
    ):
        self._carrier = ColumnAliaser(docs, doc_id=id, source=source, text=text)
        self._text = self._carrier.alias_of(text)
        self._docs = self._carrier.rows.withColumn(
            "key", content_hash("doc_id", "source", "text", seed=seed)
        )
        word_count = (
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
            .cast("bigint")
            .alias("size")
        )
        doc_sizes = pin(
            self._docs.select(
                "key", "doc_id", F.col("source").cast("string"), word_count
            )
        )

        sources = _plan_sources(doc_sizes, weights, volume, max_epochs)
        quotas = np.rint(sources["target"].to_numpy()).astype(np.int64)
        self._schedule = BlockSchedule(
            sources["source_size"].to_numpy(), quotas, block_words, shard_blocks, seed
        )

        joined_df = doc_sizes.join(
            F.broadcast(docs.sparkSession.createDataFrame(sources)),
            F.equal_null("source", "name"),
        )
        streams = OrderedGroups.of(
            joined_df.drop("name"), ["stream"], ["key.high", "key.low"]
        )
        self._layout = pin(streams.with_earlier_sum("position", "size").rows())

    def spans(self) -> DataFrame:
        """Return spans of ``length`` words from a document's ``start``, placed at ``offset`` in a shard's ``slot``."""
        return self._spans().select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "block",
            "doc_id",
            "start",
            "length",
        )

    def blocks(self) -> DataFrame:
        """Return each slot's ``words``, the ``doc_ids`` they come from and the ``offsets`` where those start."""
        words = F.slice(
            F.regexp_extract_all(self._text, F.lit(WORD_PATTERN), 0),
            F.col("start") + 1,
            "length",
        ).alias("words")
        spans = F.sort_array(F.collect_list(F.struct("offset", "doc_id", words))).alias(
            "spans"
        )
        slots_df = (
            self._with_documents(self._spans())
            .groupBy("shard", "slot", "source")
            .agg(spans)
        )
        lineage_cols = {
            "doc_ids": F.col("spans.doc_id"),
            "offsets": F.col("spans.offset"),
        }
        return slots_df.withColumns(
            {"words": F.flatten("spans.words"), **lineage_cols}
        ).drop("spans")

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        join_keys = ["stream", "position", "size"]
        usage_df = self._spans().groupBy(*join_keys).agg(F.sum("length").alias("taken"))
        return self._layout.join(usage_df, join_keys, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def passages(self) -> DataFrame:
        """Return the mixture in the input schema, one row per contiguous run of a document's words in an epoch.

        Fully sampled documents are unchanged. Otherwise the text is sliced to the run, preserving whitespace.
        """
        span_end = F.col("start") + F.col("length")
        grouped_spans = self._spans().groupBy("key", "position", "size", "epoch")
        bounds_df = grouped_spans.agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(span_end).alias("ends"),
        )
        runs = F.arrays_zip(
            F.sort_array(F.array_except("starts", "ends")).alias("start"),
            F.sort_array(F.array_except("ends", "starts")).alias("end"),
        )
        runs_df = self._with_documents(bounds_df.select("key", "size", F.inline(runs)))
        length = F.col("end") - F.col("start")
        passage = F.when(
            length < F.col("size"), _slice_words(self._text, F.col("start"), length)
        ).otherwise(F.col(self._text))
        return self._carrier.restore(runs_df.withColumn(self._text, passage))

    def _slots(self) -> DataFrame:
        spark = self._layout.sparkSession
        schedule = self._schedule

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                yield from schedule.slots(task_id)

        distribute_library(spark)
        return spark.range(
            schedule.tasks, numPartitions=max(schedule.tasks, 1)
        ).mapInArrow(generate_slots, _SLOT_SCHEMA)

    def _spans(self) -> DataFrame:
        block_words = self._schedule.block_words
        doc_start = F.col("position")
        doc_end = F.col("position") + F.col("size")
        block_ids = F.sequence(
            integer_divide(doc_start, block_words),
            integer_divide(doc_end - 1, block_words),
        )
        doc_blocks = self._layout.where(F.col("size") > 0).withColumn(
            "block", F.explode(block_ids)
        )
        block_start = F.col("block") * block_words
        span_start = F.greatest(doc_start, block_start)
        length = F.least(doc_end, block_start + F.col("words")) - span_start
        # Force a sort-merge join: Spark estimates the slots' size from their few input rows and would broadcast them.
        joined_df = doc_blocks.join(self._slots().hint("merge"), ["stream", "block"])
        spans_df = joined_df.withColumns(
            {
                "offset": span_start - block_start,
                "start": span_start - doc_start,
                "length": length,
            }
        )
        return spans_df.where(F.col("length") > 0)

    def _with_documents(self, df: DataFrame) -> DataFrame:
        unique_docs = KeyList.repeated_in(self._layout).once_each(
            self._docs.select("key", *self._carrier.carried)
        )
        return unique_docs.join(df.hint("shuffle_hash"), "key")


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> pa.Table:
    size_by_source = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name or ""))
    weight_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    if min([volume, max_epochs, *weight_by_source.values()]) < 0:
        raise ValueError("Weights, volume and max_epochs must not be negative.")
    sizes = [size_by_source[name] for name in names]
    targets = compute_capped_targets(
        sizes, [weight_by_source.get(name, 0) for name in names], volume, max_epochs
    )
    schema = pa.schema(
        {
            "stream": pa.int64(),
            "name": pa.string(),
            "source_size": pa.int64(),
            "target": pa.float64(),
        }
    )
    return pa.table([list(range(len(names))), names, sizes, targets], schema=schema)


def _slice_words(text_col: str, start: Column, length: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(
        text_col, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, start + 1, length), "")
