"""Uniformly shuffle a corpus into shards, in two passes and using only built-in functions.

The first pass hash-partitions the rows, with a seed, into buckets that fit in memory. The second permutes each
bucket with ``shuffle``, Spark's Fisher-Yates implementation. Concatenating the buckets gives a uniformly random
permutation of all rows, which is split into shards with equal row counts.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.support.columns import ColumnAliaser, integer_divide
from runlens.llm.support.keys import KeyList, content_hash
from runlens.session import pin

MAX_BUCKETS = 1 << 22
"""Limits the size of the bucket offset table, which is broadcast."""

_ROW_OVERHEAD_BYTES = 256
_COPIES_PER_TASK = 10_000


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, consecutive from 0. Shard sizes differ by at most one row.

    The order depends on row content, ``seed`` and ``bucket_bytes``, not on input partitioning or task
    retries. Each task needs several times ``bucket_bytes`` of memory.

    Null ids and null, empty or very long texts get no special treatment. Rows with the same id and text are
    all kept and shuffled independently. Empty input gives empty output. Other columns are preserved and assumed
    to be small relative to the text; existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    aliaser = ColumnAliaser(docs, id=id, text=text)
    keyed_df = aliaser.rows.withColumn("key", content_hash("id", "text", seed=seed))
    sizes_df = pin(
        keyed_df.select(
            "key",
            (F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES).alias("bytes"),
        )
    )
    total_rows, total_bytes = sizes_df.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    num_buckets = max(math.ceil(total_bytes / bucket_bytes), 1)
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{total_bytes} bytes need buckets of more than {bucket_bytes} bytes."
        )

    rows_df = keyed_df.select("key", F.struct(*aliaser.carried).alias("row"))
    duplicate_keys = KeyList.repeated_in(sizes_df)
    if duplicate_keys.size:
        rekeyed_df = pin(_with_unique_keys(duplicate_keys.only(rows_df), seed))
        rows_df = duplicate_keys.without(rows_df).unionByName(rekeyed_df)
        sizes_df = (
            duplicate_keys.without(sizes_df)
            .select("key")
            .unionByName(rekeyed_df.select("key"))
        )

    bucket = F.pmod("key.high", F.lit(num_buckets)).cast("int").alias("bucket")
    preceding_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sizes_df.groupBy(bucket)
        .count()
        .select(
            "bucket", F.zeroifnull(F.sum("count").over(preceding_window)).alias("first")
        )
    )
    shuffled_df = _shuffle_within_buckets(
        rows_df.select("*", bucket), num_buckets, seed
    ).join(F.broadcast(offsets_df), "bucket")

    position = F.col("first") + F.col("place")
    shard = integer_divide(position * num_shards, max(total_rows, 1))
    slot = position - integer_divide(shard * total_rows + num_shards - 1, num_shards)
    sharded_df = shuffled_df.select(
        "record.row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return aliaser.restore(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new directory, and return the written data.

    Each task writes its own bucket. Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _with_unique_keys(df: DataFrame, seed: int) -> DataFrame:
    """Assign unique keys to rows that share one.

    To avoid skew, identical rows are aggregated to a count and then expanded again across tasks.
    """
    counts_df = df.groupBy("row").count()
    batches_df = counts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_TASK)))
    )
    last_copy = F.least(F.col("first") + _COPIES_PER_TASK - 1, "count")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies_df = batches_df.repartition(num_partitions).select(
        "row", F.explode(F.sequence("first", last_copy)).alias("copy")
    )
    return copies_df.select(
        content_hash(F.to_json("row"), "copy", seed=seed).alias("key"), "row"
    )


def _shuffle_within_buckets(df: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Permute each bucket and return every ``record`` with its index in the bucket as ``place``.

    Input order is nondeterministic, so rows are sorted by key first. ``shuffle`` adds the partition id to its
    seed, and here the partition id equals the bucket id.
    """
    records = F.collect_list(F.struct(F.col("key.low").alias("order"), "row"))
    sorted_records = F.array_sort(
        records,
        lambda a, b: (a.order > b.order).cast("int") - (a.order < b.order).cast("int"),
    )
    grouped_df = (
        df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
    )
    permuted_df = grouped_df.select(
        "bucket", F.shuffle("records", seed).alias("records")
    )
    return permuted_df.select(
        "bucket", F.posexplode("records").alias("place", "record")
    )
