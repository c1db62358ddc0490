"""Identify rows by content hash, and filter them by key without shuffling the remaining rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.session import pin

MAX_BROADCAST_KEYS = 1_000_000
"""Maximum number of fixed-width keys to broadcast. Larger key lists use a shuffle hash join."""


def content_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Return a 128-bit hash as a (``high``, ``low``) struct. Unlike an id, it is non-null and unique to the content."""
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hash_fields = (
        F.xxhash64(F.lit(field), F.lit(seed), *hash_inputs).alias(field)
        for field in ("high", "low")
    )
    return F.struct(*hash_fields)


class KeyList:
    """The materialized values of a fixed-width ``key`` column and their count, used to filter wide rows."""

    def __init__(self, keys_df: DataFrame):
        pinned_df = pin(keys_df.select("key"))
        self.size = pinned_df.count()
        self._keys = (
            F.broadcast(pinned_df)
            if self.size <= MAX_BROADCAST_KEYS
            else pinned_df.hint("shuffle_hash")
        )

    @classmethod
    def repeated_in(cls, rows: DataFrame) -> "KeyList":
        return cls(rows.groupBy("key").count().where(F.col("count") > 1))

    def only(self, rows: DataFrame) -> DataFrame:
        return (
            rows.join(self._keys, "key", "left_semi")
            if self.size
            else rows.where(F.lit(False))
        )

    def without(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._keys, "key", "left_anti") if self.size else rows

    def once_each(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows whose key is in this list, leaving all other rows unchanged."""
        return (
            self.without(rows).unionByName(self.only(rows).dropDuplicates(["key"]))
            if self.size
            else rows
        )
