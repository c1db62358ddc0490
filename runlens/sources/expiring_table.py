"""A table that supports expiring old rows without a full rewrite."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.times import to_naive_utc, timestamp_literal
from runlens.operators.routing import apply_retention
from runlens.schemas import Schema
from runlens.sources.table import Table, label_of, new_write_label

_EXPIRY_PREFIX = "expiry."


class ExpiringTable:
    """A table partitioned by day, with time-based retention.

    An expiry is a single commit that supersedes all partitions up to and including the cutoff day, and contains
    only that day's retained rows. Superseded partitions are never read again. Those written by this instance
    are deleted, and ``expired_folders`` lists the rest for external storage cleanup.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, time_column: str
    ):
        self._days = Table(spark, path, {**schema, "day": "date"}, partition_by=["day"])
        self.time_column = time_column

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._days.append(
            df.withColumn("day", F.col(self.time_column).cast("date")).hint(
                "rebalance", "day"
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self._days.read_folders(self._day_folders(expired=False)).drop(
            "day", "commit"
        )

    def expire(self, retention: timedelta, now: datetime) -> None:
        """Remove rows older than ``retention``. Nothing is written if no rows have expired."""
        cutoff_day = to_naive_utc(now - retention).date().isoformat()
        expiring_partitions = [
            name
            for name in self._day_folders(expired=False)
            if name.rpartition("day=")[2] <= cutoff_day
        ]
        if (
            self._days.read_folders(expiring_partitions)
            .where(F.col(self.time_column) < timestamp_literal(now - retention))
            .isEmpty()
        ):
            return
        cutoff_day_df = self._days.read_folders(
            [name for name in expiring_partitions if name.endswith(cutoff_day)]
        )
        retained_df = apply_retention(cutoff_day_df, self.time_column, retention, now)
        self._days.append(
            retained_df, f"{_EXPIRY_PREFIX}{cutoff_day}.{new_write_label()}"
        )
        for name in expiring_partitions:
            self._days.folder.remove_if_own(name)

    def expired_folders(self) -> list[str]:
        return [
            f"{self._days.folder.path}/{name}"
            for name in self._day_folders(expired=True)
        ]

    def _day_folders(self, expired: bool) -> list[str]:
        partitions, expired_through = [], ""
        for commit in self._days.commits():
            days = self._days.folder.names_descending(f"{commit}/day=*")
            partitions += [
                f"{commit}/{day}"
                for day in days
                if (day.removeprefix("day=") <= expired_through) == expired
            ]
            if label_of(commit).startswith(_EXPIRY_PREFIX):
                expired_through = max(expired_through, label_of(commit).split(".")[1])
        return partitions
