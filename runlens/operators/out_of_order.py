"""Out-of-order policy: records behind the watermark are kept, with their timestamps moved up to it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.joins import join_lookup
from runlens.operators.ordering import OrderedGroups
from runlens.schemas import RECORD_POSITION_SCHEMA, Schema

DEFAULT_TOLERANCE = timedelta(seconds=10)

ADJUSTED_SCHEMA: Schema = {
    **RECORD_POSITION_SCHEMA,
    "event_time_utc": "timestamp_ntz",
    "adjusted_time": "timestamp_ntz",
    "was_adjusted": "boolean",
}
PROGRESS_SCHEMA: Schema = {
    "partition_id": "bigint",
    "last_sequence_no": "bigint",
    "greatest_time": "timestamp_ntz",
}


def adjust_out_of_order(
    records: DataFrame,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    progress: DataFrame | None = None,
) -> DataFrame:
    """Return one row per record position, with late event times clamped to the watermark.

    The watermark is the maximum event time among the preceding records of the broker partition, minus
    the tolerance. ``progress`` holds each partition's last sequence number and maximum event time before
    these records; messages up to that sequence number are redeliveries and are dropped.
    """
    positions = records.select(*RECORD_POSITION_SCHEMA, "event_time_utc").distinct()
    ordered_groups = OrderedGroups.of(
        positions, ["partition_id"], ["sequence_no", "record_index"]
    )
    df = ordered_groups.with_earlier_max("time_reached", "event_time_utc").rows()
    if progress is not None:
        df = (
            join_lookup(df, progress, ["partition_id"])
            .where(
                F.col("last_sequence_no").isNull()
                | (F.col("sequence_no") > F.col("last_sequence_no"))
            )
            .withColumn("time_reached", F.greatest("time_reached", "greatest_time"))
        )
    watermark = F.col("time_reached") - F.lit(tolerance)
    is_late = F.coalesce(F.col("event_time_utc") < watermark, F.lit(False))
    adjusted_columns = {
        "adjusted_time": F.when(is_late, watermark).otherwise(F.col("event_time_utc")),
        "was_adjusted": is_late,
    }
    return df.withColumns(adjusted_columns).select(*ADJUSTED_SCHEMA)


def advance_progress(progress: DataFrame, records: DataFrame) -> DataFrame:
    """Update each partition's last sequence number and maximum event time from new records."""
    combined_df = progress.union(
        records.select("partition_id", "sequence_no", "event_time_utc")
    )
    return combined_df.groupBy("partition_id").agg(
        F.max("last_sequence_no").alias("last_sequence_no"),
        F.max("greatest_time").alias("greatest_time"),
    )
