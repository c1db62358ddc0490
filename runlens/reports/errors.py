"""Reports on recurring errors and the runs and resources they affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import fold

GUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def error_signature(message: Column) -> Column:
    """Return the lowercased first line of a message, with GUIDs and numbers masked."""
    first_line = F.lower(F.substring_index(message, "\n", 1))
    return F.regexp_replace(
        F.regexp_replace(first_line, GUID_PATTERN, "<id>"), "[0-9]+", "#"
    )


def signatures(error_events: DataFrame) -> DataFrame:
    """Aggregate the output of ``parse_error_events`` by error signature, regardless of event status."""
    return error_events.groupBy(
        error_signature(F.col("error_message")).alias("signature")
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct(fold("pipeline_run_id")).alias("runs"),
        F.count_distinct(fold("resource_id")).alias("resources"),
        F.min("event_time_utc").alias("first_seen_utc"),
        F.max("event_time_utc").alias("last_seen_utc"),
        F.min("raw_id").alias("example_raw_id"),
    )
