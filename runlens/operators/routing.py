"""Route records between the archive and the hot path. All transformations also support streaming input."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.json_text import is_object
from runlens.functions.times import timestamp_literal

# Archive log tables that are exported by default.
EXPORTED_TABLES = ("ADFActivityRun", "ADFPipelineRun", "ADFTriggerRun")

ARCHIVE_RETENTION = timedelta(days=30)
HOT_PATH_RETENTION = timedelta(days=7)


def route_tables(logs: DataFrame, tables: Iterable[str] = EXPORTED_TABLES) -> DataFrame:
    """Filter archive rows to the given log tables. Names must match exactly."""
    return logs.where(F.col("table_name").isin(list(tables)))


def filter_exportable(
    logs: DataFrame, tables: Iterable[str] = EXPORTED_TABLES
) -> DataFrame:
    """Return the rows of the given log tables whose record is a valid JSON object."""
    return route_tables(logs, tables).where(is_object(F.col("record_json")))


def build_envelope(record: Column, record_is_object: Column) -> Column:
    """Wrap a record in a single-line envelope that ingestion can parse.

    Each envelope holds one record: batching records would shuffle all the data to save a few
    bytes per line. Anything other than a JSON object is encoded as a string.
    """
    # Line breaks in valid JSON can only be whitespace, so they are safe to replace.
    object_envelope = F.concat(
        F.lit('{"records":['), F.regexp_replace(record, r"[\r\n]", " "), F.lit("]}")
    )
    return F.when(record_is_object, object_envelope).otherwise(
        F.to_json(F.struct(F.array(record).alias("records")))
    )


def export_messages(
    logs: DataFrame, tables: Iterable[str] = EXPORTED_TABLES
) -> DataFrame:
    """Convert the exportable archive rows to a message feed."""
    return filter_exportable(logs, tables).select(
        build_envelope(F.col("record_json"), F.lit(True)).alias("body")
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union message feeds, tagging each row with its ``feed`` name. Rows are not deduplicated."""
    tagged_feeds = (
        messages.withColumn("feed", F.lit(name)) for name, messages in feeds.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_feeds,
    )


def apply_retention(
    df: DataFrame, time_column: str, retention: timedelta, now: datetime
) -> DataFrame:
    """Return the rows that are no older than ``retention``. Future-dated rows are kept."""
    return df.where(F.col(time_column) >= timestamp_literal(now - retention))
