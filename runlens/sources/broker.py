"""Message sources: a Kafka-compatible broker, or files captured from one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.schemas import MESSAGES_SCHEMA, to_ddl
from runlens.session import build_file_stream_reader


def read_message_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream messages from a directory of Parquet files as new files arrive."""
    return build_file_stream_reader(spark, to_ddl(MESSAGES_SCHEMA)).parquet(path)


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert batch or streaming rows from Spark's ``kafka`` source to the message schema used for ingestion."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("sequence_no"),
        (
            F.expr("TIMESTAMP_NTZ '1970-01-01'")
            + F.expr("INTERVAL 1 MILLISECOND") * F.unix_millis("timestamp")
        ).alias("enqueued_utc"),
        F.col("value").cast("string").alias("body"),
    )
