"""Parse broker messages into typed diagnostic records.

Each message has a ``body`` containing an envelope, ``{"records": [...]}``. Its other columns are copied
to each of its records. All transformations support both batch and streaming input and need no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from runlens.functions.evaluation import with_pushdown_barrier
from runlens.functions.json_text import JsonExtractor, with_parsed_json
from runlens.functions.resource_ids import provider_segment
from runlens.functions.times import (
    round_to_millisecond,
    parse_utc_time,
    timestamp_literal,
)
from runlens.operators.constraints import rejection_reason
from runlens.schemas import RAW_WIDTHS, RECORD_SCHEMA

ENVELOPE_TYPE = "struct<records: array<string>>"
ARRIVAL_ORDER = ("enqueued_utc", "partition_id", "sequence_no")
UNKNOWN_SOURCE = "unknown"
MALFORMED_REASON = "malformed message"


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``records`` as an array of strings, and ``malformed``, true unless the body is one valid JSON object.

    A record sent as a JSON string is unwrapped to its content. A truncated body yields no
    records, even if the first ones are complete.
    """
    parsed_df = with_pushdown_barrier(
        with_parsed_json(messages, "envelope", F.col("body"), ENVELOPE_TYPE),
        ["envelope"],
    )
    envelope_columns = {
        "malformed": F.isnull("envelope"),
        "records": F.col("envelope.records"),
    }
    return parsed_df.withColumns(envelope_columns).drop("envelope")


def derive_source(
    provider: Column, operation_name: Column, resource_id: Column
) -> Column:
    """Return a record's source: its provider, falling back to the one in its operation name or resource ID."""
    operation_provider = F.substring_index(operation_name, "/", 1)
    return F.coalesce(
        provider,
        operation_provider,
        provider_segment(resource_id),
        F.lit(UNKNOWN_SOURCE),
    )


def project_records(records: DataFrame) -> DataFrame:
    """Extract the raw table's columns from ``payload_json``, leaving the payload unchanged."""
    extractor = JsonExtractor("payload_json")

    def extract_field(key: str) -> Column:
        """Read a key in either camelCase (direct feed) or PascalCase (archive export)."""
        return extractor.scalar(key, key[0].upper() + key[1:])

    resource_id = extract_field("resourceId")
    operation_name = extract_field("operationName")
    fields = {
        "source": derive_source(
            extract_field("resourceProvider"), operation_name, resource_id
        ),
        "category": extract_field("category"),
        "event_time_utc": extract_field("time"),
        "resource_id": resource_id,
        "operation_name": operation_name,
        "level": extract_field("level"),
        "status": extract_field("status"),
        "duration_ms": extract_field("durationMs").try_cast("bigint"),
    }
    typed_df = (
        extractor.extract(records, fields)
        .withColumn("event_time_utc", parse_utc_time(F.col("event_time_utc")))
        .withColumn("event_time_utc", round_to_millisecond(F.col("event_time_utc")))
    )
    passthrough_columns = [
        name for name in records.columns if name not in RECORD_SCHEMA
    ]
    return typed_df.select(*passthrough_columns, *RECORD_SCHEMA)


def flatten_envelopes(messages: DataFrame) -> DataFrame:
    """Return one typed row per record, with its ``record_index``. Nothing is filtered or deduplicated."""
    passthrough_columns = [name for name in messages.columns if name != "body"]
    records = parse_envelopes(messages).select(
        *passthrough_columns,
        F.posexplode("records").alias("record_index", "payload_json"),
    )
    return project_records(records)


def validate_messages(
    messages: DataFrame, widths: Mapping[str, int] = RAW_WIDTHS
) -> DataFrame:
    """Flatten messages and add ``rejection``: why a row can't be stored in the raw table, or null if it is valid.

    A malformed message yields one rejected row with a null ``record_index`` and its
    ``malformed_body``, so that a single pass feeds both the raw table and the side output.
    """
    is_malformed = F.col("malformed")
    records = parse_envelopes(messages).select(
        *(name for name in messages.columns if name != "body"),
        is_malformed,
        F.when(is_malformed, F.col("body")).alias("malformed_body"),
        F.posexplode_outer("records").alias("record_index", "payload_json"),
    )
    return (
        project_records(records.where(is_malformed | F.col("record_index").isNotNull()))
        .withColumn("rejection", _build_rejection_reason(is_malformed, widths))
        .drop("malformed")
    )


def revalidate_rejects(rejected_df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Revalidate ``select_rejected`` output against new column widths. Malformed messages stay rejected."""
    is_malformed = F.col("rejection") == MALFORMED_REASON
    content = F.col("content")
    records = rejected_df.withColumns(
        {
            "payload_json": F.when(~is_malformed, content),
            "malformed_body": F.when(is_malformed, content),
        }
    )
    return project_records(records.drop("content")).withColumn(
        "rejection", _build_rejection_reason(is_malformed, widths)
    )


def _build_rejection_reason(is_malformed: Column, widths: Mapping[str, int]) -> Column:
    return F.when(is_malformed, MALFORMED_REASON).otherwise(rejection_reason(widths))


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation and can be stored in the raw table."""
    return validated_df.where(F.col("rejection").isNull()).drop(
        "rejection", "malformed_body"
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the full record or message body in ``content``."""
    return validated_df.where(F.col("rejection").isNotNull()).withColumn(
        "content", F.coalesce("payload_json", "malformed_body")
    )


def with_replay_ingest_time(records: DataFrame) -> DataFrame:
    """Set ``ingest_utc`` to the broker enqueue time, so that replays are deterministic."""
    return records.withColumn("ingest_utc", F.col("enqueued_utc"))


def messages_to_raw_rows(messages: DataFrame) -> DataFrame:
    """Convert broker messages directly to the raw rows that ingestion would store, without assigning IDs."""
    return with_replay_ingest_time(select_accepted(validate_messages(messages)))


def arrives_before(message: Row) -> Column:
    """Return whether a row's message reached the broker before the given message."""
    return F.struct(*ARRIVAL_ORDER) < _arrival_position(message)


def belongs_to_message(message: Row) -> Column:
    """Return whether a row belongs to the given message."""
    return F.struct(*ARRIVAL_ORDER) == _arrival_position(message)


def _arrival_position(message: Row) -> Column:
    return F.struct(
        timestamp_literal(message.enqueued_utc).alias("enqueued_utc"),
        F.lit(message.partition_id).cast("bigint").alias("partition_id"),
        F.lit(message.sequence_no).cast("bigint").alias("sequence_no"),
    )
