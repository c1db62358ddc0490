"""Table schemas and constraints. Schemas are always declared, never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Column names, in order, with their Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


MESSAGES_SCHEMA: Schema = {
    "partition_id": "bigint",
    "sequence_no": "bigint",
    "enqueued_utc": "timestamp_ntz",
    "body": "string",
}

WORKSPACE_LOGS_SCHEMA: Schema = {
    "table_name": "string",
    "time_generated": "timestamp_ntz",
    "resource_id": "string",
    "record_json": "string",
}

RECORD_POSITION_SCHEMA: Schema = {
    "partition_id": "bigint",
    "sequence_no": "bigint",
    "record_index": "int",
}

RECORD_SCHEMA: Schema = {
    "source": "string",
    "category": "string",
    "event_time_utc": "timestamp_ntz",
    "resource_id": "string",
    "operation_name": "string",
    "level": "string",
    "status": "string",
    "duration_ms": "bigint",
    "payload_json": "string",
}

RAW_SCHEMA: Schema = {"id": "bigint", "ingest_utc": "timestamp_ntz", **RECORD_SCHEMA}

# Maximum length, in characters, of each string column in the raw table.
RAW_WIDTHS: Mapping[str, int] = {
    "source": 32,
    "category": 128,
    "resource_id": 512,
    "operation_name": 256,
    "level": 32,
    "status": 64,
}
RAW_REQUIRED_COLUMNS = ("source", "payload_json")

# Columns of the run events, the activity events, and their union.
RUN_COLUMNS = (
    "raw_id",
    "ingest_utc",
    "event_time_utc",
    "start_utc",
    "end_utc",
    "source",
    "run_id",
    "pipeline_name",
    "status",
    "level",
    "category",
    "resource_id",
    "operation_name",
    "ingestion_latency_sec",
    "duration_sec_derived",
    "tags_json",
    "payload_json",
)
ACTIVITY_COLUMNS = (
    "raw_id",
    "ingest_utc",
    "event_time_utc",
    "start_utc",
    "end_utc",
    "source",
    "activity_name",
    "activity_type",
    "activity_run_id",
    "pipeline_name",
    "pipeline_run_id",
    "status",
    "level",
    "category",
    "resource_id",
    "operation_name",
    "ingestion_latency_sec",
    "duration_sec_derived",
    "rows_copied",
    "copy_duration_sec",
    "queuing_duration_sec",
    "error_message",
    "input_json",
    "output_json",
    "error_json",
    "tags_json",
    "payload_json",
)
EVENT_COLUMNS = (
    "raw_id",
    "ingest_utc",
    "event_time_utc",
    "start_utc",
    "end_utc",
    "source",
    "entity_type",
    "entity_name",
    "run_id",
    "pipeline_run_id",
    "activity_run_id",
    "activity_type",
    "status",
    "level",
    "category",
    "resource_id",
    "operation_name",
    "ingestion_latency_sec",
    "duration_sec_derived",
    "rows_copied",
    "copy_duration_sec",
    "queuing_duration_sec",
    "error_message",
    "input_json",
    "output_json",
    "error_json",
    "tags_json",
    "payload_json",
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only dimension of the star schema.

    ``natural_key`` maps each natural key column to its source column in the events, and
    ``widths`` maps every string column, in order, to its maximum length in characters.
    """

    name: str
    natural_key: Mapping[str, str]
    widths: Mapping[str, int]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def event_columns(self) -> tuple[str, ...]:
        return tuple(self.natural_key.values())

    @property
    def schema(self) -> Schema:
        return {self.key: "bigint", **dict.fromkeys(self.widths, "string")}


SOURCE = Dimension("source", {"source": "source"}, {"source": 32})
ENTITY = Dimension(
    "entity",
    {"entity_type": "entity_type", "entity_name": "entity_name"},
    {"entity_type": 64, "entity_name": 512},
)
STATUS = Dimension("status", {"status": "status"}, {"status": 64})
SEVERITY = Dimension("severity", {"severity": "level"}, {"severity": 64})
CATEGORY = Dimension("category", {"category": "category"}, {"category": 128})
RESOURCE = Dimension(
    "resource",
    {"resource_id": "resource_id"},
    {
        "resource_id": 512,
        "subscription_id": 64,
        "resource_group_name": 128,
        "provider_namespace": 128,
        "resource_type": 256,
        "resource_name": 256,
    },
)
OPERATION = Dimension(
    "operation", {"operation_name": "operation_name"}, {"operation_name": 256}
)

DIMENSIONS = (SOURCE, ENTITY, STATUS, SEVERITY, CATEGORY, RESOURCE, OPERATION)
DIMENSION_TABLES = tuple(dimension.table_name for dimension in DIMENSIONS)

# Natural key columns of all dimensions, as named in the events and in the dimension tables respectively.
NATURAL_KEY_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.event_columns
)
MEMBER_COLUMNS = tuple(
    name for dimension in DIMENSIONS for name in dimension.natural_key
)

CALENDAR_SCHEMA: Schema = {
    "date_key": "int",
    "calendar_date": "date",
    "year": "smallint",
    "quarter": "tinyint",
    "month_number": "tinyint",
    "month_name": "string",
    "week_of_year": "tinyint",
    "day_of_month": "tinyint",
    "day_of_week": "tinyint",
    "day_name": "string",
}

FACT_SCHEMA: Schema = {
    "raw_id": "bigint",
    "date_key": "int",
    **{dimension.key: "bigint" for dimension in DIMENSIONS},
    "event_time_utc": "timestamp_ntz",
    "ingest_utc": "timestamp_ntz",
    "start_utc": "timestamp_ntz",
    "end_utc": "timestamp_ntz",
    "ingestion_latency_sec": "int",
    "duration_sec_derived": "int",
    "rows_copied": "bigint",
    "copy_duration_sec": "int",
    "queuing_duration_sec": "int",
    "run_id": "string",
    "pipeline_run_id": "string",
    "activity_run_id": "string",
    "activity_type": "string",
    "error_message": "string",
    "input_json": "string",
    "output_json": "string",
    "error_json": "string",
    "tags_json": "string",
    "payload_json": "string",
}
