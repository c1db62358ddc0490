"""Parse raw rows into normalized run and activity events.

Payloads come in two formats: camelCase with nested objects, and PascalCase with JSON-encoded
strings. Both map to the same schema. Each event depends only on its own raw row, and rows with
malformed payloads are kept, so these functions work on both streaming and batch DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import times
from runlens.functions.json_text import (
    JsonExtractor,
    container_or_null,
    extract_first_scalar,
    extract_text,
    unquote,
)
from runlens.functions.text import is_one_of
from runlens.schemas import ACTIVITY_COLUMNS, EVENT_COLUMNS, RAW_SCHEMA, RUN_COLUMNS

RUN, ACTIVITY = "pipeline_run", "activity_run"
RUN_CATEGORY = "PipelineRuns"
ACTIVITY_CATEGORY = "ActivityRuns"
TRIGGER_CATEGORY = "TriggerRuns"
EVENT_CATEGORIES = (RUN_CATEGORY, ACTIVITY_CATEGORY)

# Used when the raw row's source is null.
DEFAULT_SOURCE = "adf"

# Candidate payload keys for each value, in order of precedence. A run's own id keys take
# precedence over the run id keys that it shares with its activities.
_ACTIVITY_TIME_KEYS = ("time", "env_time", "TimeGenerated")
_RUN_TIME_KEYS = ("time", "TimeGenerated", "env_time")
_START_KEYS = ("start", "Start")
_END_KEYS = ("end", "End")
_STATUS_KEYS = ("status", "Status")
_ACTIVITY_NAME_KEYS = ("activityName", "ActivityName")
_ACTIVITY_TYPE_KEYS = ("activityType", "ActivityType")
_ATTEMPT_ID_KEYS = ("activityRunId", "ActivityRunId")
_RUN_NAME_KEYS = ("pipelineName", "PipelineName")
_OWN_RUN_ID_KEYS = ("runId", "RunId")
_RUN_ID_KEYS = ("pipelineRunId", "PipelineRunId", "correlationId", "CorrelationId")
_TRIGGER_NAME_KEYS = ("triggerName", "TriggerName")
_TAGS_KEYS = ("tags", "Tags")
_ERROR_MESSAGE_KEYS = ("message", "Message", "details")
_QUEUE_TIME_PATH = "executionDetails[0].profile.queue.duration"


def is_run() -> Column:
    """Return whether an event describes a pipeline run."""
    return F.col("entity_type") == RUN


def is_activity() -> Column:
    """Return whether an event describes an activity attempt."""
    return F.col("entity_type") == ACTIVITY


def _select_by_event_type(activity: Column, run: Column | None = None) -> Column:
    return F.when(is_activity(), activity).otherwise(run)


def _coalesce_timestamps(payload: JsonExtractor, keys: Sequence[str]) -> Column:
    return F.coalesce(*(times.parse_wall_time(payload.text(key)) for key in keys))


def _extract_event_time(payload: JsonExtractor) -> Column:
    time_strings = (
        _select_by_event_type(*map(payload.text, keys))
        for keys in zip(_ACTIVITY_TIME_KEYS, _RUN_TIME_KEYS)
    )
    return F.coalesce(*map(times.parse_wall_time, time_strings))


def _extract_embedded_json(payload: JsonExtractor, name: str) -> Column:
    return _select_by_event_type(
        F.coalesce(
            payload.container(f"properties.{name}"), payload.quoted_container(name)
        )
    )


_VALUE_EXTRACTORS: dict[str, Callable[[JsonExtractor], Column]] = {
    "event_time_utc": _extract_event_time,
    "start_utc": lambda p: _coalesce_timestamps(p, _START_KEYS),
    "end_utc": lambda p: _coalesce_timestamps(p, _END_KEYS),
    "status": lambda p: F.coalesce(p.scalar(*_STATUS_KEYS), F.col("status")),
    "pipeline_name": lambda p: p.scalar(*_RUN_NAME_KEYS),
    "pipeline_run_id": lambda p: F.coalesce(
        F.when(is_run(), p.scalar(*_OWN_RUN_ID_KEYS)), p.scalar(*_RUN_ID_KEYS)
    ),
    "activity_name": lambda p: _select_by_event_type(p.scalar(*_ACTIVITY_NAME_KEYS)),
    "activity_type": lambda p: _select_by_event_type(p.scalar(*_ACTIVITY_TYPE_KEYS)),
    "activity_run_id": lambda p: _select_by_event_type(p.scalar(*_ATTEMPT_ID_KEYS)),
}

# Nested JSON documents are large and rarely needed, so they are extracted on demand.
_DOCUMENT_EXTRACTORS: dict[str, Callable[[JsonExtractor], Column]] = {
    "input_json": lambda p: _extract_embedded_json(p, "Input"),
    "output_json": lambda p: _extract_embedded_json(p, "Output"),
    "error_json": lambda p: _extract_embedded_json(p, "Error"),
    "tags_json": lambda p: F.coalesce(
        *(container_or_null(p.text(key)) for key in _TAGS_KEYS)
    ),
}

# Maps each derived column to its input columns and the function that computes it.
_DERIVED_COLUMNS: dict[str, tuple[Sequence[str], Callable[..., Column]]] = {
    "entity_name": (["activity_name", "pipeline_name"], _select_by_event_type),
    "run_id": (["activity_run_id", "pipeline_run_id"], _select_by_event_type),
    "date_key": (["event_time_utc"], times.date_key),
    "ingestion_latency_sec": (
        ["event_time_utc", "ingest_utc"],
        times.ingestion_latency,
    ),
    "duration_sec_derived": (["start_utc", "end_utc"], times.run_duration),
    "rows_copied": (
        ["output_json"],
        lambda output: extract_text(output, "rowsCopied").try_cast("bigint"),
    ),
    "copy_duration_sec": (
        ["output_json"],
        lambda output: extract_text(output, "copyDuration").try_cast("int"),
    ),
    "queuing_duration_sec": (
        ["output_json"],
        lambda output: extract_text(output, _QUEUE_TIME_PATH).try_cast("int"),
    ),
    "error_message": (
        ["error_json"],
        lambda error: extract_first_scalar(error, *_ERROR_MESSAGE_KEYS),
    ),
}


def unwrap_payloads(raw: DataFrame) -> DataFrame:
    """Return raw rows with ``payload_obj_json``: the payload, decoded if it was stored as a JSON string."""
    passthrough_columns = [
        name for name in RAW_SCHEMA if name not in ("id", "event_time_utc")
    ]
    return raw.select(
        F.col("id").alias("raw_id"),
        *passthrough_columns,
        unquote(F.col("payload_json")).alias("payload_obj_json"),
    )


def normalize_events(
    raw: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Return one row per run or activity event, in a single scan of the raw rows.

    Parsing dominates the cost of every job, so request only the ``columns`` you need: only their
    keys are decoded, in one pass, and the payload isn't read at all if no column requires it.
    Available columns are ``EVENT_COLUMNS``, ``date_key``, ``pipeline_name``, ``activity_name`` and
    any other column of ``raw``.
    """
    columns = list(dict.fromkeys(columns))
    derived_columns = {
        name: _DERIVED_COLUMNS[name] for name in columns if name in _DERIVED_COLUMNS
    }
    required_columns = {
        *columns,
        *(name for inputs, _ in derived_columns.values() for name in inputs),
    }
    payload = JsonExtractor("payload_json")
    values = {
        name: extractor(payload)
        for name, extractor in _VALUE_EXTRACTORS.items()
        if name in required_columns
    }
    documents = {
        name: extractor(payload)
        for name, extractor in _DOCUMENT_EXTRACTORS.items()
        if name in required_columns
    }

    events = raw.where(is_one_of("category", EVENT_CATEGORIES)).withColumnRenamed(
        "id", "raw_id"
    )
    events = events.withColumns(
        {
            "entity_type": F.when(
                is_one_of("category", [ACTIVITY_CATEGORY]), ACTIVITY
            ).otherwise(RUN),
            "source": F.coalesce("source", F.lit(DEFAULT_SOURCE)),
            "payload_json": unquote(F.col("payload_json")),
        }
    )
    events = payload.extract(events, values, documents).withColumns(
        {
            name: compute(*map(F.col, inputs))
            for name, (inputs, compute) in derived_columns.items()
        }
    )
    return events.select(*columns)


def parse_activity_events(
    raw: DataFrame, columns: Sequence[str] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Return activity attempt events. Payloads of other rows aren't parsed."""
    return (
        normalize_events(raw, ["entity_type", *columns])
        .where(is_activity())
        .select(*columns)
    )


def parse_run_events(raw: DataFrame, columns: Sequence[str] = RUN_COLUMNS) -> DataFrame:
    """Return pipeline run events. Payloads of other rows aren't parsed."""
    return (
        normalize_events(raw, ["entity_type", *columns])
        .where(is_run())
        .select(*columns)
    )


def parse_error_events(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return events with a non-empty error message.

    These are rare, so a substring prefilter drops payloads that can't contain the key, even Unicode-escaped.
    """
    may_have_error = F.col("payload_json").contains("Error") | F.col(
        "payload_json"
    ).contains("\\u00")
    events = parse_activity_events(
        raw.where(may_have_error), list(dict.fromkeys(["error_message", *columns]))
    )
    return events.where(F.col("error_message") != "").select(*columns)


def parse_trigger_firings(raw: DataFrame) -> DataFrame:
    """Return each trigger firing's ``trigger_name``, run id and time. Firings aren't treated as events."""
    payload = JsonExtractor("payload_obj_json")
    columns = {
        "trigger_name": payload.scalar(*_TRIGGER_NAME_KEYS),
        "pipeline_run_id": payload.scalar(*_OWN_RUN_ID_KEYS, *_RUN_ID_KEYS),
        "fired_utc": _coalesce_timestamps(payload, _RUN_TIME_KEYS),
    }
    trigger_records = unwrap_payloads(raw).where(
        is_one_of("category", [TRIGGER_CATEGORY])
    )
    return payload.extract(trigger_records, columns).select(*columns)


def extract_record_times(raw: DataFrame) -> DataFrame:
    """Return ``resource_id``, ``ingest_utc`` and the payload's ``event_time_utc`` for raw rows of any category."""
    payload = JsonExtractor("payload_obj_json")
    parsed = payload.extract(
        unwrap_payloads(raw),
        {"event_time_utc": _coalesce_timestamps(payload, _RUN_TIME_KEYS)},
    )
    return parsed.select("resource_id", "ingest_utc", "event_time_utc")
