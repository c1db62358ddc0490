"""Builders for small test inputs. All records are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runlens.schemas import (
    DIMENSIONS,
    MESSAGES_SCHEMA,
    RAW_SCHEMA,
    WORKSPACE_LOGS_SCHEMA,
    Schema,
    to_ddl,
)

START = datetime(2024, 1, 7, 10)

_TABLES = {
    "hub_messages": MESSAGES_SCHEMA,
    "raw_diagnostics": RAW_SCHEMA,
    "workspace_logs": WORKSPACE_LOGS_SCHEMA,
    **{dimension.table_name: dimension.schema for dimension in DIMENSIONS},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def iso_timestamp(seconds: float) -> str:
    return at(seconds).isoformat() + "Z"


def run(
    run_id: str | None, status: str | None, seconds: float | None, **extra_fields
) -> dict:
    """Build a pipeline run event record."""
    time = None if seconds is None else iso_timestamp(seconds)
    return {
        "category": "PipelineRuns",
        "runId": run_id,
        "status": status,
        "time": time,
        **extra_fields,
    }


def make_activity_record(
    run_id: str | None,
    activity_run_id: str | None,
    status: str | None,
    seconds: float | None,
    **extra_fields,
) -> dict:
    """Build an activity run event record."""
    record = run(
        None,
        status,
        seconds,
        pipelineRunId=run_id,
        activityRunId=activity_run_id,
        **extra_fields,
    )
    return record | {"category": "ActivityRuns"}


def raw_row(row_id: int, record: dict, **columns) -> dict:
    columns = {
        "category": record.get("category"),
        "resource_id": record.get("resourceId"),
        **columns,
    }
    return {
        "id": row_id,
        "ingest_utc": at(60),
        "source": "test",
        "payload_json": json.dumps(record),
        **columns,
    }


def message(sequence_no: int, *records, partition: int = 0, **columns) -> dict:
    position = {
        "partition_id": partition,
        "sequence_no": sequence_no,
        "enqueued_utc": at(sequence_no),
    }
    return {**position, "body": json.dumps({"records": records}), **columns}


def _to_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(spark: SparkSession, schema: Schema, rows: list[dict | tuple]) -> DataFrame:
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(schema, dict_rows), to_ddl(schema))


def make_raw_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a raw DataFrame from records, assigning sequential ids starting at 1."""
    return make_df(
        spark,
        RAW_SCHEMA,
        [raw_row(index, record) for index, record in enumerate(records, 1)],
    )


def write_rows(path: Path, schema: Schema, rows: list[dict]) -> None:
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name, schema in _TABLES.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as tuples or as scalars for a single column."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]
