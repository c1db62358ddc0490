"""Jobs that route records to the archive and the hot path."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.json_text import is_object
from runlens.operators.routing import EXPORTED_TABLES, build_envelope, route_tables
from runlens.schemas import RECORD_SCHEMA
from runlens.session import run_concurrently, pin
from runlens.sources.archive import Archive
from runlens.sources.table import Table


def fan_out(
    records: DataFrame, archive: Archive, hot_path: Table, label: str | None = None
) -> None:
    """Write every record, regardless of category or size, to both the archive and the hot path.

    Each sink tracks its committed labels, so a retry writes only to the one that is missing the batch.
    """
    records = pin(
        records.where(F.col("payload_json").isNotNull()).select(*RECORD_SCHEMA)
    )
    payload = F.col("payload_json")
    envelopes = records.select(
        build_envelope(payload, is_object(payload)).alias("body")
    )
    writes = [
        partial(archive.append, records, label),
        partial(hot_path.append, envelopes, label),
    ]
    run_concurrently(records.sparkSession, writes)


def export_tables(
    logs: DataFrame,
    hot_path: Table,
    dead_letter: Table,
    tables: Iterable[str] = EXPORTED_TABLES,
    label: str | None = None,
) -> DataFrame:
    """Write the records of the given log tables to the hot path, and return the exported rows.

    Rows whose record isn't a JSON object go to ``dead_letter`` instead.
    """
    record = F.col("record_json")
    routed = pin(route_tables(logs, tables).withColumn("is_object", is_object(record)))
    exported = routed.where("is_object").drop("is_object")
    writes = [
        partial(
            hot_path.append,
            exported.select(build_envelope(record, F.lit(True)).alias("body")),
            label,
        ),
        partial(dead_letter.append, routed.where("NOT is_object"), label),
    ]
    run_concurrently(logs.sparkSession, writes)
    return exported
