"""Streaming jobs that run over the stored input tables.

Each job streams its tables in place, in bounded micro-batches, stops once it has caught up, and returns its stored
output. When rerun with the same ``work_dir``, whether or not the previous run failed, it resumes from its checkpoint
and processes only new files. Two jobs require ordered messages, so they replay a staged copy instead.
"""

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import folded
from runlens.functions.times import to_whole_seconds
from runlens.loads.raw import get_last_halt
from runlens.operators.fact import resolve_surrogate_keys
from runlens.operators.ingest import messages_to_raw_rows, flatten_envelopes
from runlens.operators.routing import export_messages, union_feeds
from runlens.reports import ingestion
from runlens.schemas import (
    DIMENSION_TABLES,
    MEMBER_COLUMNS,
    RECORD_SCHEMA,
    RECORD_POSITION_SCHEMA,
)
from runlens.session import new_workspace_path
from runlens.sources.archive import Archive
from runlens.sources.dataset import LOGS_TABLE, MESSAGES_TABLE, RAW_TABLE, Dataset
from runlens.sources.envelope_files import create_envelope_table
from runlens.sources.raw_table import RawTable
from runlens.sources.star_store import StarStore
from runlens.sources.table import Table
from runlens.streaming.batches import run_until_caught_up
from runlens.streaming.bursts import FailureBursts
from runlens.streaming.deadlines import DeadlineAlerts
from runlens.streaming.fatal_failures import FatalFailures
from runlens.streaming.ingest import (
    fan_out_stream,
    ingest_stream,
    ingest_stream_strict,
    is_invalid_record_error,
)
from runlens.streaming.live_tables import (
    EventDeduplicator,
    LiveHourlyMeasures,
    LiveRunStates,
)
from runlens.streaming.out_of_order import AdjustedRecords
from runlens.streaming.replay import Replay, run_replay
from runlens.streaming.star import REJECTED_RECORDS_SCHEMA, update_star_stream


def stream_ingest_raw(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the broker stream into a working copy of the raw table, and return the appended rows."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "ingest", fixed=[RAW_TABLE], followed=[MESSAGES_TABLE]
    )
    raw = RawTable(spark, f"{work_dir}/raw", base=data.raw())
    run_until_caught_up(
        ingest_stream(data.stream(MESSAGES_TABLE), raw, f"{work_dir}/checkpoint")
    )
    return raw.appended()


def stream_ingest_stop_on_bad_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest until the first record that is invalid for the raw table, and return each partition's resume position."""
    data = Dataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "strict-ingest")
    replay = Replay(
        data.messages(), to_whole_seconds(F.col("enqueued_utc")), f"{work_dir}/messages"
    )
    raw = RawTable(spark, f"{work_dir}/raw", extra=RECORD_POSITION_SCHEMA)
    halt = None
    try:
        run_replay(
            ingest_stream_strict(replay.stream(), raw, f"{work_dir}/checkpoint"),
            [replay],
        )
    except StreamingQueryException as error:
        if not is_invalid_record_error(error):
            raise
        halt = get_last_halt(raw)
    return ingestion.resume_points(data.messages(), raw.appended(), halt)


def merged_feeds_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the union of the broker and archive export streams, without deduplicating events across them."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "feeds", followed=[MESSAGES_TABLE, LOGS_TABLE]
    )
    feeds = union_feeds(
        {
            "hub": data.stream(MESSAGES_TABLE),
            "export": export_messages(data.stream(LOGS_TABLE)),
        }
    )
    raw = RawTable(spark, f"{work_dir}/raw", extra={"feed": "string"})
    run_until_caught_up(ingest_stream(feeds, raw, f"{work_dir}/checkpoint"))
    return raw.appended().select("feed", *RECORD_SCHEMA)


def diagnostics_fan_out(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out records to the archive and the hot path, and return each sink's record count per category."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(work_dir, "fan-out", followed=[MESSAGES_TABLE])
    archive = Archive(spark, f"{work_dir}/archive")
    hot_path = create_envelope_table(spark, f"{work_dir}/hot_path")
    run_until_caught_up(
        fan_out_stream(
            data.stream(MESSAGES_TABLE), archive, hot_path, f"{work_dir}/checkpoint"
        )
    )
    return ingestion.fan_out_balance(archive.read(), flatten_envelopes(hot_path.read()))


def stream_star_upkeep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update a working copy of the star schema from the broker, and join the appended fact rows to the dimensions."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "star-upkeep", fixed=DIMENSION_TABLES, followed=[MESSAGES_TABLE]
    )
    store = StarStore(spark, f"{work_dir}/star", fact_extra=RECORD_POSITION_SCHEMA)
    store.adopt(data.dimensions())
    rejected_table = Table(spark, f"{work_dir}/set_aside", REJECTED_RECORDS_SCHEMA)
    run_until_caught_up(
        update_star_stream(
            data.stream(MESSAGES_TABLE), store, rejected_table, f"{work_dir}/checkpoint"
        )
    )
    resolved = resolve_surrogate_keys(store.fact.read(), store.dimensions())
    return resolved.select(
        *RECORD_POSITION_SCHEMA, "date_key", *map(folded, MEMBER_COLUMNS)
    )


def stream_adjust_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the out-of-order policy to the stream, persisting per-partition state across restarts."""
    work_dir = new_workspace_path(spark, "adjust")
    replay = Replay(
        Dataset(spark, data_dir).messages(),
        F.col("sequence_no"),
        f"{work_dir}/messages",
    )
    adjusted_records = AdjustedRecords(spark, work_dir)
    run_replay(adjusted_records.follow(replay.stream()), [replay])
    return adjusted_records.read()


def stream_hourly_measures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the five measures per hour directly from the broker stream."""
    data = Dataset(spark, data_dir)
    hourly_measures = LiveHourlyMeasures(
        spark, data.work_folder(work_dir, "hourly", followed=[MESSAGES_TABLE])
    )
    run_until_caught_up(
        hourly_measures.follow(messages_to_raw_rows(data.stream(MESSAGES_TABLE)))
    )
    return hourly_measures.read()


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate events that arrive through both feeds or are redelivered."""
    data = Dataset(spark, data_dir)
    deduplicator = EventDeduplicator(
        spark, data.work_folder(work_dir, "sightings", followed=[MESSAGES_TABLE])
    )
    run_until_caught_up(
        deduplicator.follow(messages_to_raw_rows(data.stream(MESSAGES_TABLE)))
    )
    return deduplicator.read()


def stream_runs_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each run's latest state from raw rows that may arrive out of order."""
    data = Dataset(spark, data_dir)
    run_states = LiveRunStates(
        spark, data.work_folder(work_dir, "run-states", followed=[RAW_TABLE])
    )
    run_until_caught_up(run_states.follow(data.stream(RAW_TABLE)))
    return run_states.read()


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=10),
    min_failures: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Alert on per-resource failure bursts in the stream of raw rows."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(work_dir, "bursts", followed=[RAW_TABLE], settings=gap)
    bursts = FailureBursts(spark, work_dir, gap)
    run_until_caught_up(bursts.follow(data.stream(RAW_TABLE)))
    return bursts.read(min_failures)


def stream_failure_to_run_end(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = timedelta(hours=1),
    work_dir: str | None = None,
) -> DataFrame:
    """Match each activity failure to its run's failure, to distinguish fatal errors from non-fatal ones."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "fatal-failures", followed=[RAW_TABLE], settings=within
    )
    fatal_failures = FatalFailures(spark, work_dir, within)
    run_until_caught_up(fatal_failures.follow(data.stream(RAW_TABLE)))
    return fatal_failures.read()


def stream_run_deadline_alerts(
    spark: SparkSession,
    data_dir: str,
    allowed: timedelta = timedelta(minutes=30),
    work_dir: str | None = None,
) -> DataFrame:
    """Alert on runs that have reported no outcome by the time the stream advances past their deadline."""
    data = Dataset(spark, data_dir)
    work_dir = data.work_folder(
        work_dir, "deadlines", followed=[RAW_TABLE], settings=allowed
    )
    alerts = DeadlineAlerts(spark, work_dir, allowed)
    run_until_caught_up(alerts.follow(data.stream(RAW_TABLE)))
    return alerts.read()
