"""Jobs that persist a summary of the raw table and incrementally merge pending messages into it.

When rerun with the same ``work_dir``, each job merges only the messages that arrived since its last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from runlens.loads.inbox import OffsetTracker
from runlens.loads.raw import append_deterministically
from runlens.loads.star import refresh_star
from runlens.loads.summaries import DailySummary, RunStates
from runlens.operators.ingest import messages_to_raw_rows
from runlens.operators.measures import aggregate_fact_totals, slice_measures
from runlens.plans.star import TODAY
from runlens.schemas import STATUS
from runlens.sources.dataset import RAW_TABLE, Dataset
from runlens.sources.raw_table import RawTable
from runlens.sources.star_store import StarStore

_STORED_LABEL = "stored"


def runs_latest_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert newly ingested events into the run state table, and return each run's state and what changed."""
    dataset = Dataset(spark, data_dir)
    work_dir = dataset.work_folder(work_dir, "run-states", fixed=[RAW_TABLE])
    raw_table = RawTable(spark, f"{work_dir}/raw", base=dataset.raw())
    run_states = RunStates(spark, f"{work_dir}/states")
    run_states.merge(dataset.raw(), _STORED_LABEL)
    for messages, batch_label in OffsetTracker(spark, f"{work_dir}/inbox").deliveries(
        dataset.messages()
    ):
        append_deterministically(messages, raw_table, batch_label)
        run_states.merge(raw_table.appended(batch_label), batch_label)
    return run_states.read(batch_label)


def daily_measures_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add pending events to the stored daily summary and return it, restating days with late-arriving events."""
    dataset = Dataset(spark, data_dir)
    work_dir = dataset.work_folder(work_dir, "daily", fixed=[RAW_TABLE])
    summary = DailySummary(spark, f"{work_dir}/days")
    summary.add(dataset.raw(), _STORED_LABEL)
    for messages, batch_label in OffsetTracker(spark, f"{work_dir}/inbox").deliveries(
        dataset.messages()
    ):
        summary.add(messages_to_raw_rows(messages), batch_label)
    return summary.read(batch_label)


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY, work_dir: str | None = None
) -> DataFrame:
    """Load the star schema, ingest pending messages, refresh it incrementally, and return monthly measures."""
    dataset = Dataset(spark, data_dir)
    work_dir = dataset.work_folder(work_dir, "star-refresh", fixed=[RAW_TABLE])
    raw_table = RawTable(spark, f"{work_dir}/raw", base=dataset.raw())
    store = StarStore(spark, f"{work_dir}/star")
    refresh_star(raw_table, store, today)
    for messages, batch_label in OffsetTracker(spark, f"{work_dir}/inbox").deliveries(
        dataset.messages()
    ):
        append_deterministically(messages, raw_table, batch_label)
    refresh_star(raw_table, store, today)
    return slice_measures(
        aggregate_fact_totals(store.fact.read(), store.dimensions([STATUS])),
        ["year", "month_number"],
    )
