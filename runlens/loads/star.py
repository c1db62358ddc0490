"""Load the star schema from normalized events.

Each dimension is loaded with a single write of its missing members. Loads are therefore idempotent,
and one that fails between two dimensions is completed by the next run.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.calendar import build_calendar
from runlens.operators.dimensions import (
    assign_surrogate_keys,
    find_new_members,
    aggregate_key_variants,
)
from runlens.operators.events import normalize_events
from runlens.operators.fact import build_fact_rows
from runlens.schemas import DIMENSIONS, EVENT_COLUMNS, NATURAL_KEY_COLUMNS, Dimension
from runlens.session import run_concurrently, pin
from runlens.sources.raw_table import RawTable
from runlens.sources.star_store import StarStore
from runlens.sources.table import label_of, new_write_label

DIMENSION_INPUT_COLUMNS = (*NATURAL_KEY_COLUMNS, "date_key")
"""The event columns that ``load_all_dimensions`` reads."""

_REFRESH_LABEL_PREFIX = "through-raw-write-"


def load_members(
    events: DataFrame, store: StarStore, dimensions: Sequence[Dimension] = DIMENSIONS
) -> str:
    """Insert the dimension members that appear in the events but not in the store, and return the write label."""
    return _insert_new_members(
        aggregate_key_variants(events, dimensions), store, dimensions
    )


def load_calendar(events: DataFrame, store: StarStore, today: date) -> None:
    """Overwrite the calendar dimension with one that covers the events' date range."""
    store.calendar.replace(build_calendar(events, today))


def load_all_dimensions(events: DataFrame, store: StarStore, today: date) -> str:
    """Load the calendar and the members from a single scan, so all eight dimensions see the same events."""
    date_range = F.array(F.min("date_key"), F.max("date_key")).alias("span")
    key_variants = pin(aggregate_key_variants(events, DIMENSIONS, date_range))
    date_keys = key_variants.select(F.explode("span").alias("date_key"))
    loads = [
        partial(_insert_new_members, key_variants, store, DIMENSIONS),
        partial(load_calendar, date_keys, store, today),
    ]
    return run_concurrently(store.spark, loads)[0]


def append_fact(events: DataFrame, store: StarStore, label: str | None = None) -> None:
    """Look up the events' surrogate keys in the stored dimensions and append the rows to the fact table."""
    fact_rows = build_fact_rows(events, store.dimensions(), keep=store.fact_extra)
    store.fact.append(fact_rows.hint("rebalance", "date_key"), label)


def refresh_star(raw: RawTable, store: StarStore, today: date) -> None:
    """Incrementally refresh the star schema from the raw table's new writes, parsing them once.

    The fact table is written last, under a label that serves as the watermark for the raw table.
    """
    last_commit = next(store.fact.commits(f"{_REFRESH_LABEL_PREFIX}*"), None)
    watermark = (
        None
        if last_commit is None
        else int(label_of(last_commit).removeprefix(_REFRESH_LABEL_PREFIX))
    )
    new_rows, new_watermark = raw.written_after(watermark)
    if new_watermark == watermark:
        return
    if (last_id := store.fact.greatest_rising("raw_id")) is not None:
        new_rows = new_rows.where(F.col("id") > last_id)
    events = pin(normalize_events(new_rows, [*EVENT_COLUMNS, "date_key"]))

    date_keys = (
        (store.fact if watermark is None else store.event_span)
        .read()
        .select("date_key")
        .union(events.select("date_key"))
    )
    store.event_span.replace(
        date_keys.agg(
            F.explode(F.array(F.min("date_key"), F.max("date_key"))).alias("date_key")
        )
    )
    loads = [
        partial(load_members, events, store),
        partial(load_calendar, store.event_span.read(), store, today),
    ]
    run_concurrently(store.spark, loads)
    append_fact(events, store, f"{_REFRESH_LABEL_PREFIX}{new_watermark}")


def _insert_new_members(
    spellings: DataFrame, store: StarStore, dimensions: Sequence[Dimension]
) -> str:
    existing_members = store.dimensions(dimensions)
    label = new_write_label()
    new_members = assign_surrogate_keys(
        find_new_members(spellings, existing_members), existing_members
    )
    run_concurrently(
        store.spark,
        [
            partial(store.members[dimension].append, df, label)
            for dimension, df in new_members.items()
        ],
    )
    return label
