"""Aggregate expressions for the five measures used in every report.

Measures can be computed directly from event rows, or from *totals*: additive counts and sums.
Totals let a job pre-aggregate events before joining, storing or rolling them up, without
taking an average of averages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlens.functions.statuses import is_failure
from runlens.schemas import Schema

MEASURE_INPUT_COLUMNS = ("status", "duration_sec_derived", "ingestion_latency_sec")
MEASURE_NAMES = (
    "events",
    "failures",
    "success_rate",
    "avg_duration_sec",
    "avg_ingestion_latency_sec",
)

# Seconds are summed as doubles, which are exact up to 2^53 and don't overflow beyond that.
TOTALS_SCHEMA: Schema = {
    "events": "bigint",
    "failures": "bigint",
    "duration_sum": "double",
    "duration_count": "bigint",
    "latency_sum": "double",
    "latency_count": "bigint",
}


def event_count() -> Column:
    """Count log events, including duplicates. This is not a run count, since each run logs several events."""
    return F.count("*")


def failure_count() -> Column:
    """Count events with a failure status, regardless of log level."""
    return F.count_if(is_failure())


def success_rate_from_counts(num_events: Column, num_failures: Column) -> Column:
    """Return the fraction of events that didn't fail, or 0 if there are no events.

    Unfinished work therefore counts as successful.
    """
    return F.coalesce(F.try_divide(num_events - num_failures, num_events), F.lit(0.0))


def success_rate() -> Column:
    return success_rate_from_counts(event_count(), failure_count())


def avg_duration() -> Column:
    return F.avg("duration_sec_derived")


def avg_ingestion_latency() -> Column:
    return F.avg("ingestion_latency_sec")


def aggregate_event_measures() -> list[Column]:
    """Return expressions that aggregate event rows into the five measures."""
    exprs = (
        event_count(),
        failure_count(),
        success_rate(),
        avg_duration(),
        avg_ingestion_latency(),
    )
    return [expr.alias(name) for name, expr in zip(MEASURE_NAMES, exprs)]


def aggregate_event_totals(with_failures: bool = True) -> list[Column]:
    """Return expressions that aggregate event or fact rows into totals. Counting failures requires ``status``."""
    return [
        event_count().alias("events"),
        *([failure_count().alias("failures")] if with_failures else []),
        F.sum(F.col("duration_sec_derived").cast("double")).alias("duration_sum"),
        F.count("duration_sec_derived").alias("duration_count"),
        F.sum(F.col("ingestion_latency_sec").cast("double")).alias("latency_sum"),
        F.count("ingestion_latency_sec").alias("latency_count"),
    ]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def roll_up_totals() -> list[Column]:
    """Return expressions that roll totals up to a coarser grain."""
    return [sum_or_zero(name).alias(name) for name in TOTALS_SCHEMA]


def derive_measures_from_totals() -> list[Column]:
    """Return expressions that derive the five measures from each row of totals."""
    exprs = (
        F.col("events"),
        F.col("failures"),
        success_rate_from_counts(F.col("events"), F.col("failures")),
        F.try_divide("duration_sum", "duration_count"),
        F.try_divide("latency_sum", "latency_count"),
    )
    return [expr.alias(name) for name, expr in zip(MEASURE_NAMES, exprs)]
