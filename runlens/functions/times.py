"""Timestamp parsing and arithmetic.

All timestamps are timezone-naive UTC (``timestamp_ntz``). No expression converts to a timezone-aware
timestamp, so results don't depend on the session or system time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"[+-](?:0\d|1[0-7])(?::?[0-5]\d)?"
_ISO_8601_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN}))(?:[Zz]|({_UTC_OFFSET_PATTERN}))?\z"
)

# Producers use this date, or an earlier one, as a placeholder end time for unfinished work.
PLACEHOLDER_TIME_CUTOFF = datetime(1900, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def timestamp_literal(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def parse_wall_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, ignoring any UTC offset. Invalid input yields null."""
    return F.regexp_extract(text, _ISO_8601_PATTERN, 1).try_cast("timestamp_ntz")


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime and convert it to UTC. Invalid input yields null."""
    offset = F.when(~text.endswith("Z"), F.regexp_extract(text, _ISO_8601_PATTERN, 2))
    wall_time = parse_wall_time(text)
    return F.when(
        offset != "", F.convert_timezone(offset, F.lit("UTC"), wall_time)
    ).otherwise(wall_time)


def round_to_millisecond(time: Column) -> Column:
    """Round a timestamp to the nearest millisecond using half-up rounding."""
    seconds = F.date_part(F.lit("SECOND"), time)
    return time + F.make_dt_interval(secs=F.round(seconds, 3) - seconds)


def truncate_to_hour(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def to_whole_seconds(time: Column) -> Column:
    """The time as a count of whole seconds since the start of year 1."""
    return (time - timestamp_literal(datetime.min)).cast("bigint")


def to_decimal_seconds(time: Column) -> Column:
    """Like ``to_whole_seconds``, but return a decimal that keeps fractional seconds."""
    return (time - timestamp_literal(datetime.min)).cast("decimal(18,6)")


def time_bucket_index(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    if bucket_size <= timedelta() or bucket_size.microseconds:
        raise ValueError(
            f"A period must be a positive number of whole seconds: {bucket_size}"
        )
    return F.floor(to_whole_seconds(time) / bucket_size.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from start to end, so 0.9 s to 1.1 s is 1. The result may be negative."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def ingestion_latency(event_time: Column, ingest_time: Column) -> Column:
    """Return the seconds from event time to ingestion, or null on 32-bit overflow, which only bad dates cause."""
    return seconds_between(event_time, ingest_time).try_cast("int")


def run_duration(start: Column, end: Column) -> Column:
    """Return the duration of a run or attempt in seconds, or null for a placeholder end time or 32-bit overflow."""
    return F.when(
        end > timestamp_literal(PLACEHOLDER_TIME_CUTOFF),
        seconds_between(start, end).try_cast("int"),
    )


def date_key(time: Column) -> Column:
    """Convert a date or timestamp to an integer date key in yyyyMMdd format."""
    return F.year(time) * 10000 + F.month(time) * 100 + F.dayofmonth(time)


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd key back to a date. This is the inverse of ``date_key``."""
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
