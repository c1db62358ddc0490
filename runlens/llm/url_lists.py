"""Point-in-time filtering of captures against URL blocklists and allowlists, using only built-in functions.

A list is a change log of timestamped entries with these columns:

- ``list_name``;
- ``pattern``: a host, which also matches its subdomains, and an optional path prefix;
- ``action``: ``block``, ``allow``, or any other value, such as ``remove``, to delist the pattern;
- ``effective_at``: when the entry takes effect, or null for no lower bound;
- ``expires_at``: when the entry expires unless superseded first, or null for no expiry.

Timestamps are timezone-naive UTC.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.evaluation import with_pushdown_barrier
from runlens.llm.support.columns import ColumnAliaser, pick
from runlens.llm.support.keys import content_hash
from runlens.operators.joins import join_lookup
from runlens.operators.ordering import OrderedGroups
from runlens.session import pin

BLOCK, ALLOW = "block", "allow"
VERDICT_COLUMNS = (
    "host",
    "list_name",
    "pattern",
    "action",
    "valid_from",
    "valid_to",
    "kept",
)

_ENTRY_COLUMNS = ("list_name", "pattern", "action", "effective_at", "expires_at")
_LISTING_KEY_COLUMNS = ["list_name", "pattern"]
# Matches an optional scheme and user info, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?(\[[^\]]*\]|[^\s:/?#@]*)(?::\d*)?(/[^?#]*)?(?:[?#]|\s*$)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log into ``[valid_from, valid_to)`` block and allow intervals per list and pattern.

    A null bound is open-ended. Entries with the same effective time are deduplicated by action priority (block,
    allow, remove) and then by latest expiry, so duplicate rows are harmless. Entries without a host are skipped,
    a null list name is treated as an empty string, and other columns are ignored.
    """
    entries = _with_host_and_segments(
        pick(entries, **{name: name for name in _ENTRY_COLUMNS}), "pattern"
    ).dropna(subset=["host"])
    changes = entries.select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        F.concat_ws("/", "host", "segments").alias("pattern"),
        F.size(F.split("host", r"\.")).alias("host_depth"),
        F.size("segments").alias("path_depth"),
        F.lower(F.trim("action")).alias("action"),
        F.col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        F.col("expires_at").cast("timestamp_ntz"),
    )
    latest_first = [
        F.desc_nulls_last("valid_from"),
        _action_priority().desc(),
        F.desc_nulls_first("expires_at"),
    ]
    history = (
        OrderedGroups.of(changes, _LISTING_KEY_COLUMNS, latest_first)
        .with_earlier_min("next", F.struct("valid_from"))
        .rows()
    )
    is_superseded_immediately = F.col("next").isNotNull() & F.equal_null(
        "next.valid_from", "valid_from"
    )
    intervals = history.where(~is_superseded_immediately).withColumn(
        "valid_to", F.least("next.valid_from", "expires_at")
    )
    is_nonempty = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    return intervals.where(F.col("action").isin(BLOCK, ALLOW) & is_nonempty).drop(
        "next", "expires_at"
    )


def apply_url_lists(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add ``VERDICT_COLUMNS`` to each capture: its host, the best matching entry, if any, and the ``kept`` flag.

    Entries that match the URL and were active at fetch time are ranked by longest host, longest path, block before
    allow, and list name. ``kept`` is true unless the top entry blocks the capture. Hosts match case-insensitively
    on whole labels and paths on whole segments, after percent-decoding and resolving dot segments. Scheme, user
    info, port, query and fragment are ignored.

    A URL that is null or has no host matches nothing and is kept. A null fetch time sorts after all timestamps.
    The cost of a very long URL is bounded by the deepest pattern. Duplicate rows each get a verdict, and with no
    entries every capture is kept. Input columns are preserved unless their names collide with the added ones.
    """
    intervals = pin(build_validity_intervals(entries))
    aliaser = ColumnAliaser(captures, url=url_col, time=fetched_at_col)
    parsed = _with_host_and_segments(
        aliaser.rows.withColumn("time", F.col("time").cast("timestamp_ntz")), "url"
    )
    parsed = parsed.withColumn("capture", content_hash("host", "segments", "time"))

    distinct_captures = (
        parsed.dropna(subset=["host"])
        .select("capture", "time", "host", "segments")
        .distinct()
    )
    max_depths = intervals.agg(
        F.zeroifnull(F.max("host_depth")), F.zeroifnull(F.max("path_depth"))
    ).first()
    candidates = distinct_captures.select(
        "capture",
        "time",
        F.explode(_generate_candidate_patterns(*max_depths)).alias("pattern"),
    )
    lists_by_pattern = intervals.groupBy("pattern").agg(
        F.collect_set("list_name").alias("lists")
    )
    matches = (
        join_lookup(candidates, lists_by_pattern, ["pattern"], "inner")
        .withColumn("list_name", F.explode("lists"))
        .drop("lists")
    )

    precedence = [-F.col("host_depth"), -F.col("path_depth"), -_action_priority()]
    best_entry = F.min(
        F.struct(*precedence, *_LISTING_KEY_COLUMNS, "action", "valid_from", "valid_to")
    ).alias("entry")
    verdicts = (
        _join_intervals_as_of(matches, intervals).groupBy("capture").agg(best_entry)
    )
    with_verdicts = join_lookup(parsed, verdicts, ["capture"]).select("*", "entry.*")
    return aliaser.restore(
        with_verdicts.withColumn("kept", ~F.col("action").eqNullSafe(BLOCK)),
        *VERDICT_COLUMNS
    )


def _join_intervals_as_of(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each match (capture, listing key, time) to the interval containing its time, dropping the rest.

    Matches and intervals are unioned and ordered by time, and each match takes the preceding interval. This avoids
    joining a capture to a pattern's full history, and spreads a skewed pattern across several tasks.
    """
    interval = F.struct(
        "valid_from", "valid_to", "action", "host_depth", "path_depth"
    ).alias("interval")
    interval_starts = intervals.select(
        *_LISTING_KEY_COLUMNS, F.col("valid_from").alias("time"), interval
    )
    is_capture = F.col("capture").isNotNull()
    sort_keys = [is_capture & F.col("time").isNull(), "time", is_capture]
    timeline = OrderedGroups.of(
        matches.unionByName(interval_starts, allowMissingColumns=True),
        _LISTING_KEY_COLUMNS,
        sort_keys,
    )
    joined = (
        timeline.with_earlier_max("latest", "interval")
        .rows()
        .where(is_capture & F.col("latest").isNotNull())
    )
    latest = joined.select("capture", "time", *_LISTING_KEY_COLUMNS, "latest.*")
    return latest.where(
        F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))
    )


def _action_priority() -> Column:
    return (
        F.when(F.col("action") == BLOCK, 2)
        .when(F.col("action") == ALLOW, 1)
        .otherwise(0)
    )


def _with_host_and_segments(df: DataFrame, url_col: str) -> DataFrame:
    """Parse a URL or pattern into ``host`` (null if absent) and path ``segments`` columns."""
    url = F.translate(F.col(url_col).cast("string"), "\\", "/")
    host, path = (
        _url_decode(F.regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.filter(
        F.split(F.rtrim(path), "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved = F.when(
        path.contains(".."),
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment),
    ).otherwise(segments)
    url_parts = {
        "host": F.nullif(F.lower(F.btrim(host, F.lit(".*"))), F.lit("")),
        "segments": resolved,
    }
    return with_pushdown_barrier(df.withColumns(url_parts), url_parts)


def _url_decode(component: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.replace(component, F.lit("+"), F.lit("%2B"))), component
    )


def _generate_candidate_patterns(max_host_depth: int, max_path_depth: int) -> Column:
    """Return every combination of host suffix and path prefix, up to the given depths."""
    labels = F.split("host", r"\.")
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max(max_host_depth, 1)))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_path_depth))
    )
    host_suffixes = F.transform(
        label_counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
    )

    def append_path_prefixes(host: Column) -> Column:
        return F.transform(
            segment_counts,
            lambda count: F.concat_ws("/", host, F.slice("segments", 1, count)),
        )

    return F.flatten(F.transform(host_suffixes, append_path_prefixes))
