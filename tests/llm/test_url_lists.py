"""Tests for URL blocklists and allowlists. All hosts, users and lists are fictional."""

from datetime import datetime
from random import Random

import pytest

from runlens.llm.url_lists import apply_url_lists, build_validity_intervals
from tests.builders import at, make_df, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

_TIMESTAMP_TYPE = "timestamp_ntz"
_ENTRY_SCHEMA = {
    "list_name": "string",
    "pattern": "string",
    "action": "string",
    "effective_at": _TIMESTAMP_TYPE,
    "expires_at": _TIMESTAMP_TYPE,
}
_CAPTURE_SCHEMA = {"url": "string", "fetched_at": _TIMESTAMP_TYPE}
_ACTION_PRIORITY = {"block": 2, "allow": 1, "remove": 0}


def _find_effective_entry(
    entries: list[tuple], url: str, as_of: datetime | None
) -> tuple:
    """Replay each list's changelog up to `as_of` and return the best match as (list_name, pattern, action)."""
    latest_entries, as_of = {}, as_of or at(10**6)
    changelog = sorted(
        entries,
        key=lambda entry: (
            entry[3] or datetime.min,
            _ACTION_PRIORITY[entry[2]],
            entry[4] or datetime.max,
        ),
    )
    for entry in changelog:
        if (entry[3] or datetime.min) <= as_of:
            latest_entries[entry[:2]] = entry
    host, _, path = url.removeprefix("http://").partition("/")
    candidates = []
    for list_name, pattern, action, _, expires_at in latest_entries.values():
        host_suffix, _, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{host_suffix}") and (
            not path_prefix or f"{path}/".startswith(f"{path_prefix}/")
        )
        if is_match and action != "remove" and as_of < (expires_at or datetime.max):
            candidates.append(
                (
                    -len(host_suffix),
                    -len(path_prefix),
                    -_ACTION_PRIORITY[action],
                    list_name,
                    pattern,
                    action,
                )
            )
    return min(candidates)[3:] if candidates else (None, None, None)


def test_builds_validity_intervals_from_entries(spark):
    changelog = [
        ("block", None, None),
        ("remove", 2, None),
        ("BLOCK", 4, 5),
        ("allow", 7, 99),
        ("block", 8, None),
    ]
    entries = [
        ("l", "A.example", action, *(offset and at(offset) for offset in offsets))
        for action, *offsets in changelog
    ]
    intervals_df = build_validity_intervals(
        make_df(
            spark, _ENTRY_SCHEMA, [*entries, *entries, (None, None, None, None, None)]
        )
    )
    assert values(intervals_df, "valid_from", "valid_to", "action") == [
        (None, at(2), "block"),
        (at(4), at(5), "block"),
        (at(7), at(8), "allow"),
        (at(8), None, "block"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_verdicts_match_changelog_replay(spark):
    rng = Random(4)
    hosts = ["hot.example", "a.hot.example", "shot.example", "example"]
    paths = ["", "", "/x", "/x/y", "/xy"]
    timestamps = [None, *map(at, range(12))]
    entries = [
        (
            rng.choice("lm"),
            rng.choice(hosts) + rng.choice(paths),
            action,
            *rng.choices(timestamps, k=2),
        )
        for action in rng.choices(list(_ACTION_PRIORITY), k=150)
    ]
    captures = [
        (f"http://{host}{path}", timestamp)
        for host in hosts
        for path in paths
        for timestamp in timestamps
    ]
    captures += [
        (f"http://hot.example/{i}", rng.choice(timestamps)) for i in range(1500)
    ]
    results = apply_url_lists(
        make_df(spark, _CAPTURE_SCHEMA, captures),
        make_df(spark, _ENTRY_SCHEMA, entries),
    ).collect()
    assert len(results) == len(captures) and {row.action for row in results} == {
        "block",
        "allow",
        None,
    }
    for row in results:
        assert (row.list_name, row.pattern, row.action) == _find_effective_entry(
            entries, row.url, row.fetched_at
        )
        assert row.kept == (row.action != "block")


def test_blocks_obfuscated_urls_and_keeps_lookalikes_without_python_udfs(spark, capsys):
    blocked_urls = [
        " HTTPS://user:word@WWW.Bad.Example.:8080/ads?x#y",
        "http://b%61d.example//./x/../%61ds/",
        "bad.example/ads",
        "http://bad.example\\ads",
        "http://" + "a." * 20_000 + "bad.example/ads" + "/b" * 20_000,
        "http://[::1]:80/",
    ]
    allowed_urls = [
        None,
        "",
        "no url",
        "http://notbad.example/ads",
        "http://bad.example/adsl",
    ]
    allowed_urls.append("http://bad.example@ok.example/ads")
    entries_df = make_df(
        spark,
        _ENTRY_SCHEMA,
        [(None, pattern, "block") for pattern in ("*.bad.example/ads/", "[::1]")],
    )
    captures_df = with_conflicting_columns(
        make_df(
            spark,
            _CAPTURE_SCHEMA,
            [(url, at(0)) for url in blocked_urls + allowed_urls],
        ),
        "host",
        "time",
    )
    result_df = apply_url_lists(captures_df, with_conflicting_columns(entries_df))
    rows = result_df.collect()
    assert {row.url: row.kept for row in rows} == {
        url: url in allowed_urls for url in blocked_urls + allowed_urls
    }
    assert_conflicting_columns_preserved(rows)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert all(
        row.kept for row in apply_url_lists(captures_df, entries_df.limit(0)).collect()
    )
    assert apply_url_lists(captures_df.limit(0), entries_df).collect() == []
