from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from runlens.functions import json_text, times
from runlens.functions.resource_ids import provider_segment, parse_resource_id
from runlens.functions.text import fold, fold_literal
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_expression(column_fn, expected: dict):
        df = make_df(spark, {"text": "string"}, [(text,) for text in expected])
        assert dict(df.select("text", column_fn(F.col("text"))).collect()) == expected

    return assert_expression


def test_fold_normalizes_only_case_and_trailing_spaces(check):
    expected = {
        "Failed  ": "failed",
        " Failed": " failed",
        "TERMINÉ": "terminé",
        "a\t": "a\t",
        "": "",
    }
    check(fold, expected)
    assert {text: fold_literal(text) for text in expected} == expected


def test_parse_wall_time_ignores_offsets_and_accepts_only_iso_8601(check):
    invalid_inputs = [
        "2024",
        "2024-01",
        "2024-1-7",
        "2024-02-30",
        "10:00:00",
        "2024-01-07-05",
        "2024-01-07 soon",
        "",
        None,
    ]
    expected = {
        "2024-01-07T10:00:05.1234567Z": datetime(2024, 1, 7, 10, 0, 5, 123456),
        "2024-01-07 10:00:05+02:00": datetime(2024, 1, 7, 10, 0, 5),
        "2024-01-07T10:00Z": datetime(2024, 1, 7, 10),
        "2024-01-07": datetime(2024, 1, 7),
        "1601-01-01T00:00:00Z": datetime(1601, 1, 1),
    }
    check(times.parse_wall_time, expected | dict.fromkeys(invalid_inputs))


def test_utc_time_applies_offsets_and_rounds_to_nearest_millisecond(check):
    expected = {
        "2024-01-07T10:00:00.0005Z": datetime(2024, 1, 7, 10, 0, 0, 1000),
        "2024-01-07T10:00:00.0004999Z": datetime(2024, 1, 7, 10),
        "2024-12-31T23:59:59.9996": datetime(2025, 1, 1),
        "2024-01-07T01:00:00+02:00": datetime(2024, 1, 6, 23),
        "2024-01-07T10:00:00-0530": datetime(2024, 1, 7, 15, 30),
        "1601-01-01T00:00:00.0015Z": datetime(1601, 1, 1, 0, 0, 0, 2000),
        "2024-01-07T10:00:00+99:00": None,
    }
    check(lambda text: times.round_to_millisecond(times.parse_utc_time(text)), expected)


def test_duration_counts_second_boundaries_and_is_null_for_sentinel_dates(check):
    expected = {
        "2024-01-07 00:00:00.9/2024-01-07 00:00:01.1": 1,
        "2024-01-07 00:00:05/2024-01-07 00:00:00": -5,
        "1969-12-31 23:59:59.9/1970-01-01 00:00:00.1": 1,
        "1899-12-31/1900-01-01": None,
        "1601-01-01/2024-01-07": None,
        "/2024-01-07": None,
    }
    check(
        lambda text: times.run_duration(
            *(times.parse_wall_time(F.split(text, "/")[index]) for index in (0, 1))
        ),
        expected,
    )


def test_time_functions_are_unaffected_by_session_timezone_dst_gap(check):
    midnight = times.timestamp_literal(datetime(2024, 3, 10))
    check(
        lambda text: times.seconds_between(midnight, times.parse_utc_time(text)),
        {"2024-03-10T02:30:00Z": 9000},
    )
    check(
        lambda text: times.truncate_to_hour(times.parse_utc_time(text)),
        {"2024-03-10T02:30Z": datetime(2024, 3, 10, 2)},
    )


def test_timezone_aware_parameters_are_converted_to_utc():
    assert times.to_naive_utc(
        datetime(2024, 1, 7, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 6, 23)


@pytest.mark.parametrize(
    "length", [timedelta(0), timedelta(seconds=-1), timedelta(seconds=1.5)]
)
def test_time_bucket_length_must_be_positive_whole_seconds(spark, length):
    with pytest.raises(ValueError, match="whole seconds"):
        times.time_bucket_index(F.col("time"), length)


def test_is_object_accepts_only_a_single_valid_json_object(check):
    # The malformed JSON is synthetic test data.
    malformed = [
        '{"a":1} junk',
        '{"a":1}}',
        "{}{}",
        "{},{}",
        '{"a":{"b":tru}}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\\q"}',
        "{",
    ]
    non_objects = ["[{}]", '"{}"', "1", "null", "", None]
    check(
        json_text.is_object,
        {"{}": True, ' \n{"a": [1]} ': True}
        | dict.fromkeys(malformed + non_objects, False),
    )


def test_unquote_decodes_one_layer(check):
    expected = {
        ' "{\\"a\\":1}"': '{"a":1}',
        '"\\"x\\""': '"x"',
        '\t"x"': '\t"x"',
        ' {"a":1}': ' {"a":1}',
        '""': "",
    }
    check(json_text.unquote, expected | {'"cut': None, '"x" y': None})


def test_json_encoded_string_is_treated_as_scalar(check):
    expected = {
        '{"a": "[1]", "b": 2}': "[1]",
        '{"a": [1], "b": 2}': "2",
        '{"a": "", "b": 2}': "",
        '{"a": null, "b": true}': "true",
        '{"A": "other case"}': None,
        '[{"a": 1}]': None,
    }
    check(lambda text: json_text.extract_first_scalar(text, "a", "b"), expected)
    check(
        lambda text: json_text.extract_string(text, "a"),
        {'{"a": "7"}': "7", '{"a": 7}': None, '{"a": {}}': None},
    )


def test_parses_all_resource_id_formats(check):
    group_path = "/subscriptions/s1/resourceGroups/g1"
    expected = {
        f"{group_path}/providers/Ex.F/factories/f1": [
            "s1",
            "g1",
            "Ex.F",
            "factories",
            "f1",
        ],
        f"{group_path}/providers/Ex.F/factories/f1".upper(): [
            "S1",
            "G1",
            "EX.F",
            "FACTORIES",
            "F1",
        ],
        f"{group_path}/providers/Ex.F/factories/f1/pipelines/p1": [
            "s1",
            "g1",
            "Ex.F",
            "factories/f1/pipelines",
            "p1",
        ],
        group_path: ["s1", None, None, None, "g1"],
        "/subscriptions/s1": [None, None, None, None, "s1"],
        "/providers/Ex.F": [None, None, None, None, "Ex.F"],
        "/providers/Ex.F/f1": [None, None, "Ex.F", None, "f1"],
        "/providers/Ex.F/factories/": [None, None, "Ex.F", "factories", ""],
        "/resourceGroups/é.f/providers/É.F/t/n": [
            None,
            "é.f",
            "É.F",
            "providers/É.F/t",
            "n",
        ],
        "/ExxF/providers/Ex.F/t/n": [None, None, "Ex.F", "t", "n"],
        "plain": [None] * 5,
    }
    check(lambda text: F.array(*parse_resource_id(text).values()), expected)
    check(
        provider_segment, {"/PROVIDERS/Ex.F": "Ex.F", "/providers/": "", "/other": None}
    )
