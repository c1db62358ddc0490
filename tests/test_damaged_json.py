"""Compare Spark's parsing of malformed JSON with Python's parser, using synthetically corrupted input."""

import json
from random import Random

from pyspark.sql import functions as F

from runlens.functions.json_text import is_object, unquote
from runlens.operators.events import normalize_events
from runlens.operators.ingest import parse_envelopes
from runlens.schemas import MESSAGES_SCHEMA, RAW_SCHEMA
from tests.builders import make_df, message, raw_row, values

_JSON_FRAGMENTS = ["", "", "", *'{}[]",:\\x1 \n', "null", "tru", '{"k":', "}}", "]}"]
_JSON_SUFFIXES = [',"x":1', ',"x":null', ',"complete":true} junk', '},"x":{"y":1', "}}"]
_JSON_SUFFIXES += ["]", ",1", "],[1", ',"a"] junk']


def _generate_corrupted_variants(document: dict) -> list[str]:
    """Return variants of the document's JSON that are truncated, extended or given one or two random edits."""
    rng, valid_json = Random(3), json.dumps(document)
    variants = [
        valid_json[:position] + suffix
        for position in range(len(valid_json) + 1)
        for suffix in ("", "}", '},"x":{"y":1}', "]}")
    ]
    variants += [valid_json + suffix for suffix in _JSON_SUFFIXES] + [
        f'1,"value":{valid_json}',
        f"{valid_json},{valid_json}",
    ]
    for _ in range(3000):
        text = json.dumps(document)
        for _ in range(rng.choice([1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(_JSON_FRAGMENTS)
                + text[position + rng.choice([0, 1]) :]
            )
        variants.append(text)
    return variants


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_envelope_is_malformed_iff_body_is_not_a_json_object(spark):
    bodies = _generate_corrupted_variants(
        {"records": [{"a": [1, {"b": "c"}]}, "s", 7, None, {"d": {}}], "z": [1]}
    )
    expected = []
    for sequence_no, envelope in enumerate(map(_parse_json_object, bodies)):
        records = (envelope or {}).get("records")
        expected.append(
            (
                sequence_no,
                envelope is None,
                len(records) if isinstance(records, list) else None,
            )
        )
    parsed_df = parse_envelopes(
        make_df(
            spark,
            MESSAGES_SCHEMA,
            [
                message(sequence_no, body=body)
                for sequence_no, body in enumerate(bodies)
            ],
        )
    )
    assert (
        values(
            parsed_df.withColumn("size", F.array_size("records")),
            "sequence_no",
            "malformed",
            "size",
        )
        == expected
    )


def test_payload_fields_are_extracted_iff_payload_is_a_json_object(spark):
    payloads = _generate_corrupted_variants(
        {
            "status": "s",
            "Input": "[1]",
            "properties": {"Input": {"a": [1]}, "Error": {"b": None}},
        }
    )
    rows = [
        raw_row(raw_id, {"category": "ActivityRuns"}, payload_json=text)
        for raw_id, text in enumerate(payloads)
    ]
    events_df = normalize_events(make_df(spark, RAW_SCHEMA, rows))
    expected = [(_parse_json_object(text) or {}).get("status") for text in payloads]
    assert values(events_df, "raw_id", "status") == list(enumerate(expected))


def test_trailing_members_after_complete_value_are_invalid(spark):
    texts_df = make_df(
        spark,
        {"text": "string"},
        [('"abc"',), ('"abc","k":1',), ('{"a":1}',), ('{"a":1},"x":1',)],
    )
    parsed_df = texts_df.withColumns(
        {"content": unquote(F.col("text")), "is_object": is_object(F.col("text"))}
    )
    assert [row[1:] for row in values(parsed_df, *parsed_df.columns)] == [
        ("abc", False),
        (None, False),
        ('{"a":1}', True),
        ('{"a":1},"x":1', False),
    ]


def test_escaped_and_duplicate_keys_do_not_coerce_objects_or_arrays_to_strings(spark):
    payloads = [
        r'{"\u004futput":{"a":1}}',
        r'{"\u004futput":"[1]","z":{"k":1,"k":2}}',
        '{"status":{"a":1},"Status":"Failed","z":{"k":1,"k":2}}',
        '{"status":[{"k":1,"k":2}],"Status":"[held]"}',
    ]
    rows = [
        raw_row(raw_id, {"category": "ActivityRuns"}, payload_json=text)
        for raw_id, text in enumerate(payloads)
    ]
    events_df = normalize_events(make_df(spark, RAW_SCHEMA, rows))
    expected = [
        (0, None, None),
        (1, "[1]", None),
        (2, None, "Failed"),
        (3, None, "[held]"),
    ]
    assert values(events_df, "raw_id", "output_json", "status") == expected
