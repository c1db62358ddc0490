"""Generate input tables in which nearly every row is an edge case. All records and corruption are synthetic.

Values are drawn from small pools, so ties, duplicates, cycles and case or whitespace variants are common.
The data is also skewed: one run, one resource and one broker partition each hold a large share of the rows.
"""

import json
from datetime import datetime, timedelta
from random import Random

_DAYS = [datetime(2024, 12, day) for day in (1, 9, 9, 9, 9, 15, 16, 30)] + [
    datetime(2025, 1, day) for day in (1, 8)
]
_SECONDS = [
    0,
    0,
    0.0005,
    0.9,
    1.1,
    10,
    11,
    300,
    600,
    600.000001,
    1200,
    1800,
    1801,
    3600,
    4200,
    86399.9996,
]
_STATUSES = (
    ["Succeeded"] * 5
    + ["Failed"] * 3
    + ["Error", "Queued", "InProgress", "Cancelled", "Terminé", ""]
)
_RESOURCES = ["/subscriptions/s1/resourceGroups/g1/providers/Ex.F/factories/f1"] * 8 + [
    "/subscriptions/s2/resourceGroups/g1/providers/Ex.F/factories/f1/pipelines/p1",
    "/resourceGroups/ex.f/providers/Ex.F/t/n",
    "/subscriptions/" + "s" * 65 + "/",
    "/providers//t/n",
    "/providers/Ex.F",
    "plain",
    "",
]
_WRONG_TYPES = [None, None, 7, True, {"a": 1}, [1], '{"a": 1}', "[half", ""]
_INVALID_TIMESTAMPS = [
    "soon",
    "2024",
    "2024-12",
    "2024-02-30",
    "12/09/2024",
    "10:00:00",
    "2024-12-09T25:00:00Z",
    20241209,
]
_COUNTS = [0, 1, 5, 120, 120, -3, "12", 12.7, 3_000_000_000, 10**20, "many"]
_ERRORS = [
    "Timed out after 30 s",
    "TIMED OUT after 5 s\n\tat worker.next(line 3)",
    "Request 0a1b2c3d-0000-4000-8000-0123456789AB was throttled",
    "[E12] Échec de l'écriture 🌙",
    "\nsecond line only",
    "",
]
_MALFORMED_BODIES = [
    None,
    "",
    "ping",
    "[]",
    "{}",
    '{"records": null}',
    '{"records": {}}',
    '{"Records": [{}]}',
    "{'records': [1]}",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def spelling(self, text: str) -> str:
        return self.pick([text] * 7 + [text.upper(), text.lower() + "  ", " " + text])

    def text(self, pool: list[str]):
        return (
            self.pick(_WRONG_TYPES)
            if self.sometimes(0.08)
            else self.spelling(self.pick(pool))
        )

    def column(self, pool: list[str]) -> str | None:
        return None if self.sometimes(0.08) else self.spelling(self.pick(pool))

    def moment(self) -> datetime:
        return self.pick(_DAYS) + timedelta(seconds=self.pick(_SECONDS))

    def time_text(self, timestamp: datetime):
        variants = [
            f"{timestamp:%Y-%m-%d}",
            f"{timestamp:%Y-%m-%dT%H:%MZ}",
            f"{timestamp}+02:00",
            f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}9-0530",
        ]
        return (
            self.pick(variants + _INVALID_TIMESTAMPS)
            if self.sometimes(0.15)
            else timestamp.isoformat() + "Z"
        )

    def run_id(self):
        return self.text(["hot"] * 15 + [f"run-{i}" for i in range(45)])

    def embedded(self, value, as_string: bool):
        if self.sometimes(0.15):
            return self.pick(
                [
                    value,
                    json.dumps(value),
                    [value],
                    json.dumps(value)[:-1],
                    json.dumps(value) + "}",
                    "1",
                    None,
                ]
            )
        return json.dumps(value) if as_string else value

    def record(self) -> dict:
        event_time = self.moment()
        is_exported = self.sometimes(0.3)
        datasets = [f"set-{i}" for i in range(60)]
        start_time = event_time - timedelta(
            seconds=self.pick([-5, 0, 1, 2, 2.5, 3, 4, 900])
        )
        tags = {"Team": self.text(["a", "b"]), "team ": self.text(["a"]), "cost": 101}
        record = {
            self.pick(["time", "time", "env_time"]): self.time_text(event_time),
            "category": self.text(
                ["ActivityRuns"] * 5
                + ["PipelineRuns"] * 4
                + ["TriggerRuns", "a/b=c", ""]
            ),
            "resourceId": self.text(_RESOURCES),
            "operationName": self.text(["Ex.Jobs/run", "copy - Failed", "/x"]),
            "level": self.text(["Informational", "Error"]),
            "status": self.text(_STATUSES),
            "durationMs": self.pick(_COUNTS),
            self.pick(
                ["runId", "pipelineRunId", "pipelineRunId", "correlationId"]
            ): self.run_id(),
            "pipelineName": self.text(["nightly"] * 4 + ["dépôts"]),
            "triggerName": self.text(["hourly", "daily"]),
            "activityName": self.text(["copy"] * 3 + ["nightly", "склад"]),
            "activityType": self.text(["Copy"]),
            "activityRunId": self.text([f"attempt-{i}" for i in range(250)]),
            "start": (
                "0001-01-01" if self.sometimes(0.05) else self.time_text(start_time)
            ),
            "end": (
                self.pick(["1601-01-01T00:00:00Z", "1900-01-01"])
                if self.sometimes(0.1)
                else self.time_text(event_time)
            ),
            "tags": self.embedded(tags, is_exported),
        }
        properties = {
            "Input": {
                "source": {"dataset": self.text(datasets)},
                "sink": {"dataset": self.text(datasets)},
            },
            "Output": {
                "rowsCopied": self.pick(_COUNTS),
                "copyDuration": self.pick(_COUNTS),
                "executionDetails": self.pick(
                    [
                        [],
                        5,
                        [{"profile": {"queue": {"duration": self.pick(_COUNTS)}}}, 5],
                    ]
                ),
                "pipelineRunId": self.run_id() if self.sometimes(0.25) else None,
            },
            "Error": {
                self.pick(["message", "Message"]): self.text(_ERRORS),
                "details": self.text(_ERRORS),
            },
        }
        properties = {
            name: self.embedded(value, is_exported)
            for name, value in properties.items()
        }
        if self.sometimes(0.3):
            record["TimeGenerated"] = self.time_text(self.moment())
        if is_exported:
            return {
                key[0].upper() + key[1:]: value for key, value in record.items()
            } | properties
        return record | {
            "properties": (
                self.pick(_WRONG_TYPES) if self.sometimes(0.05) else properties
            )
        }

    def serialized(self, value) -> str:
        text = json.dumps(
            value,
            ensure_ascii=self.sometimes(0.5),
            indent=1 if self.sometimes(0.1) else None,
        )
        quoted = json.dumps(text)
        variants = [
            quoted,
            " " + quoted,
            "\t" + quoted,
            json.dumps(quoted),
            quoted[:-1],
            quoted + "x",
            "  " + text,
        ]
        variants += [
            text[:-1],
            text + "}",
            text + " junk",
            text + text,
            f"[{text}]",
            "null",
            "",
        ]
        return self.pick(variants) if self.sometimes(0.15) else text

    def raw_row(self, row_id: int, record: dict) -> dict:
        category = record.get("category", record.get("Category"))
        return {
            "id": row_id,
            "ingest_utc": self.moment(),
            "source": self.spelling(self.pick(["Ex.Jobs", "custom", "s" * 33])),
            "category": category if isinstance(category, str) else None,
            "event_time_utc": None if self.sometimes(0.2) else self.moment(),
            "resource_id": self.column(_RESOURCES),
            "operation_name": self.column(["Ex.Jobs/run", "copy - Failed", ""]),
            "level": self.column(["Informational", "Error"]),
            "status": self.column(_STATUSES),
            "payload_json": self.serialized(record),
        }

    def message(self, sequence_no: int, records: list[dict]) -> dict:
        enqueued_at = self.moment()
        edge_case_elements = [7, [1], "ping\nping", json.dumps(self.pick(records))]
        if enqueued_at.year == 2025:
            edge_case_elements += [
                None,
                {"operationName": "🌙" * 33},
                {"category": "c" * 300, "status": "s" * 64 + " "},
            ]
        elements = [
            self.pick(edge_case_elements if self.sometimes(0.15) else records)
            for _ in range(self.pick([0, 1, 3, 6]))
        ]
        body = (
            self.pick(_MALFORMED_BODIES)
            if self.sometimes(0.1)
            else self.serialized({"records": elements})
        )
        return {
            "partition_id": self.pick([0, 0, 0, 1, 12]),
            "sequence_no": sequence_no,
            "enqueued_utc": enqueued_at,
            "body": body,
        }

    def log_row(self, record: dict) -> dict:
        return {
            "table_name": self.spelling(
                self.pick(["ADFActivityRun", "ADFPipelineRun", "Audit"])
            ),
            "time_generated": self.moment(),
            "resource_id": self.column(_RESOURCES),
            "record_json": self.serialized(record),
        }


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    records = [generator.record() for _ in range(700)]
    messages = [
        generator.message(sequence_no, records)
        for sequence_no in generator.random.sample(range(200), 120)
    ]
    logs = [generator.log_row(generator.pick(records)) for _ in range(120)]
    return {
        "raw_diagnostics": [
            generator.raw_row(row_id, generator.pick(records))
            for row_id in generator.random.sample(range(9000), 900)
        ],
        "hub_messages": messages + messages[:15],
        "workspace_logs": logs + logs[:10],
        "dim_source": [{"source_key": -4, "source": "CUSTOM"}],
        "dim_status": [
            {"status_key": key, "status": status}
            for key, status in [
                (9, "Failed"),
                (3, "FAILED "),
                (5, "succeeded"),
                (2, "Retired"),
            ]
        ],
        "dim_entity": [
            {"entity_key": 7, "entity_type": "Activity_Run ", "entity_name": "COPY"},
            {"entity_key": 2, "entity_type": "activity_run", "entity_name": "СКЛАД"},
            {"entity_key": 4, "entity_type": "pipeline_run", "entity_name": "nightly"},
        ],
        "dim_operation": [
            {"operation_key": 1, "operation_name": ""},
            {"operation_key": 2**40, "operation_name": "ex.jobs/run"},
        ],
        "dim_resource": [
            {
                "resource_key": 6,
                "resource_id": _RESOURCES[0].upper(),
                "subscription_id": "Kept ",
            }
        ],
        "dim_severity": [{"severity_key": 1, "severity": "error"}],
    }
