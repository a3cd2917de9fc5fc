"""Small synthetic input tables covering nulls, ties, hot keys and malformed text."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from countersign import schemas
from countersign.schemas import TableSchema

BIG_ID = 5_000_000_000
IDS = [1] * 8 + list(range(-1, 14)) + [BIG_ID]

# Values near a daylight-saving gap, year and month boundaries, and the default cut-off times.
TIMESTAMPS = [
    datetime(2021, 12, 30, 12),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 3, 5, 2, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29),
    datetime(2024, 10, 2, 23, 59, 59),
    datetime(2024, 12, 1, 23, 59, 59),
    datetime(2024, 12, 31),
    datetime(2099, 12, 31),
]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 0, 0.5, 1, 3600, 86_400, 604_800, 604_801)
]

VERSIONS = ["1.2.3"] * 6 + [
    "1.10.0",
    "1.9.5",
    "01.2.3",
    "V1.2.3rc",
    "v1.2.3RC",
    "1234.5.6789",
]
PREFIXES = [
    "0",
    "00",
    "01",
    "1",
    "2",
    "6",
    "007",
    "10",
    "11",
    "a1",
    "A1",
    "9" * 19,
    "",
    "x",
    "3\n",
]
NAMES = [
    "Ada",
    "ada",
    "Ada ",
    "",
    " ",
    "Zoë",
    "𝒵ed",
    "ｚ",
    "O'Neil",
    'a,"b"',
    "tab\tline\nbreak",
]
RAW_IDS = [
    *map(str, IDS * 4),
    "007",
    "-0",
    "70",
    "71",
    "9" * 24,
    "9" * 25,
    "1\n",
    " 1",
    "٤٢",
    "",
]
RAW_TIMES = [
    *(
        str(timestamp + offset)
        for timestamp in TIMESTAMPS[:6]
        for offset in TIME_OFFSETS
    ),
    "2023-12-31 23:59:59.5",
    "2023-12-31 23:59:59.4999999",
    "2023-02-29 10:00:00",
    "2023-01-01 24:00:00",
    "2023-01-01 23:59:60",
    "2023-01-01T10:00:00",
    "2023-1-1 10:00:00",
    "2023-01-01 10:00:00.",
    "2023-01-01 10:00:00\n",
    "0000-01-01 00:00:00",
    "",
]
TASK_TYPES = [
    "CUS",
    "CUS Submission",
    "CUS CR",
    "CUS RAI",
    "Attestation",
    "EST MIDC",
    "OI",
    "RAI",
]
STATUSES = ["Complete", "Complete", "complete", "Deployed - Pending MRM Review", "Open"]
OUTPUT_LINES = [
    "",
    "(2 rows)",
    "(1 row)",
    "fine",
    "done",
    "ok",
    "it's fine",
    "saved",
    "no change",
]

CHOICES = {
    "is_active": ["1"] * 8 + ["0", "Y"],
    "ait": ["N", "Y", "n"],
    "is_computed": ["N", "Y"],
    "entity_in_progress": ["N", "Y"],
    "deployment_prior_to_approval": ["N", "Y", "y"],
    "mrm_acceptance_of_rationale": ["N", "Y"],
    "entity_type": ["Submission", "Submission", "RAI", "submission"],
    "ref_type": ["RAI", "RAI", "RM", "RM", "Model", "rai"],
    "submission_status": [
        "Model Validation",
        "Initial Assessment",
        "model validation",
        "Done",
    ],
    "generic_type": [*TASK_TYPES, "RM", "Other", "cus", "RAI ", *["DSR"] * 10],
    "role_type_code": ["DEV", "DEV", "REV", "dev"],
    "code_name": STATUSES,
    "dsr_status": STATUSES,
    "email_id": ["a@example.com"] * 6 + ["𝒵" * 250, "x" * 251],
    "last_executed": PREFIXES,
    "last_message": ["SUCCESS", "ERROR:Msg 1", "error:", " ERROR:"],
    "output_lines": [
        *OUTPUT_LINES * 3,
        "Msg 7, level 1",
        "M'sg 08",
        "errMSG",
        "msg",
        "12",
    ],
    "folder": [
        *(f"version-{v}" for v in VERSIONS),
        "Version-1.2.3",
        "x-1.2.3-old",
        "version-1.2",
    ]
    + ["version-0", "VERSION-0", "version-", "misc"],
    **dict.fromkeys(
        ["requested_version", "previous_version", "current_version", "version_no"],
        [*VERSIONS, "0", "1.2", "9.9.9"],
    ),
}
RAW_CHOICES = {
    **dict.fromkeys(["dsr_id", "model_id", "dsr_status_id"], RAW_IDS),
    **dict.fromkeys(["target_deployment_date", "updated_date_time"], RAW_TIMES),
    "dsr_title": [*NAMES * 2, "𝒵" * 500, "x" * 501],
    "rationale": [*NAMES * 2, "x" * 1000, " " * 1001],
    "is_active": ["1"] * 20 + ["0", "", "11"],
}
ITEM_KINDS = (
    "model submission implementation cus cus_rai attestation midc oi rai rm".split()
)
CODE_KINDS = ["dsr_status", "task_type", "system"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, enforcing only declared keys and required columns."""
    generator = _RowGenerator(random.Random(seed))
    known_ids = sorted(set(IDS) - {5, 9})
    items = [{"kind": kind, "item_id": i} for kind in ITEM_KINDS for i in known_ids]
    codes = [{"kind": kind, "code_id": i} for kind in CODE_KINDS for i in known_ids]
    codes[::2] = [code | {"workflow_type": "DSR"} for code in codes[::2]]
    files = [
        {
            "file_id": i,
            "file_name": f"{generator.pick(PREFIXES)}-{generator.pick('aAbB')}{i}.sql",
        }
        for i in range(500)
    ]
    never_deployed = [{"target_id": 5, "current_version": None}, {"target_id": 99}]
    overrides_by_schema = {
        schemas.REVIEWS: _keyed("dsr_id", [*known_ids, *range(20, 60)]),
        schemas.ASSOCIATIONS: _keyed("id", range(150)),
        schemas.PLATFORM_LINKS: _keyed("id", range(25)),
        schemas.CHILD_LINKS: _keyed("dsr_ims_association_id", range(35)),
        schemas.TASKS: _keyed("task_id", [*known_ids, *range(20, 300)]),
        schemas.ASSIGNMENTS: _keyed("task_user_id", range(100))
        + [{"task_user_id": 100 + i, "task_id": i // 2} for i in range(600)],
        schemas.USERS: [{} for _ in range(16)],
        schemas.INVENTORY: items,
        schemas.CODES: codes,
        schemas.INBOX: _keyed("record_id", range(400)),
        schemas.RELEASE_FILES: files,
        schemas.TARGETS: [
            {"target_id": 1, "requested_version": "1.2.3", "version_logs": None}
        ]
        + _keyed("target_id", [i for i in known_ids if i != 1])
        + never_deployed,
    }
    tables = {
        schema.name: generator.rows(schema, overrides)
        for schema, overrides in overrides_by_schema.items()
    }
    for schema in (schemas.ASSIGNMENTS, schemas.USERS, schemas.INBOX):
        tables[schema.name] += tables[schema.name][::7]
    return tables


def _keyed(key: str, values) -> list[dict]:
    return [{key: value} for value in values]


class _RowGenerator:
    def __init__(self, rng: random.Random):
        self.generator = rng
        self.pick = rng.choice

    def rows(self, schema: TableSchema, overrides: list[dict]) -> list[dict]:
        choices = RAW_CHOICES if schema is schemas.INBOX else CHOICES
        rows = [
            {
                f.name: self._value(f.name, f.dtype, choices, f.required)
                for f in schema.fields
            }
            | override
            for override in overrides
        ]
        self.generator.shuffle(rows)
        return rows

    def _value(
        self, name: str, dtype: DataType, choices: dict, required: bool = False
    ) -> object:
        if not required and self.generator.random() < 0.08:
            return None
        match dtype:
            case LongType():
                return self.pick(IDS)
            case IntegerType():
                return self.pick([0, 1, 7])
            case TimestampNTZType():
                return self.pick(TIMESTAMPS) + self.pick(TIME_OFFSETS)
            case ArrayType(elementType=element_type):
                return [
                    self._value(name, element_type, choices)
                    for _ in range(self.pick([0, 1, 2, 5]))
                ]
            case StructType():
                return {
                    f.name: self._value(f.name, f.dataType, choices)
                    for f in dtype.fields
                }
        return self.pick(choices.get(name, NAMES))
