"""Small synthetic versions of the catalog's tables that exercise edge cases.

Values are drawn from small pools, so ties, nulls and near duplicates are common. Timestamps fall
exactly on job boundaries, and one hot key accounts for about a third of each table. All names,
addresses, phone numbers and malformed JSON are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from solerow.sources.catalog import SCHEMAS, table_path

FILES_PER_TABLE = 3

# The jobs' midnight cutoffs, plus a time in the North American daylight saving time gap.
BASE_TIMESTAMPS = [
    datetime(2024, 1, day) for day in (1, 2, 8, 11, 15, 16, 21, 24, 29)
] + [datetime(2024, 3, 10, 2, 30)]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 3, 5, 10, 60, 360, 600, 1200, 86400)
]
JITTER_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 999)]

TENANTS = [1, 1, 1, 2, 0, None]
RECORD_KEYS = ["r", "R", "r ", "é", "e\u0301", "", None]
STATUSES = ["open", "open", "Open", "", None]
AMOUNTS = [
    Decimal("1.50"),
    Decimal("1.50"),
    Decimal("-9999999999.99"),
    Decimal("0.00"),
    None,
]
PROPS = [
    '{"a":"1","b":null}',
    ' { "b" : null,\n"a" : "\\u0031" } ',
    '{"a":"1"}',
    '{"A":"1"}',
    '{"a":"1"} x',
    '{"a":"1"}{}',
    '{"a":"1","a":"1"}',
    '{"a":"1", "\\u0061":"1"}',
    '{"a":1}',
    '{"a": 1}',
    '{"a":"null"}',
    '{"a":null}',
    '{"a":"\\ud83d\\udce6/"}',
    '{"a":"\U0001f4e6\\/"}',
    '{"a":"\\ud83d"}',
    '{"a":"?"}',
    "{'a':'1'}",
    '{"a":"',
    "{}",
    "{ }",
    "null",
    "",
    None,
]
BAD_LINES = [
    "",
    "   ",
    "\t",
    "null",
    "7",
    '[{"change_id":1,"record_key":"a"}]',
    '{"change_id":1,"record_key":"a"',
    '{"change_id":1,"record_key":"a"} x',
    '{"change_id":1,"record_key":"a"}]',
    '{"change_id":1,"record_key":"a"},{"change_id":2,"record_key":"a"}',
    '{"change_id":1,"record_key":"a","change_id":1}',
    '{"change_id":"1","record_key":"a"}',
    '{"change_id":01,"record_key":"a"}',
    '{"change_id":1.0,"record_key":"a"}',
    '{"change_id":1,"record_key":"a","ver":1e2}',
    '{"change_id":1,"record_key":"a","cents":9223372036854775808}',
    '{"change_id":1,"record_key":"a","deleted":"true"}',
    '{"change_id":1,"record_key":"a","deleted":1}',
    '{"change_id":1,"record_key":"a","status":{}}',
    '{"change_id":1,"record_key":7}',
    '{"change_id":1,"record_key":"\\ud83d"}',
    '{"change_id":null,"record_key":"a"}',
    '{"change_id":1,"Record_key":"a"}',
]
EMAILS = [
    "hot@mail.example",
    " HOT@mail.example ",
    "rené@mail.example",
    "RENE\u0301@mail.example",
    "rene@mail.example",
    "\trene@mail.example",
    "İpek@mail.example",
    "ipek@mail.example",
    "  ",
    "",
    None,
]


def to_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write each catalog table as a few Parquet files; omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        path = Path(table_path(folder, name))
        path.mkdir(parents=True)
        for index in range(FILES_PER_TABLE if rows else 1):
            pq.write_table(
                to_arrow_table(rows[index::FILES_PER_TABLE], ddl),
                path / f"part-{index}.parquet",
            )
    return folder


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate each table's rows in random order, keyed by table name."""
    rng = random.Random(seed)
    deliveries = _generate_deliveries(rng)
    changes = _generate_changes(rng)
    stored = [
        (d[2], d[5], d[4], d[7], d[6], d[3], d[8], d[9])
        for d in rng.sample(deliveries, 60)
    ]
    modified = [(row[0], 99, *row[2:]) for row in stored[:9]] + [
        ("gone", *stored[0][1:])
    ]
    snapshot = [
        (*row[:6], rng.choice([row[6], "stored"]), *row[7:]) for row in changes[::3]
    ]
    tables = {
        "deliveries": deliveries,
        "stored_events": _with_duplicates(rng, stored + modified),
        "record_log": _with_duplicates(rng, changes[20:]),
        "record_snapshot": snapshot,
        "landing_lines": _generate_landing_lines(rng),
        "session_states": _with_duplicates(rng, _generate_session_states(rng)),
        "user_profiles": _generate_profiles(rng),
        "user_merges": _generate_merges(rng),
        "tenant_loads": [(1, 1, "a", "free"), (2, 1, "b", "team"), (2, 2, "b", None)]
        * 2,
        **_generate_batches(rng),
        **_generate_shared_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS) + rng.choice(JITTER_OFFSETS)
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows plus random duplicates, with one row heavily repeated to create skew."""
    return (
        rows
        + rng.choices(rows, k=len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) // 2)
    )


def _random_record_key(rng: random.Random) -> tuple:
    rare_key = (rng.randrange(3, 20), rng.choice(RECORD_KEYS))
    return rng.choice(
        [(1, "r"), (rng.choice(TENANTS), rng.choice(RECORD_KEYS)), rare_key]
    )


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    rows = []
    for delivery_id in range(-5, 900):
        received_at = _random_timestamp(rng)
        regular_uids = [str(rng.randrange(500))] * 4
        uid = rng.choice(["hot", "hot", rng.choice([None, "", "Hot"]), *regular_uids])
        earlier_timestamps = [received_at - rng.choice(OFFSETS)] * 5
        event_ts = rng.choice(
            [*earlier_timestamps, None, datetime(1970, 1, 1), _random_timestamp(rng)]
        )
        tenant, record_key = _random_record_key(rng)
        user = rng.choice([1, 2, 0, None, rng.randrange(30)])
        action = (
            tenant,
            user,
            rng.choice(["view", "View", None]),
            record_key,
            rng.choice(AMOUNTS),
        )
        action = rng.choice([action, action, (1, 1, "view", "r", None)])
        rows.append(
            (delivery_id, received_at, uid, event_ts, *action, rng.choice(PROPS))
        )
    return rows


def _generate_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(1000), 400):
        logged_at = _random_timestamp(rng)
        date_based_ver = logged_at.toordinal() % 100 + rng.randrange(4)
        ver = rng.choice(
            [date_based_ver, date_based_ver, date_based_ver, rng.randrange(-1, 4), None]
        )
        key = _random_record_key(rng)
        if key[0] == 2:
            ver = rng.choice([ver, 2**63 - 1, -(2**63)])
        fields = (
            rng.choice(STATUSES),
            rng.choice(AMOUNTS),
            rng.choice(["a\nb", "", None]),
        )
        fields = rng.choice([fields, ("open", None, None)])
        deleted = rng.choice([False, False, False, None, True])
        changed_at = rng.choice([_random_timestamp(rng), None])
        rows.append((change_id, *key, ver, changed_at, logged_at, *fields, deleted))
    return rows


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    def generate_valid_line() -> str:
        optional_fields = {
            "ver": rng.choice([1, 2, None, -(2**63)]),
            "status": rng.choice([*STATUSES, "7"]),
            "cents": rng.choice([0, 2**63 - 1, None]),
            "deleted": rng.choice([True, False, None]),
            "trace": {"ver": "x", "hops": [1.5]},
        }
        fields = rng.sample(list(optional_fields.items()), rng.randrange(6))
        fields += [
            ("change_id", rng.randrange(3)),
            ("record_key", rng.choice(RECORD_KEYS[:-1])),
        ]
        text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
        return rng.choice(["", " ", "\r"]) + text + rng.choice(["", "\t"])

    small_file = [generate_valid_line(), "", generate_valid_line(), BAD_LINES[6]]
    large_file = [generate_valid_line() for _ in range(60)] + BAD_LINES
    files = {
        "a.jsonl": small_file,
        "B.jsonl": small_file,
        "_reordered.jsonl": small_file[::-1],
        "in/cut shört.jsonl": small_file[:-1],
        "large.jsonl": large_file,
        "large again.jsonl": large_file,
        ".blank": [""],
    }
    return [
        (name, line_no * step, line)
        for step, (name, lines) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_session_states(rng: random.Random) -> list[tuple]:
    return [
        (
            entry_id,
            rng.choice(BASE_TIMESTAMPS),
            rng.choice([1, None, rng.randrange(60), rng.randrange(60)]),
            rng.choice([1, 2, None]),
            rng.choice([1, 1, 1, -1, -1, 0, 2, None]),
            rng.choice(TENANTS),
            rng.choice([3, 2**31 - 1, -(2**31), None]),
            rng.choice([None] + [rng.randrange(300)] * 20),
        )
        for entry_id in range(300)
    ]


def _generate_batches(rng: random.Random) -> dict[str, list[tuple]]:
    value_pools = [
        ["a", None, "null", "a,"],
        [None, "a"],
        [BASE_TIMESTAMPS[0], BASE_TIMESTAMPS[0] + timedelta(microseconds=1), None],
        [0.0, -0.0, math.nan, -math.nan, math.inf, None],
        [
            ["x", "y"],
            ["y", "x"],
            ["x,y"],
            [None, "x"],
            ["x", None],
            [None],
            [""],
            [],
            None,
        ],
        [("s", 1), (None, 1), ("1", None), (None, None), None],
    ]
    base_row = [pool[0] for pool in value_pools]
    near_duplicates = [(None, "a", *base_row[2:])] + [
        (*base_row[:index], value, *base_row[index + 1 :])
        for index, pool in enumerate(value_pools)
        for value in pool
    ]
    pair = near_duplicates[:2]
    backfill = rng.choices(near_duplicates, k=120)
    batches = (
        [[row] for row in near_duplicates] * 2
        + [pair, pair[::-1]] * 25
        + [backfill] * 2
    )
    batches += [[], pair * 2, pair + pair[:1], pair + pair[1:], backfill[1:]]
    headers, rows = [], []
    for batch_id, batch_rows in enumerate(rng.sample(batches, len(batches))):
        rows += [(batch_id, *row) for row in batch_rows]
        token = rng.choice(["t", "t", "T", "", None])
        n_declared = rng.choice([len(batch_rows)] * 4 + [None, 3])
        if batch_id % 13:
            headers.append(
                (
                    batch_id,
                    _random_timestamp(rng),
                    rng.choice([1, 1, 2, None]),
                    token,
                    n_declared,
                )
            )
    return {"insert_batches": headers, "batch_rows": rows}


def _generate_profiles(rng: random.Random) -> list[tuple]:
    chain = [
        (f"chain{index // 2}@mail.example", f"555-{(index + 1) // 2}")
        for index in range(40)
    ]
    phones = ["n/a", None, " ", "٣", "+1 (555) 0100", "15550100"]
    mixed = [(rng.choice(EMAILS), rng.choice(phones[:4])) for _ in range(60)]
    shared = [(rng.choice(EMAILS[:2]), rng.choice(phones)) for _ in range(50)]
    contacts = chain + mixed + shared + [(None, phones[-1])]
    return [
        (
            user_id,
            rng.choice(["billing", "signup", "import", "Billing", None]),
            rng.choice([*BASE_TIMESTAMPS[:3], None]),
            rng.choice(["Ada", " Bo ", " ", "\t", None]),
            *contact,
            rng.choice(["Ulm", "", None]),
        )
        for user_id, contact in enumerate(rng.sample(contacts, len(contacts)), start=-3)
    ]


def _generate_merges(rng: random.Random) -> list[tuple]:
    edges = [(100 + index, 101 + index) for index in range(40)]
    edges += [(200 + index, 110) for index in range(50)]
    edges += [(300 + index, 300 + (index + 1) % 8) for index in range(8)]
    edges += [(1, 100), (2, 300), (3, 3), (None, 4), (4, None)]
    edges += [(rng.randrange(5, 30), rng.randrange(30)) for _ in range(45)]
    return [
        (merge_id, rng.choice(BASE_TIMESTAMPS[:2]), *edge)
        for merge_id, edge in enumerate(edges)
    ]


def _generate_shared_tables(rng: random.Random) -> dict[str, list[tuple]]:
    timestamps = [*BASE_TIMESTAMPS[:2], None]
    floats = [0.125, -0.125, 1.005, 2.675, math.nan, math.inf, -math.inf, None]
    event_types = [*"abcdefgh", None]
    texts = ["same"] * 4 + ["Same", "same ", "é", "e\u0301", "", None]
    texts += ["long " * 5000 + "a", "long " * 5000 + "b"]
    return {
        "events": [
            (
                *map(
                    rng.choice,
                    [range(3), timestamps, [1, 2, None], event_types, floats],
                ),
                None,
            )
            for _ in range(200)
        ],
        "documents": [
            (doc_id, rng.choice(texts), "en", None, 1) for doc_id in range(100)
        ],
        "lineitem": [
            (
                rng.randrange(15),
                1,
                1,
                rng.choice([1, None]),
                rng.choice([1.0, 2.5, math.nan, None]),
            )
            + (1.0, 0.0, 0.0, "N", "O", rng.choice(timestamps))
            for _ in range(60)
        ],
    }
