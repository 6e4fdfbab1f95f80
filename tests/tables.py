"""Small input tables for tests. All names, logins and IP addresses are synthetic."""

import hashlib
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import schemas
from tidemark.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "binary": pa.binary(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def md5(name: str | None) -> bytes | None:
    return None if name is None else hashlib.md5(name.encode()).digest()


def utc_timestamp(text: str) -> datetime:
    """Parse 'MM-DD HH:MM:SS', or a prefix of it, as a UTC timestamp in 2022."""
    return datetime.fromisoformat(f"2022-{text}").replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(f"2022-{text}")


def create_arrow_table(
    schema: schemas.TableSchema, rows: Iterable[Sequence | dict]
) -> pa.Table:
    """Build an Arrow table from dicts or positional rows, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        (field.name, ARROW_TYPES[field.type]) for field in schema.fields
    )
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: schemas.TableSchema, rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema.ddl)


def write_input_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Timestamps are returned in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


# Covers two tied rows, both sides of a day boundary, a null load timestamp and a null file name.
SMALL_LOG = [
    ("a.json", 1, utc_timestamp("01-14 08:00:00"), None, "login", "u1", "192.0.2.1"),
    ("a.json", 2, utc_timestamp("01-14 08:00:00.5"), None, "logoff", "u1", "192.0.2.1"),
    ("a.json", 3, utc_timestamp("01-16 09:00:00"), None, "login", "u2", "192.0.2.2"),
    ("b.json", 1, utc_timestamp("01-15 23:59:59.9"), None, "login", "u3", "192.0.2.3"),
    ("b.json", 2, utc_timestamp("01-16 00:00:00"), None, "logoff", "u3", "192.0.2.3"),
    ("c.json", 1, None, None, "login", "u4", "192.0.2.4"),
    (None, 1, utc_timestamp("01-14 08:00:00"), None, "login", "u5", "192.0.2.5"),
]

_NAMES = ["hot"] * 6 + ["a", "A", "a ", "", "é", "é", "～", "🎲", "it's", "${x}\\"]
_NAMES += ["🎲" * 100, "x" * 101, None]
_EVENTS = ["login", "Login", "logoff", "", "～", "🎲" * 25, "e" * 26, None]
_LOGINS = [f"u{number}" for number in range(150)] + ["", None, "l" * 101] * 150
_ADDRESSES = ["192.0.2.1", "192.0.2.10", "2001:db8::1", "", "9" * 101, None]
_ROW_IDS = [1, 2, 3, 4, 0, -1, 2**40, None]
_DAYS = [
    date(1969, 12, 31),
    date(2021, 12, 26),
    date(2021, 12, 31),
    date(2099, 1, 31),
] + [
    day(text)
    for text in (
        "01-01 01-02 01-15 01-16 01-31 02-28 03-06 03-13 03-31 04-01 "
        "05-31 06-01 06-03 06-15 06-26 06-28 06-29 06-30 07-01"
    ).split()
]
_TIMES = [
    None,
    "2022-03-13 02:30:00",
    "2022-01-01T00:00:00.123456789",
    "2022-02-30 00:00:00",
]
_SECONDS = [0, 0.000001, 0.5, 3600, 3600.25, 9000, 86399, 86399.999999]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all input tables with many nulls, ties, duplicates, boundary times and confusable strings."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime | None:
        midnight = datetime.combine(choice(_DAYS), datetime.min.time(), UTC)
        return (
            None
            if rng.random() < 0.08
            else midnight + timedelta(seconds=choice(_SECONDS))
        )

    def random_log_row() -> dict:
        event_time = random_timestamp()
        event_time_ntz = event_time and event_time.replace(tzinfo=None)
        payload = (event_time_ntz, choice(_EVENTS), choice(_LOGINS), choice(_ADDRESSES))
        return dict(
            zip(
                schemas.LOG.names,
                (choice(_NAMES), choice(_ROW_IDS), random_timestamp(), *payload),
            )
        )

    def maybe_mutate(row: dict) -> dict:
        column = choice(schemas.LOG.names)
        return row | {column: random_log_row()[column]} if rng.random() < 0.3 else row

    def add_duplicates(rows: list, hot_row_copies: int) -> list:
        rows = (
            rows + rng.sample(rows, len(rows) // 10) + [choice(rows)] * hot_row_copies
        )
        rng.shuffle(rows)
        return rows

    def noisy_hash_key(name: str | None) -> bytes | None:
        return (
            md5(name)
            if rng.random() < 0.85
            else choice([None, md5("A"), b"\xff" * 21, b""])
        )

    def to_pit_row(row: dict) -> dict:
        return maybe_mutate(row) | {
            "dv_hashkey_hub_account": noisy_hash_key(row["log_file_name"]),
            "sequence_number": choice([*range(-1, 12), 30, 2**40]),
            "snapshotdate": choice([*_DAYS[::2], day("01-16"), day("06-26"), None]),
        }

    def generate_satellite_rows() -> list[dict]:
        versions = [
            row
            | {
                "dv_hashkey_hub_account": noisy_hash_key(row["log_file_name"])
                or b"\x00" * 20
            }
            for row in (random_log_row() for _ in range(160))
        ]
        sequenced_rows = [
            row | {"sequence_number": 3 * i - 20} for i, row in enumerate(versions)
        ]
        return add_duplicates(sequenced_rows, 30)

    def add_raw_line(row: dict) -> dict:
        payload = {name: row[name] for name in schemas.PAYLOAD.names}
        text = json.dumps(
            payload | {"datetime_iso8601": choice(_TIMES)}, ensure_ascii=choice([0, 1])
        )
        return row | {
            "raw_line": choice(
                [text] * 8 + [text[:-1], text + "x", f"[{text}]", "", None]
            )
        }

    log_rows = [random_log_row() for _ in range(150)]
    hot_key_row = random_log_row() | {
        "log_file_name": "hot",
        "log_file_row_id": 1,
        "load_ltz": utc_timestamp("01-02 10:00"),
    }
    log_rows = add_duplicates(
        log_rows + [maybe_mutate(row) for row in log_rows[:60]] + [hot_key_row] * 20, 5
    )
    login_rows = generate_satellite_rows()
    runs = [
        (
            choice(["pit_daily", "snopit_daily", "other"]),
            choice(_DAYS),
            utc_timestamp("01-01"),
            random_timestamp(),
            status,
        )
        for status in ["ok"] * 40 + ["failed", "running", "OK"] * 4
    ]
    return {
        "game_logs": log_rows,
        "game_logs_copy": add_duplicates(
            [maybe_mutate(row) for row in log_rows[20:]], 3
        ),
        "log_inbox": add_duplicates(
            [random_log_row() for _ in range(60)]
            + [maybe_mutate(row) for row in log_rows[:40] + login_rows[:20]],
            25,
        ),
        "log_lines": add_duplicates(
            [add_raw_line(random_log_row()) for _ in range(150)], 3
        ),
        "pit_daily": add_duplicates(
            [to_pit_row(choice(log_rows)) for _ in range(500)], 40
        ),
        "snopit_daily": add_duplicates(
            [to_pit_row(choice(log_rows)) for _ in range(500)], 80
        ),
        "sat_network": generate_satellite_rows(),
        "sat_login": login_rows,
        "as_of_requests": [
            (
                request_id,
                *choice(
                    [
                        ("hot", utc_timestamp("03-13")),
                        (choice([*_NAMES, "unknown"]), random_timestamp()),
                    ]
                ),
            )
            for request_id in range(240)
        ],
        "snapshot_runs": [(run_id, *run) for run_id, run in enumerate(runs)],
        "fiscal_periods": [
            (
                period_end,
                period_end - timedelta(choice([-1, 0, 27, 90])),
                period_end.year,
                1,
                period_number,
            )
            for period_number, period_end in enumerate(_DAYS[::2])
        ],
    }
