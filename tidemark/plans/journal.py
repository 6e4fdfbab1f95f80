"""Snapshot run journal, used by recovery and the refresh audit."""

from __future__ import annotations

import secrets
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import create_literal_df
from tidemark.sources.schemas import RUNS
from tidemark.sources.warehouse import Warehouse, new_batch_id

JOURNAL_TABLE = "snapshot_runs"

# Tables are loaded concurrently, but the shared journal supports only one writer at a time.
_journal_lock = threading.Lock()


def read_runs(warehouse: Warehouse) -> DataFrame:
    """Return one row per snapshot load attempt."""
    journal = warehouse.batches(JOURNAL_TABLE)
    journal.create_if_missing(RUNS.ddl)
    return journal.rows()


@contextmanager
def attempt(
    warehouse: Warehouse,
    table: str,
    *days: date,
    rebuilt: Collection[date] = (),
    attempt_id: str | None = None,
) -> Iterator[str]:
    """Record the enclosed load as 'running', then as 'ok' or 'failed' unless it is killed.

    Yields the attempt ID, which is generated if not given. Dates in ``rebuilt`` are overwritten
    and cannot end up duplicated or partially written, so they are recorded only on success, with
    status 'rebuilt'.
    """
    batch_id = attempt_id or new_batch_id()
    started_at = datetime.now(UTC)
    runs = {
        day: (secrets.randbits(63), table, day, started_at) for day in (*days, *rebuilt)
    }

    def write_statuses(statuses: dict[date, str], finished_at: datetime | None) -> None:
        if statuses:
            entries = [
                (*runs[day], finished_at, statuses[day], batch_id) for day in statuses
            ]
            entries_df = create_literal_df(
                warehouse.spark, entries, **RUNS.types, batch_id="string"
            )
            with _journal_lock:
                warehouse.batches(JOURNAL_TABLE).overwrite(entries_df.coalesce(1))

    write_statuses(dict.fromkeys(days, "running"), None)
    try:
        yield batch_id
    except Exception:
        write_statuses(dict.fromkeys(days, "failed"), datetime.now(UTC))
        raise
    write_statuses(
        dict.fromkeys(days, "ok") | dict.fromkeys(rebuilt, "rebuilt"), datetime.now(UTC)
    )


def has_attempt(warehouse: Warehouse, attempt_id: str) -> bool:
    journal = warehouse.batches(JOURNAL_TABLE)
    with _journal_lock:
        journal.settle()
        return attempt_id in journal.partitions()


def complete_interrupted_attempt(warehouse: Warehouse, attempt_id: str) -> bool:
    """Mark an attempt as 'ok' and return whether its status changed.

    The attempt's rows must already have been written.
    """
    if not has_attempt(warehouse, attempt_id):
        return False
    journal = warehouse.batches(JOURNAL_TABLE)
    unfinished_df = journal.read([attempt_id]).filter("run_status != 'ok'")
    if was_interrupted := not unfinished_df.isEmpty():
        column_updates = {"finished_at": F.now(), "run_status": F.lit("ok")}
        with _journal_lock:
            journal.overwrite(journal.read([attempt_id]).withColumns(column_updates))
    return was_interrupted
