"""Rebuild snapshots damaged by failed, killed or duplicate runs."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    is_in,
    create_literal_df,
    to_aliased_columns,
    union_by_name,
)
from tidemark.operators.summaries import union_with_label, get_measures
from tidemark.plans.loads import TableFamily
from tidemark.plans.maintenance import refresh_snapshots
from tidemark.session import collect_bounded, run_concurrently
from tidemark.sources.warehouse import Warehouse

RECOVERIES_TABLE = "snapshot_recoveries"


class DamagedSnapshot(NamedTuple):
    """A snapshot that needs recovery. Another load attempt for its date requires a new recovery."""

    target_table: str
    snapshotdate: date
    attempt_count: int


def find_damaged_snapshots(
    runs_df: DataFrame, table_names: Collection[str]
) -> list[DamagedSnapshot]:
    """Return the snapshots of ``table_names`` with multiple or unsuccessful load attempts."""
    damaged_df = (
        runs_df.filter(is_in("target_table", table_names))
        .filter("run_status IS DISTINCT FROM 'rebuilt'")
        .groupBy("target_table", "snapshotdate")
        .agg(
            *to_aliased_columns(
                attempt_count="count(*)", all_ok="bool_and(run_status = 'ok')"
            )
        )
        .filter("attempt_count > 1 OR NOT all_ok")
    )
    return [
        DamagedSnapshot(*row)
        for row in collect_bounded(damaged_df.select(*DamagedSnapshot._fields))
    ]


def recover_snapshots(
    warehouse: Warehouse,
    families: Sequence[TableFamily],
    log_df: DataFrame,
    runs_df: DataFrame,
) -> DataFrame:
    """Rebuild each damaged snapshot from the log and return its row counts before and after.

    Recoveries are recorded before and after the rebuild, so an interrupted recovery resumes with
    its original ``rows_before`` and a finished one is not repeated.
    """
    families_by_table = {family.table(warehouse).name: family for family in families}
    damaged = find_damaged_snapshots(runs_df, families_by_table)
    rows_before, finished = _read_previous_recoveries(warehouse, damaged)
    rows_before |= _count_damaged_rows(
        warehouse, [snapshot for snapshot in damaged if snapshot not in rows_before]
    )

    if pending := [snapshot for snapshot in damaged if snapshot not in finished]:
        journal = warehouse.batches(RECOVERIES_TABLE)
        entries_df = _build_recovery_entries(
            warehouse, pending, rows_before
        ).selectExpr("*", "now() AS recorded_at")
        rebuild_tasks = [
            partial(
                refresh_snapshots,
                warehouse,
                family,
                log_df,
                (),
                _get_damaged_dates(pending, name),
            )
            for name, family in families_by_table.items()
        ]
        journal.append(entries_df.selectExpr("*", "false AS finished"))
        run_concurrently(warehouse.spark, *rebuild_tasks)
        journal.append(entries_df.selectExpr("*", "true AS finished"))

    before_df = _build_recovery_entries(warehouse, damaged, rows_before)
    after_df = _read_damaged_snapshots(warehouse, damaged, families_by_table)
    return (
        union_by_name(
            [before_df.selectExpr("*", "bigint(NULL) AS sequence_number"), after_df]
        )
        .groupBy("target_table", "snapshotdate")
        .agg(
            *to_aliased_columns(
                attempt_count="max(attempt_count)",
                rows_before="max(rows_before)",
                rows_after="count_if(rows_before IS NULL)",
            ),
            *get_measures(["entity_count", "max_sequence"], families[0].spec),
        )
    )


def _read_previous_recoveries(
    warehouse: Warehouse, damaged: Sequence[DamagedSnapshot]
) -> tuple[dict[DamagedSnapshot, int], set[DamagedSnapshot]]:
    """Return ``rows_before`` for each started recovery in ``damaged``, and those that finished."""
    journal = warehouse.batches(RECOVERIES_TABLE)
    if not (damaged and journal.exists()):
        return {}, set()
    key_columns = list(DamagedSnapshot._fields)
    damaged_df = _build_recovery_entries(warehouse, damaged, dict.fromkeys(damaged, 0))
    entries = collect_bounded(
        journal.rows()
        .join(damaged_df, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            *to_aliased_columns(
                rows_before="max(rows_before)", finished="bool_or(finished)"
            )
        )
    )
    rows_before = {DamagedSnapshot(*key): row_count for *key, row_count, _ in entries}
    return rows_before, {
        DamagedSnapshot(*key) for *key, _, finished in entries if finished
    }


def _count_damaged_rows(
    warehouse: Warehouse, damaged: Sequence[DamagedSnapshot]
) -> dict[DamagedSnapshot, int]:
    if not damaged:
        return {}
    snapshots_df = _read_damaged_snapshots(
        warehouse, damaged, {snapshot.target_table for snapshot in damaged}
    )
    counts = collect_bounded(
        snapshots_df.groupBy("target_table", "snapshotdate").count()
    )
    counts_by_key = {(table_name, day): count for table_name, day, count in counts}
    return {
        snapshot: counts_by_key.get((snapshot.target_table, snapshot.snapshotdate), 0)
        for snapshot in damaged
    }


def _get_damaged_dates(
    damaged: Sequence[DamagedSnapshot], table_name: str
) -> list[date]:
    return [
        snapshot.snapshotdate
        for snapshot in damaged
        if snapshot.target_table == table_name
    ]


def _read_damaged_snapshots(
    warehouse: Warehouse,
    damaged: Sequence[DamagedSnapshot],
    table_names: Collection[str],
) -> DataFrame:
    """Read the rows currently stored for the damaged dates."""
    dfs_by_table = {
        name: warehouse.snapshots(name).read(_get_damaged_dates(damaged, name))
        for name in table_names
    }
    return union_with_label(dfs_by_table, "target_table")


def _build_recovery_entries(
    warehouse: Warehouse,
    damaged: Sequence[DamagedSnapshot],
    rows_before: dict[DamagedSnapshot, int],
) -> DataFrame:
    return create_literal_df(
        warehouse.spark,
        [(*snapshot, rows_before[snapshot]) for snapshot in damaged],
        target_table="string",
        snapshotdate="date",
        attempt_count="bigint",
        rows_before="bigint",
    ).coalesce(1)
