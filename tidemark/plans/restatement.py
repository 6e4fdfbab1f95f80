"""Merge late-arriving and corrected rows into the log and restate the affected snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.sql import create_literal_df, to_aliased_columns, union_by_name
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.deliveries import (
    find_snapshots_missing_earliest_line,
    find_outdated_dates,
)
from tidemark.operators.summaries import union_with_label, get_measures
from tidemark.plans import journal, vault
from tidemark.plans.loads import TableFamily, derive_subsets
from tidemark.plans.maintenance import refresh_snapshots
from tidemark.session import collect_bounded, run_concurrently
from tidemark.sources.schemas import PAYLOAD
from tidemark.sources.warehouse import BatchTable, Warehouse

_SNAPSHOT_KEY = ["target_table", "snapshotdate"]


def restate_snapshots(
    log: BatchTable,
    families: Sequence[TableFamily],
    delivery_df: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Merge ``delivery_df`` into the log, rebuild outdated snapshots and refresh derived tables.

    Returns one row per rebuilt snapshot, with its row counts before and after and its refresh
    count. Rebuilds are driven by the log's changes table rather than the delivery, so earlier
    unprocessed merges are also picked up and a duplicate delivery rebuilds nothing.
    """
    warehouse = log.warehouse
    plans_table = warehouse.batches(f"{log.name}_restatements")
    finished_table = warehouse.batches(f"{log.name}_restated")
    for table in (
        plans_table,
        finished_table,
        *(family.table(warehouse) for family in families),
    ):
        table.settle()
    plans_table.create_if_missing(
        "target_table string, snapshotdate date, rows_before bigint"
    )

    vault.merge_delivery(log, delivery_df, PAYLOAD.names)
    changes_table = vault.get_changes_table(log)
    pending_merge_ids = sorted(changes_table.partitions() - finished_table.partitions())
    for merge_id in pending_merge_ids:
        # Persist the plan first, since a rebuilt snapshot can no longer be detected as outdated.
        if merge_id not in plans_table.partitions():
            plans_table.append(
                _plan_restatement(warehouse, families, changes_table.rows([merge_id])),
                merge_id,
            )
        rebuild = partial(
            _rebuild_outdated_snapshots,
            log,
            plans_table.rows([merge_id]),
            merge_id,
            calendar,
        )
        run_concurrently(log.spark, *(partial(rebuild, family) for family in families))
        finished_table.append(log.spark.sql("SELECT now() AS finished_at"), merge_id)
    return _build_restatement_report(
        warehouse, families, plans_table.read(pending_merge_ids)
    )


def _plan_restatement(
    warehouse: Warehouse, families: Sequence[TableFamily], changes_df: DataFrame
) -> DataFrame:
    """Return the snapshots outdated by ``changes_df``, with their current row counts."""

    def find_outdated_snapshots(family: TableFamily) -> tuple[str, DataFrame]:
        daily_table = family.table(warehouse)
        is_valid = f"NOT {family.gate.rejects}"
        incomplete_counts = find_snapshots_missing_earliest_line(
            daily_table.read(), changes_df, is_valid, family.spec
        )
        # Compare row by row only for snapshots not already known to be outdated.
        remaining_dates = Schedule(daily_table.partitions() - incomplete_counts.keys())
        outdated_dates = find_outdated_dates(
            daily_table.read(remaining_dates),
            remaining_dates,
            changes_df,
            is_valid,
            family.spec,
        )
        count_dfs = [
            create_literal_df(
                daily_table.spark,
                incomplete_counts.items(),
                snapshotdate="date",
                rows_before="bigint",
            ),
            daily_table.read(outdated_dates)
            .groupBy("snapshotdate")
            .agg(*to_aliased_columns(rows_before="count(*)")),
        ]
        return daily_table.name, union_by_name(count_dfs)

    outdated_by_table = dict(
        run_concurrently(
            warehouse.spark,
            *(partial(find_outdated_snapshots, family) for family in families),
        )
    )
    return union_with_label(outdated_by_table, "target_table").coalesce(1)


def _rebuild_outdated_snapshots(
    log: BatchTable,
    plan: DataFrame,
    merge_id: str,
    calendar: Calendar,
    family: TableFamily,
) -> None:
    table_name = family.table(log.warehouse).name
    attempt_id = f"{merge_id}_{table_name}"
    if not journal.has_attempt(log.warehouse, attempt_id):
        outdated_dates = Schedule.stored_in(
            plan.filter(plan.target_table == table_name)
        )
        refresh_snapshots(
            log.warehouse, family, log.rows(), (), outdated_dates, attempt_id
        )
    derive_subsets(log.warehouse, family, calendar)


def _build_restatement_report(
    warehouse: Warehouse, families: Sequence[TableFamily], plans_df: DataFrame
) -> DataFrame:
    snapshot_keys = collect_bounded(plans_df.select(_SNAPSHOT_KEY))
    rebuilt_by_table = {
        daily_table.name: daily_table.read(
            [day for table_name, day in snapshot_keys if table_name == daily_table.name]
        )
        for daily_table in (family.table(warehouse) for family in families)
    }
    pointers_df = union_with_label(rebuilt_by_table, "target_table").selectExpr(
        "*", "true AS is_pointer"
    )
    sequence_placeholder_df = create_literal_df(
        warehouse.spark, [], sequence_number="bigint"
    )
    return (
        union_by_name(
            [
                plans_df,
                pointers_df,
                sequence_placeholder_df,
                journal.read_runs(warehouse),
            ]
        )
        .groupBy(_SNAPSHOT_KEY)
        .agg(
            *to_aliased_columns(
                rows_before="min_by(rows_before, batch_id)",
                rows_after="count(is_pointer)",
            ),
            *get_measures(["entity_count", "max_sequence"]),
            *to_aliased_columns(
                refresh_count="count_if(run_status IN ('ok', 'rebuilt'))"
            ),
        )
        .filter("rows_before IS NOT NULL")
    )
