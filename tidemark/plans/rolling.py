"""Incrementally maintain a point-in-time (PIT) table with one pointer per entity and date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tidemark.functions.sql import literal, to_aliased_columns, union_by_name, struct
from tidemark.functions.times import is_on_or_before_day, to_utc_date
from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators import layout
from tidemark.operators.asof import active_pointers
from tidemark.operators.calendar import Schedule
from tidemark.sources.warehouse import SnapshotTable


def build(
    table: SnapshotTable,
    log_df: DataFrame,
    schedule: Schedule,
    spec: EntitySpec = ACCOUNT,
) -> None:
    """Build and write the snapshots for ``schedule`` from the full log."""
    pointers_df = active_pointers(log_df, schedule, spec)
    if len(schedule) > 1:
        pointers_df = layout.repartition_by_date_and_key(
            pointers_df, len(schedule), spec.hash_key
        )
    table.overwrite(pointers_df, schedule)


def roll_forward(
    table: SnapshotTable, log_df: DataFrame, day: date, spec: EntitySpec = ACCOUNT
) -> None:
    """Write the snapshot for ``day`` from the latest earlier snapshot and the rows loaded since."""
    pointer_columns = [spec.business_key, spec.load_time, spec.row_id]
    candidates_df = log_df.selectExpr(*pointer_columns)
    if earlier_dates := [
        stored_date for stored_date in Schedule(table.partitions()) if stored_date < day
    ]:
        previous_date = earlier_dates[-1]
        incremental_df = candidates_df.filter(
            f"NOT {is_on_or_before_day(spec.load_time, previous_date)}"
        )
        candidates_df = union_by_name(
            [table.read([previous_date]).selectExpr(*pointer_columns), incremental_df]
        )
    table.overwrite(active_pointers(candidates_df, Schedule([day]), spec), [day])


def classify_pointer_changes(
    table: SnapshotTable, day: date, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Label each pointer on ``day`` 'new', 'advanced' or 'carried' relative to the previous day."""
    pointer_expr = struct(spec.load_time, spec.row_id)
    previous_day_df = table.read([day - timedelta(1)]).selectExpr(
        spec.hash_key, f"{pointer_expr} AS before"
    )
    change_expr = f"""CASE WHEN before IS NULL THEN 'new'
                      WHEN before = {pointer_expr} THEN 'carried' ELSE 'advanced' END"""
    return (
        table.read([day])
        .join(previous_day_df, spec.hash_key, "left")
        .selectExpr(
            "snapshotdate",
            spec.hash_key,
            spec.business_key,
            spec.load_time,
            spec.row_id,
            f"{change_expr} AS pointer_change",
        )
    )


def repair_late_arrivals(
    table: SnapshotTable,
    arrivals_df: DataFrame,
    schedule: Schedule,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Upsert the pointers changed by late-arriving rows and return their old and new values.

    The active row of a union is the later of its inputs' active rows, so only the stored PIT and
    the late arrivals are read, not the log. Changes are saved to ``<table>_repairs``.
    """
    join_keys = ["snapshotdate", spec.hash_key]
    pointer_expr = struct(spec.load_time, spec.row_id)
    changes_df = (
        active_pointers(arrivals_df, schedule, spec)
        .join(
            _read_affected_snapshots(table, arrivals_df, spec).selectExpr(
                *join_keys, f"{pointer_expr} AS old"
            ),
            join_keys,
            "left",
        )
        .filter(f"old IS NULL OR {pointer_expr} > old")
        .selectExpr(
            *join_keys,
            spec.business_key,
            f"old.{spec.load_time} AS old_{spec.load_time}",
            f"old.{spec.row_id} AS old_row_id",
            spec.load_time,
            spec.row_id,
            "nvl2(old, 'updated', 'inserted') AS repair_action",
        )
    )
    audit_table = table.warehouse.batches(f"{table.name}_repairs")
    changes_df = audit_table.rows([audit_table.append(changes_df)])

    affected_dates = Schedule.stored_in(changes_df)
    if affected_dates:
        existing_df = table.read(affected_dates)
        repaired_df = union_by_name(
            [
                existing_df.join(changes_df, join_keys, "left_anti"),
                changes_df.select(existing_df.columns),
            ]
        )
        table.overwrite(
            layout.repartition_by_date_and_key(
                repaired_df, len(affected_dates), spec.hash_key
            )
        )
    return changes_df


def _read_affected_snapshots(
    table: SnapshotTable, arrivals_df: DataFrame, spec: EntitySpec
) -> DataFrame:
    """Read snapshots on or after the earliest arrival's load date; older ones cannot change."""
    earliest_date = (
        arrivals_df.agg(*to_aliased_columns(day=to_utc_date(f"min({spec.load_time})")))
        .first()
        .day
    )
    return table.read().filter(f"snapshotdate >= {literal(earliest_date)}")
