"""Snapshot table maintenance: refresh, repair and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import is_in, to_aliased_columns, union_by_name
from tidemark.operators import summaries
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.periods import RetentionPolicy
from tidemark.plans import (
    cycle,
    journal,
    maintenance,
    recovery,
    repairs,
    rolling,
    vault,
)
from tidemark.plans.loads import PIT, SNOPIT, adopt
from tidemark.plans.restatement import restate_snapshots
from tidemark.queries.common import CALENDAR, RUN_DATE, format_for_display
from tidemark.session import run_concurrently
from tidemark.sources.inputs import Inputs
from tidemark.sources.warehouse import Warehouse, make_scratch_warehouse_factory


def warehouse_daily_cycle(
    spark: SparkSession,
    folder: str,
    day: date = date(2022, 7, 31),
    calendar_days: int = 365,
) -> DataFrame:
    """Reopen a persistent warehouse, ingest the inbox and load ``day``; return snapshot sizes."""
    inputs = Inputs(spark, folder)
    open_warehouse = make_scratch_warehouse_factory(spark)
    cycle.initialize_warehouse(
        open_warehouse(), inputs, Calendar(CALENDAR.start, calendar_days)
    )
    warehouse = open_warehouse()
    cycle.run_cycle(warehouse, inputs.read("log_inbox"), day)
    return cycle.compute_snapshot_sizes(warehouse, day)


def delivery_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the inbox into the log, rebuild the resulting stale snapshots and return their sizes."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    log_table = warehouse.batches("game_logs")
    runs_table = warehouse.batches(journal.JOURNAL_TABLE)
    run_concurrently(
        spark,
        partial(adopt, warehouse, inputs.daily_tables()),
        partial(vault.adopt_log, log_table, inputs.read(log_table.name)),
        partial(runs_table.replace, inputs.read(runs_table.name)),
    )
    return restate_snapshots(
        log_table, [PIT, SNOPIT], inputs.read("log_inbox"), CALENDAR
    )


def pit_incremental_roll(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Roll a true PIT forward one day to ``day``; return the snapshot with its pointer changes."""
    log_df = Inputs(spark, folder).read("game_logs")
    table = Warehouse(spark).snapshots("pit_active")
    rolling.build(table, log_df, Schedule([day - timedelta(1)]))
    rolling.roll_forward(table, log_df, day)
    return format_for_display(rolling.classify_pointer_changes(table, day))


def late_arrival_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the inbox's late-arriving rows to a true daily PIT; return the changed pointers."""
    inputs = Inputs(spark, folder)
    table = Warehouse(spark).snapshots("pit_active")
    rolling.build(table, inputs.read("game_logs"), CALENDAR.daily)
    changes_df = rolling.repair_late_arrivals(
        table, inputs.read("log_inbox"), CALENDAR.daily
    )
    return format_for_display(changes_df.drop("log_file_name"))


def snapshot_refresh(
    spark: SparkSession,
    folder: str,
    requested: Sequence[date] = (date(2022, 1, 16), date(2022, 3, 13)),
) -> DataFrame:
    """Backfill missing Sunday and month-end PIT snapshots and rebuild the ``requested`` dates."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    [pit_table] = adopt(warehouse, inputs.by_name("pit_daily"))
    built_dates = maintenance.refresh_snapshots(
        warehouse,
        PIT,
        inputs.read("game_logs"),
        [*CALENDAR.weekly, *CALENDAR.monthly],
        requested,
    )
    action_expr = f"""CASE WHEN {is_in("snapshotdate", requested)} THEN 'rebuilt'
                      WHEN {is_in("snapshotdate", built_dates)} THEN 'built' ELSE 'kept' END"""
    measures = summaries.get_measures([*summaries.SIZE_MEASURES, "last_load_ltz"])
    by_snapshot = pit_table.read().groupBy("snapshotdate")
    return format_for_display(
        by_snapshot.agg(*to_aliased_columns(refresh_action=action_expr), *measures)
    )


def failed_run_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the snapshots that the run journal shows as partially written or duplicated."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    adopt(warehouse, inputs.daily_tables())
    return recovery.recover_snapshots(
        warehouse, [PIT, SNOPIT], inputs.read("game_logs"), inputs.read("snapshot_runs")
    )


def snapshot_retention(
    spark: SparkSession,
    folder: str,
    day: date = RUN_DATE,
    daily_days: int = 30,
    weekly_days: int = 120,
) -> DataFrame:
    """Apply daily, weekly (Sunday) and month-end retention to both daily tables as of ``day``."""
    policy = RetentionPolicy(daily_days, weekly_days)
    tables = adopt(Warehouse(spark), Inputs(spark, folder).daily_tables())
    actions = [
        partial(maintenance.apply_retention, table, policy, day) for table in tables
    ]
    return union_by_name(run_concurrently(spark, *actions))


def refresh_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each snapshot's contents and last refresh time; return the new audit entries."""
    inputs = Inputs(spark, folder)
    audit_df = maintenance.audit_refreshes(
        Warehouse(spark), inputs.daily_tables(), inputs.read("snapshot_runs")
    )
    return format_for_display(audit_df.drop("audited_at"))


def snapshot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster both daily tables for fast date and entity lookups, and return all their rows."""
    warehouse = Warehouse(spark)
    source_dfs = Inputs(spark, folder).daily_tables()
    tables = [warehouse.snapshots(name) for name in source_dfs]
    actions = [
        partial(maintenance.write_clustered, table, source_dfs[table.name])
        for table in tables
    ]
    run_concurrently(spark, *actions)
    clustered_df = summaries.union_with_label(
        {table.name: table.read() for table in tables}, "target_table"
    )
    return format_for_display(clustered_df, "target_table", *SNOPIT.schema.names)


def snapshot_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the daily PIT and return its rows with their original occurrence counts."""
    [pit_table] = adopt(Warehouse(spark), Inputs(spark, folder).by_name("pit_daily"))
    return format_for_display(repairs.deduplicate(pit_table))


def hash_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute incorrect hash keys in both daily tables; return the old and new keys."""
    tables = adopt(Warehouse(spark), Inputs(spark, folder).daily_tables())
    change_dfs = run_concurrently(
        spark, *(partial(repairs.rekey, table) for table in tables)
    )
    changes_by_table = {
        table.name: df for table, df in zip(tables, change_dfs, strict=True)
    }
    return format_for_display(
        summaries.union_with_label(changes_by_table, "target_table")
    )


def snopit_resequence(spark: SparkSession, folder: str) -> DataFrame:
    """Resequence the daily SNOPIT densely in load order; return new and old sequence numbers."""
    [snopit_table] = adopt(
        Warehouse(spark), Inputs(spark, folder).by_name("snopit_daily")
    )
    return format_for_display(
        repairs.resequence(snopit_table),
        "snapshotdate",
        "dv_hashkey_hub_account",
        "sequence_number",
        "old_sequence_number",
        "log_file_name",
        "log_file_row_id",
        "load_ltz",
    )
