"""Daily load cycle: ingest a batch and load both snapshots with exactly-once semantics."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.summaries import compute_sizes_by_date
from tidemark.plans import journal, loads, vault
from tidemark.plans.loads import PIT, SNOPIT
from tidemark.plans.publish import Marts
from tidemark.session import run_concurrently
from tidemark.sources.inputs import LOG_TABLES, Inputs
from tidemark.sources.schemas import LOG
from tidemark.sources.warehouse import Warehouse, compute_content_id

CYCLE_TABLE = "daily_cycles"


def initialize_warehouse(
    warehouse: Warehouse, inputs: Inputs, calendar: Calendar
) -> None:
    """Populate a new warehouse with both logs, both daily tables and a calendar; publish its marts."""
    log_tables = [warehouse.batches(name) for name in LOG_TABLES]
    daily_tables, *_ = run_concurrently(
        warehouse.spark,
        partial(loads.adopt, warehouse, inputs.daily_tables()),
        partial(loads.store_calendar, warehouse, calendar),
        *(
            partial(vault.adopt_log, table, inputs.read(table.name))
            for table in log_tables
        ),
    )
    _open_marts(warehouse).publish(*(table.qualified_name for table in daily_tables))


def run_cycle(warehouse: Warehouse, batch_df: DataFrame, run_date: date) -> None:
    """Append ``batch_df`` to both logs, load ``run_date`` and refresh the five derived tables.

    A cycle is identified by its run date and batch content. Reruns are idempotent and resume from
    wherever the cycle was interrupted. A different batch on the same date is a new cycle and, like
    a repeated daily load, appends a second snapshot for that date.
    """
    log_tables = [warehouse.batches(name) for name in LOG_TABLES]
    calendar = loads.read_calendar(warehouse)
    if calendar is None or not all(table.exists() for table in log_tables):
        raise ValueError(f"{warehouse.location} must hold a calendar and both logs")

    batch_df = LOG.conform(batch_df)
    cycle_id = f"run_{run_date}_{compute_content_id(batch_df)}"
    cycle_table = warehouse.batches(CYCLE_TABLE)
    run_concurrently(
        warehouse.spark,
        *(partial(table.append_once, batch_df, cycle_id) for table in log_tables),
    )
    cycle_table.append_once(
        warehouse.spark.sql("SELECT now() AS delivered_at"), cycle_id
    )
    cycle_write_id = cycle_table.write_ids([cycle_id])[cycle_id]

    # Run the loads sequentially so that the second can reuse the rows rejected by the first.
    families = (PIT, SNOPIT)
    log = log_tables[0].rows()
    rejected = {}
    for family in families:
        daily_table = family.table(warehouse)
        daily_table.settle()
        # Write ids are time-ordered, so a greater id means the snapshot was taken after ingestion.
        if (
            last_write_id := daily_table.write_ids([run_date]).get(run_date, "")
        ) > cycle_write_id:
            journal.complete_interrupted_attempt(warehouse, last_write_id)
        else:
            with journal.attempt(warehouse, daily_table.name, run_date) as attempt_id:
                rejected[family.gate] = loads.append_snapshot(
                    warehouse,
                    family,
                    log,
                    run_date,
                    attempt_id,
                    rejected.get(family.gate),
                )

    refresh_subsets = partial(
        loads.derive_subsets, warehouse, calendar=calendar, is_stored=True
    )
    run_concurrently(
        warehouse.spark, *(partial(refresh_subsets, family) for family in families)
    )


def compute_snapshot_sizes(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Count rows and entities per date in the seven tables, both marts and ``logs_as_of(as_of_date)``."""
    tables = [
        family.table(warehouse, grain)
        for family in (PIT, SNOPIT)
        for grain in ("daily", *family.grains)
    ]
    dfs_by_name = {table.name: table.read() for table in tables} | _open_marts(
        warehouse
    ).objects(as_of_date)
    dfs_by_name["logs_as_of"] = dfs_by_name["logs_as_of"].withColumnRenamed(
        "as_of", "snapshotdate"
    )
    stored_dates = Schedule(
        PIT.table(warehouse).partitions() | SNOPIT.table(warehouse).partitions()
    )
    return compute_sizes_by_date(dfs_by_name, "object_name", stored_dates)


def _open_marts(warehouse: Warehouse) -> Marts:
    return Marts(
        warehouse, *(warehouse.batches(name).qualified_name for name in LOG_TABLES)
    )
