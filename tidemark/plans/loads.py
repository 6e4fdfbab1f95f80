"""Load full snapshots into a daily table and refresh the tables derived from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row

from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators import layout, snapshots, summaries
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.plans import journal
from tidemark.plans.quarantine import RowValidator, get_quarantine_table
from tidemark.session import run_concurrently
from tidemark.sources import schemas
from tidemark.sources.warehouse import SnapshotTable, Warehouse

logger = logging.getLogger(__name__)

CALENDAR_TABLE = "as_of_date"


@dataclass(frozen=True)
class TableFamily:
    """A daily snapshot table, ``<name>_daily``, and its derived ``<name>_<grain>`` tables."""

    name: str
    schema: schemas.TableSchema
    grains: tuple[str, ...]
    spec: EntitySpec = ACCOUNT

    @property
    def numbered(self) -> bool:
        return "sequence_number" in self.schema.names

    @property
    def gate(self) -> RowValidator:
        """Validator that rejects log rows whose pointer columns violate the table schema.

        Payload columns are not stored, so they are not validated.
        """
        pointer_columns = (
            self.spec.business_key,
            self.spec.row_id,
            self.spec.load_time,
        )
        return RowValidator(self.schema.violated(*pointer_columns), "does_not_fit")

    def table(self, warehouse: Warehouse, grain: str = "daily") -> SnapshotTable:
        return warehouse.snapshots(f"{self.name}_{grain}")

    def snapshot(self, log: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for a run on ``day``."""
        df = snapshots.snapshot(self.gate.accepted(log), day, self.numbered, self.spec)
        return self.schema.enforce(df)

    def past_snapshots(self, log: DataFrame, dates: Schedule) -> DataFrame:
        """Build a snapshot as of the end of each day in ``dates``."""
        df = snapshots.past_snapshots(
            self.gate.accepted(log), dates, self.numbered, self.spec
        )
        return self.schema.enforce(df)


PIT = TableFamily("pit", schemas.PIT, ("weekly", "monthly", "current"))
SNOPIT = TableFamily("snopit", schemas.SNOPIT, ("weekly", "current"))
SLIM_PIT = TableFamily("pit_slim", schemas.SLIM_PIT, ("weekly",))
SLIM_SNOPIT = TableFamily("snopit_slim", schemas.SLIM_SNOPIT, ())


@dataclass(frozen=True)
class LoadReport:
    """Daily table totals after a load and, for a SNOPIT, its ten largest entities."""

    run_date: date
    summary: Row
    top_entities: list[Row]


def utc_today() -> date:
    return datetime.now(UTC).date()


def adopt(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> list[SnapshotTable]:
    """Copy external snapshot tables into the warehouse, partitioned by date."""
    targets = [warehouse.snapshots(name) for name in tables]
    run_concurrently(
        warehouse.spark,
        *(
            partial(target.replace, layout.repartition_by_date(tables[target.name]))
            for target in targets
        ),
    )
    return targets


def store_calendar(warehouse: Warehouse, calendar: Calendar) -> None:
    """Persist the calendar used to derive the warehouse's weekly and monthly tables."""
    warehouse.batches(CALENDAR_TABLE).replace(calendar.dimension(warehouse.spark))


def read_calendar(warehouse: Warehouse) -> Calendar | None:
    table = warehouse.batches(CALENDAR_TABLE)
    if not table.partitions():
        return None
    return Calendar.between(
        *table.read().selectExpr("min(as_of)", "max(as_of)").first()
    )


def append_snapshot(
    warehouse: Warehouse,
    family: TableFamily,
    log: DataFrame,
    day: date,
    write_id: str | None = None,
    rejected_df: DataFrame | None = None,
) -> DataFrame:
    """Append one pointer per valid log row to the daily table and quarantine the invalid rows.

    Returns the quarantined rows as stored. Pass them as ``rejected_df`` when loading another family
    with the same validator to avoid an extra scan of the same log.
    """
    daily_table = family.table(warehouse)
    quarantine_table = get_quarantine_table(warehouse, daily_table.name)
    if rejected_df is None:
        rejected_df = family.gate.rejected(log)
    # Write the quarantine first and replace it per date, so that an interrupted run cannot lose or
    # duplicate rejected rows.
    batch_id = quarantine_table.append(rejected_df, f"run_{day}")
    daily_table.append(family.snapshot(log, day), day, write_id)
    return quarantine_table.rows([batch_id])


def derive_subsets(
    warehouse: Warehouse,
    family: TableFamily,
    calendar: Calendar,
    is_stored: bool = False,
) -> None:
    """Sync the family's weekly, monthly and current tables with its daily table.

    Dates come from the warehouse's stored calendar, falling back to ``calendar``. Set ``is_stored``
    to skip the lookup when ``calendar`` is already the stored one. A date is copied only if its
    daily partition was written after the last copy.
    """
    if not is_stored:
        calendar = read_calendar(warehouse) or calendar
    daily_table = family.table(warehouse)
    daily_table.settle()
    daily_dates = Schedule(daily_table.partitions())
    schedules = calendar.grains | {"current": daily_dates.dates[-1:]}
    for latest_date in schedules["current"]:
        if not calendar.start <= latest_date <= calendar.end:
            logger.warning(
                "%s: %s lies outside %s", daily_table.name, latest_date, calendar
            )

    def sync_grain(grain: str) -> None:
        table = family.table(warehouse, grain)
        expected_dates = set(schedules[grain]).intersection(daily_dates)
        table.settle()
        existing_dates = table.partitions()
        target_ids, source_ids = (
            t.write_ids(expected_dates & existing_dates) for t in (table, daily_table)
        )
        synced_dates = {
            day
            for day in target_ids.keys() & source_ids.keys()
            if target_ids[day] > source_ids[day]
        }
        if not (table.exists() and expected_dates == existing_dates == synced_dates):
            table.overwrite(
                daily_table.read(expected_dates - synced_dates),
                covering=existing_dates - synced_dates,
            )

    run_concurrently(
        warehouse.spark, *(partial(sync_grain, grain) for grain in family.grains)
    )


def run_daily_load(
    warehouse: Warehouse,
    family: TableFamily,
    log: DataFrame,
    calendar: Calendar,
    run_date: date | None = None,
) -> LoadReport:
    """Append the snapshot for ``run_date`` (today by default) and refresh the derived tables.

    A run interrupted after writing its rows is completed without writing them again. Rerunning a
    completed date appends duplicates; use ``refresh_snapshots`` for an idempotent load.
    """
    run_date = run_date or utc_today()
    daily_table = family.table(warehouse)
    daily_table.settle()
    last_write_id = daily_table.write_ids([run_date]).get(run_date)
    if not (
        last_write_id and journal.complete_interrupted_attempt(warehouse, last_write_id)
    ):
        with journal.attempt(warehouse, daily_table.name, run_date) as attempt_id:
            append_snapshot(warehouse, family, log, run_date, attempt_id)

    daily_df = daily_table.read()
    _, summary, top_entities = run_concurrently(
        warehouse.spark,
        lambda: derive_subsets(warehouse, family, calendar),
        summaries.summarize_snapshots(daily_df, family.spec).first,
        (
            summaries.top_entities(daily_df, spec=family.spec).collect
            if family.numbered
            else list
        ),
    )
    logger.info(
        "%s after the load of %s: %s", daily_table.name, run_date, summary.asDict()
    )
    for key, row_count, min_seq, max_seq in top_entities:
        logger.info(
            "entity %s: %d rows, ordinals %d to %d",
            key and key.hex(),
            row_count,
            min_seq,
            max_seq,
        )
    return LoadReport(run_date, summary, top_entities)


def reset_daily_table(warehouse: Warehouse, family: TableFamily) -> SnapshotTable:
    """Create or replace the daily table and truncate its quarantine table."""
    daily_table = family.table(warehouse)
    daily_table.create_or_replace(family.schema.ddl)
    quarantine_table = get_quarantine_table(warehouse, daily_table.name)
    quarantine_table.drop(quarantine_table.partitions())
    logger.info("%s: %s", daily_table.name, family.schema.describe())
    return daily_table


def rebuild_family(
    warehouse: Warehouse,
    family: TableFamily,
    log: DataFrame,
    calendar: Calendar,
    run_date: date,
) -> SnapshotTable:
    """Rebuild a family from scratch with a single snapshot and return its daily table."""
    daily_table = reset_daily_table(warehouse, family)
    append_snapshot(warehouse, family, log, run_date)
    derive_subsets(warehouse, family, calendar)
    return daily_table
