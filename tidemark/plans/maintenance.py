"""Daily table maintenance: refresh, retention, clustering and auditing."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.sql import (
    is_in,
    literal,
    create_literal_df,
    to_aliased_columns,
    union_by_name,
)
from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators import layout, sketches
from tidemark.operators.calendar import Schedule
from tidemark.operators.periods import RetentionPolicy
from tidemark.operators.summaries import get_refresh_status
from tidemark.plans import journal
from tidemark.plans.loads import TableFamily
from tidemark.session import collect_bounded
from tidemark.sources.warehouse import SnapshotTable, Warehouse

logger = logging.getLogger(__name__)


def refresh_snapshots(
    warehouse: Warehouse,
    family: TableFamily,
    log: DataFrame,
    scheduled: Iterable[date],
    requested: Iterable[date] = (),
    attempt_id: str | None = None,
) -> set[date]:
    """Build the missing ``scheduled`` dates and rebuild the ``requested`` ones.

    Each snapshot reflects the log as of the end of its day. Other dates are untouched, so this is
    idempotent and can be used for backfills. Returns the dates that were missing.
    """
    daily_table = family.table(warehouse)
    requested = set(requested)
    missing_dates = set(scheduled) - requested - daily_table.partitions()
    if missing_dates or requested:
        with journal.attempt(
            warehouse,
            daily_table.name,
            *missing_dates,
            rebuilt=requested,
            attempt_id=attempt_id,
        ):
            daily_table.overwrite(
                family.past_snapshots(log, Schedule(missing_dates | requested)),
                requested,
            )
    logger.info(
        "%s: %d dates built, %d rebuilt",
        daily_table.name,
        len(missing_dates),
        len(requested),
    )
    return missing_dates


def apply_retention(
    table: SnapshotTable, policy: RetentionPolicy, today: date
) -> DataFrame:
    """Drop expired snapshot partitions and return each date's retention tier and row counts."""
    tiers_df = (
        table.read()
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                tier=policy.tier("snapshotdate", today), rows_before="count(*)"
            )
        )
    )
    tier_rows = collect_bounded(tiers_df)
    expired_dates = [row.snapshotdate for row in tier_rows if row.tier == "expired"]
    table.drop(expired_dates)
    logger.info(
        "%s: %d of %d snapshots expired", table.name, len(expired_dates), len(tier_rows)
    )

    counts_after_df = table.read().groupBy("snapshotdate").count()
    return (
        union_by_name(
            [
                create_literal_df(table.spark, tier_rows, **dict(tiers_df.dtypes)),
                counts_after_df,
            ]
        )
        .groupBy(*to_aliased_columns(target_table=literal(table.name)), "snapshotdate")
        .agg(
            *to_aliased_columns(
                tier="max(tier)",
                rows_before="max(rows_before)",
                rows_after="coalesce(sum(count), 0)",
            )
        )
    )


def list_retired_folders(warehouse: Warehouse) -> DataFrame:
    """List the folders of expired or replaced rows and their sizes, for the owner to purge."""
    folders = [
        (table.name, *item)
        for table in warehouse.tables()
        for item in table.retired().items()
    ]
    column_types = {"target_table": "string", "folder": "string", "bytes": "bigint"}
    return create_literal_df(warehouse.spark, folders, **column_types)


def write_clustered(
    table: SnapshotTable, rows: DataFrame, spec: EntitySpec = ACCOUNT
) -> None:
    """Replace ``table`` with ``rows`` sorted by date, hash key and sequence number (or load time).

    ``rows`` may be read from the table being replaced.
    """
    version_column = (
        "sequence_number" if "sequence_number" in rows.columns else spec.load_time
    )
    table.replace(
        layout.cluster_by_date_and_keys(rows, [spec.hash_key, version_column])
    )


def audit_refreshes(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], runs_df: DataFrame
) -> DataFrame:
    """Append the tables' current refresh status to ``refresh_audit`` and return the new entries."""
    audit_table = warehouse.batches("refresh_audit")
    batch_id = audit_table.append(
        get_refresh_status(tables, runs_df).selectExpr("*", "now() AS audited_at")
    )
    return audit_table.rows([batch_id])


def store_sketches(
    warehouse: Warehouse, table_name: str, pit_df: DataFrame
) -> DataFrame:
    """Upsert the sketches for the dates in ``pit_df`` and return all stored sketches."""
    table = warehouse.batches(table_name)
    sketches_df = sketches.build_snapshot_sketches(pit_df)
    if table.exists():
        is_refreshed = is_in("snapshotdate", Schedule.stored_in(pit_df))
        sketches_df = union_by_name(
            [sketches_df, table.rows().filter(f"NOT {is_refreshed}")]
        )
    table.replace(sketches_df)
    return table.rows()
