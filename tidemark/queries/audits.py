"""Data quality and reconciliation queries for the stored snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audits, reconcile, summaries
from tidemark.plans.verification import build_verification_report
from tidemark.queries.common import CALENDAR, format_for_display
from tidemark.sources import schemas
from tidemark.sources.inputs import LOG_TABLES, Inputs
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def verification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the calendar, both daily tables, both marts, duplicates and gaps in one row."""
    inputs = Inputs(spark, folder)
    pit_df, snopit_df = inputs.daily_tables().values()
    return build_verification_report(
        Warehouse(spark), CALENDAR.dimension(spark), pit_df, snopit_df, inputs.logs()
    )


def table_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and violations per schema column in both daily tables and their source log."""
    inputs = Inputs(spark, folder)
    expected_schemas = {
        "game_logs": schemas.PIT,
        "pit_daily": schemas.PIT,
        "snopit_daily": schemas.SNOPIT,
    }
    profiles = {}
    for table_name, schema in expected_schemas.items():
        logger.info("checking %s against: %s", table_name, schema.describe())
        profiles[table_name] = schema.profile(inputs.read_as_stored(table_name))
    return summaries.union_with_label(profiles, "checked_table")


def pit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily PIT's row count, entity count and date range."""
    return summaries.summarize_with_prefix(
        Inputs(spark, folder).read("pit_daily"), "pit"
    )


def snopit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily SNOPIT's row count, entity count, ordinal range and date range."""
    return summaries.summarize_with_prefix(
        Inputs(spark, folder).read("snopit_daily"), "snopit"
    )


def sequence_top_entities(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` entities by SNOPIT row count, with their ordinal ranges."""
    return format_for_display(
        summaries.top_entities(Inputs(spark, folder).read("snopit_daily"), count)
    )


def pit_entity_history(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Return the PIT pointers for hex ``key`` (default: the lowest key), sorted by load time."""
    return _get_readable_history(Inputs(spark, folder).read("pit_daily"), key)


def snopit_entity_history(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Return the SNOPIT pointers for hex ``key`` (default: the lowest key), sorted by ordinal."""
    return _get_readable_history(Inputs(spark, folder).read("snopit_daily"), key)


def duplicate_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (entity, load time) PIT rows across all snapshots, largest group first."""
    return format_for_display(
        audits.duplicate_versions(Inputs(spark, folder).read("pit_daily"))
    )


def duplicate_versions_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Find ambiguous pointers within each snapshot and their cause: ties or duplicate rows."""
    return format_for_display(
        audits.find_ambiguous_pointers(Inputs(spark, folder).read("pit_daily"))
    )


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each entity's ordinals that are missing from all SNOPIT snapshots, largest gap first."""
    return format_for_display(
        audits.sequence_gaps(Inputs(spark, folder).read("snopit_daily"))
    )


def sequence_gaps_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Find each entity's missing ordinals per snapshot, even if another snapshot has them."""
    snopit_df = Inputs(spark, folder).read("snopit_daily")
    return format_for_display(audits.sequence_gaps(snopit_df, per_snapshot=True))


def sequence_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the entities in each snapshot whose ordinals are not 1..n in load order."""
    return format_for_display(
        audits.find_invalid_sequences(Inputs(spark, folder).read("snopit_daily"))
    )


def hash_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that hash keys are computed consistently across the tables that store them."""
    tables = Inputs(spark, folder).by_name(
        "pit_daily", "snopit_daily", "sat_network", "sat_login"
    )
    return audits.check_hash_consistency(tables)


def pit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, stale, future and dangling pointers per PIT snapshot vs. the current log."""
    inputs = Inputs(spark, folder)
    return audits.check_pointer_consistency(
        inputs.read("pit_daily"), inputs.read("game_logs")
    )


def ordinal_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ordinals in each snapshot that now resolve to a different log row."""
    inputs = Inputs(spark, folder)
    return audits.check_ordinal_drift(
        inputs.read("snopit_daily"), inputs.read("game_logs")
    )


def mart_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pointers that the PIT mart's joins would duplicate or drop."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        audits.find_lost_or_duplicated_pointers(inputs.read("pit_daily"), inputs.logs())
    )


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find the calendar date ranges that each daily table does not cover."""
    return audits.find_coverage_gaps(Inputs(spark, folder).daily_tables(), CALENDAR)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the log and both daily tables, which match after a single run."""
    inputs = Inputs(spark, folder)
    pit_df, snopit_df = inputs.daily_tables().values()
    return reconcile.count_table_rows(
        source=inputs.read("game_logs"), pit=pit_df, snopit=snopit_df
    )


def reconcile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts and pointers across the log, PIT and SNOPIT for each snapshot date."""
    inputs = Inputs(spark, folder)
    return reconcile.compare_snapshots(
        inputs.read("game_logs"), *inputs.daily_tables().values()
    )


def reconcile_log_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rows that differ between the log and its copy."""
    log_df, copy_df = Inputs(spark, folder).by_name(*LOG_TABLES).values()
    return reconcile.compare_logs(log_df, copy_df, schemas.PAYLOAD.names)


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the snapshots and entities whose row counts differ between the two marts."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        reconcile.compare_marts(*inputs.daily_tables().values(), inputs.logs())
    )


def snapshot_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pointers added and removed between consecutive PIT snapshots."""
    return format_for_display(
        reconcile.build_change_feed(Inputs(spark, folder).read("pit_daily"))
    )


def pointer_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each PIT pointer with the ranges of consecutive snapshots that contain it."""
    return format_for_display(
        reconcile.compute_pointer_lifetimes(Inputs(spark, folder).read("pit_daily"))
    )


def stale_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the PIT snapshots that are missing backdated inbox rows and need rebuilding."""
    inputs = Inputs(spark, folder)
    return reconcile.find_stale_snapshots(
        inputs.read("pit_daily"), inputs.read("log_inbox")
    )


def _get_readable_history(snapshots_df: DataFrame, key: str | None) -> DataFrame:
    key_bytes = None if key is None else bytes.fromhex(key)
    return format_for_display(summaries.get_entity_history(snapshots_df, key_bytes))
