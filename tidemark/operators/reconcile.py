"""Reconciliation between related tables, and diffs between a table's snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import to_aliased_columns, union_by_name
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.asof import count_loaded_by_date
from tidemark.operators.calendar import Schedule
from tidemark.operators.joins import salted_join
from tidemark.operators.mart_sizes import (
    select_with_join_key,
    find_resolvable_ordinals,
    count_rows_per_key,
    build_weighted_mart,
)
from tidemark.operators.snapshots import select_log_versions
from tidemark.operators.summaries import combine_summaries

# Number of snapshots tracked in each 64-bit word of the presence bitmap.
_SLOTS_PER_WORD = 62


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with a ``<name>_count`` column for each table."""
    return combine_summaries(
        [df.selectExpr(f"count(*) AS {name}_count") for name, df in tables.items()]
    )


def compare_snapshots(
    log: DataFrame, pit: DataFrame, snopit: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Count each table's rows, and the pointers only in PIT or only in SNOPIT, per snapshot date."""
    pointer_cols = [
        "snapshotdate",
        spec.hash_key,
        spec.business_key,
        spec.row_id,
        spec.load_time,
    ]
    schedule = Schedule.stored_in(union_by_name([pit, snopit]))
    pointer_counts = count_rows_per_key(
        pointer_cols, in_pit=pit, in_snopit=snopit
    ).filter("snapshotdate IS NOT NULL")
    count_exprs = {
        "source_count": "loaded",
        "pit_count": "in_pit",
        "snopit_count": "in_snopit",
        "only_in_pit": "greatest(in_pit - in_snopit, 0)",
        "only_in_snopit": "greatest(in_snopit - in_pit, 0)",
    }
    return (
        union_by_name(
            [
                pointer_counts,
                count_loaded_by_date(log, spec.load_time, schedule, into="loaded"),
            ]
        )
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"coalesce(sum({expr}), 0)"
                    for name, expr in count_exprs.items()
                }
            )
        )
    )


def compare_logs(
    log: DataFrame,
    log_copy: DataFrame,
    payload_cols: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return records that are in only one log, or differ in 'content' or duplicate count ('repeats')."""
    key_cols = [spec.business_key, spec.row_id]
    version_counts = count_rows_per_key(
        [*key_cols, spec.load_time, *payload_cols],
        in_log=select_log_versions(log, payload_cols, spec),
        in_copy=select_log_versions(log_copy, payload_cols, spec),
    )
    mismatch = """CASE WHEN sum(in_copy) = 0 THEN 'only_in_log'
                       WHEN sum(in_log) = 0 THEN 'only_in_copy'
                       WHEN min(least(in_log, in_copy)) = 0 THEN 'content'
                       WHEN bool_or(in_log != in_copy) THEN 'repeats' END"""
    return (
        version_counts.groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                log_rows="sum(in_log)", copy_rows="sum(in_copy)", mismatch=mismatch
            )
        )
        .filter("mismatch IS NOT NULL")
    )


def compare_marts(
    pit: DataFrame,
    snopit: DataFrame,
    logs: Sequence[Satellite],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return the snapshot dates and entities whose row counts differ between the two marts."""
    keys = ["snapshotdate", spec.hash_key]
    pointers = pit.selectExpr(*keys, spec.business_key, spec.load_time)
    pit_mart = build_weighted_mart(pointers, [log.showing() for log in logs], spec)
    snopit_mart = find_resolvable_ordinals(snopit, logs, spec)
    combined_df = union_by_name(
        [
            pit_mart.selectExpr(*keys, "mart_rows AS by_time", "0L AS by_ordinal"),
            snopit_mart.selectExpr(*keys, "0L AS by_time", "1L AS by_ordinal"),
        ]
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            *to_aliased_columns(
                pit_mart_count="sum(by_time)", snopit_mart_count="sum(by_ordinal)"
            )
        )
        .filter("pit_mart_count != snopit_mart_count")
    )


def build_change_feed(pit: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Return the pointers 'added' and 'removed' between consecutive stored snapshots."""
    pointer_cols = [spec.business_key, spec.row_id, spec.load_time]
    schedule = Schedule.stored_in(pit)
    changes = _find_pointer_transitions(pit, pointer_cols, schedule).filter("slot > 0")
    return changes.selectExpr(
        f"get({schedule.array}, slot) AS snapshotdate",
        f"get({schedule.array}, slot - 1) AS previous_date",
        *pointer_cols,
        "if(enters, 'added', 'removed') AS pointer_change",
    )


def compute_pointer_lifetimes(pit: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Return one row per pointer and contiguous range of stored snapshots that contain it.

    The result encodes the pointers of every snapshot in roughly the size of a single snapshot.
    """
    pointer_cols = [spec.business_key, spec.row_id, spec.load_time]
    schedule = Schedule.stored_in(pit)
    window = f"PARTITION BY {', '.join(pointer_cols)} ORDER BY slot"
    exit_slot = f"lead(slot, 1, {len(schedule)}) OVER ({window})"
    intervals = _find_pointer_transitions(pit, pointer_cols, schedule).selectExpr(
        "*", f"{exit_slot} AS exit_slot"
    )
    return intervals.filter("enters").selectExpr(
        *pointer_cols,
        f"get({schedule.array}, slot) AS first_snapshotdate",
        f"get({schedule.array}, exit_slot - 1) AS last_snapshotdate",
        "bigint(exit_slot - slot) AS snapshot_count",
    )


def find_stale_snapshots(
    pit: DataFrame, batch_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return stored snapshots that are missing batch records loaded on or before their date.

    These are the dates to rebuild once the batch has been appended to the log.
    """
    pointer_cols = [spec.business_key, spec.load_time, spec.row_id]
    schedule = Schedule.stored_in(pit)
    backdated_df = batch_df.filter(schedule.reaches(spec.load_time))
    batch_pointers = select_with_join_key(backdated_df, [spec.row_id], spec)
    join_keys = [spec.business_key, spec.load_time]
    stored_pointers = salted_join(
        select_with_join_key(pit, [spec.row_id, "snapshotdate"], spec),
        batch_pointers.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    expected_dates = schedule.dates_from(schedule.first_slot(spec.load_time))
    return (
        union_by_name(
            [stored_pointers, batch_pointers.selectExpr("*", "true AS delivered")]
        )
        .groupBy(*pointer_cols)
        .agg(
            *to_aliased_columns(
                holders="collect_set(snapshotdate)", delivered="bool_or(delivered)"
            )
        )
        .filter("delivered")
        .selectExpr(
            f"explode(array_except({expected_dates}, holders)) AS snapshotdate",
            spec.business_key,
        )
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                missing_lines="count(*)",
                entity_count=f"count(DISTINCT {spec.business_key})",
            )
        )
    )


def _find_pointer_transitions(
    pit: DataFrame, pointer_cols: Sequence[str], schedule: Schedule
) -> DataFrame:
    """Return each ``slot`` at which a pointer is added (``enters`` is true) or removed.

    Presence is aggregated into a bitmap before the shuffle, which avoids shuffling near-identical
    snapshots separately or joining them pairwise. Bit 0 of each word duplicates the last snapshot
    of the previous word.
    """
    word_indices = (
        f"sequence(slot DIV {_SLOTS_PER_WORD}, (slot + 1) DIV {_SLOTS_PER_WORD})"
    )
    presence_bitmaps = (
        pit.filter("snapshotdate IS NOT NULL")
        .selectExpr(*pointer_cols, f"{schedule.slot_of('snapshotdate')} AS slot")
        .selectExpr("*", f"explode({word_indices}) AS word")
        .groupBy(*pointer_cols, "word")
        .agg(
            *to_aliased_columns(
                bits=f"bit_or(shiftleft(1L, int(slot + 1 - word * {_SLOTS_PER_WORD})))"
            )
        )
    )
    bit_positions = f"sequence(1, {max(min(len(schedule), _SLOTS_PER_WORD), 1)})"
    return (
        presence_bitmaps.selectExpr("*", f"explode({bit_positions}) AS position")
        .filter("getbit(bits, position) != getbit(bits, position - 1)")
        .selectExpr(
            *pointer_cols,
            f"int(word * {_SLOTS_PER_WORD} + position - 1) AS slot",
            "getbit(bits, position) = 1 AS enters",
        )
        .filter(f"slot < {len(schedule)}")
    )
