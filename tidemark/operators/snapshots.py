"""Full snapshots, with one pointer per log row and snapshot date.

For one pointer per entity, to the version active on the date, see :mod:`tidemark.operators.asof`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint, hash_key
from tidemark.functions.sql import literal
from tidemark.functions.times import truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators.calendar import Schedule
from tidemark.operators.numbering import nulls_last, add_sequence_numbers
from tidemark.session import get_shuffle_partitions

_DATES_PER_TASK = 5
_MAX_DATE_SPLITS = 32


def with_hash_key(df: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Add the hash of the business key as the first column, replacing any existing hash key."""
    other_cols = [name for name in df.columns if name != spec.hash_key]
    return df.selectExpr(
        f"{hash_key(spec.business_key)} AS {spec.hash_key}", *other_cols
    )


def select_log_versions(
    log: DataFrame, payload_cols: Sequence[str] = (), spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Select the business key, row id, load time truncated to seconds and ``payload_cols``."""
    load_time = f"{truncate_to_second(spec.load_time)} AS {spec.load_time}"
    return log.selectExpr(spec.business_key, spec.row_id, load_time, *payload_cols)


def get_load_order(spec: EntitySpec = ACCOUNT) -> list[str]:
    """Return the sort keys for an entity's versions: load time with nulls last, then row id."""
    return [*nulls_last(spec.load_time), spec.row_id]


def build_keyed_versions(
    log: DataFrame, payload_cols: Sequence[str] = (), spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return every log row with its hash key and its per-entity sequence number in load order.

    Remaining ties are broken by ``payload_cols`` from left to right. Rows with a null business key
    are numbered as one entity.
    """
    versions = select_log_versions(log, payload_cols, spec)
    return with_hash_key(
        add_sequence_numbers(versions, [spec.business_key], get_load_order(spec)), spec
    )


def build_pointers(
    log: DataFrame, numbered: bool, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build one pointer per log row, without a snapshot date: SNOPIT if ``numbered``, else PIT."""
    if numbered:
        return build_keyed_versions(log, spec=spec)
    return with_hash_key(select_log_versions(log, spec=spec), spec)


def snapshot(
    log: DataFrame,
    snapshot_date: date,
    numbered: bool = False,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return pointers to all log rows for ``snapshot_date``, regardless of their load time."""
    return build_pointers(log, numbered, spec).selectExpr(
        "*", f"{literal(snapshot_date)} AS snapshotdate"
    )


def past_snapshots(
    log: DataFrame,
    schedule: Schedule,
    numbered: bool = False,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Backfill each scheduled date's snapshot with pointers to the rows loaded by end of that day.

    Snapshots are cumulative, so sequence numbers are computed once and reused for all dates.
    """
    pointers = build_pointers(
        log.filter(schedule.reaches(spec.load_time)), numbered, spec
    )
    slotted_df = pointers.selectExpr(
        "*", f"{schedule.first_slot(spec.load_time)} AS _slot"
    )
    # Repartition by chunk of dates so that no task has to explode its rows across all dates.
    chunk_size = max(_DATES_PER_TASK, math.ceil(len(schedule) / _MAX_DATE_SPLITS))
    if len(schedule) <= chunk_size:
        dates = schedule.dates_from("_slot")
    else:
        last_chunk = (len(schedule) - 1) // chunk_size
        num_partitions = get_shuffle_partitions(log.sparkSession)
        salt_hash = fingerprint(*pointers.columns, "spark_partition_id()")
        slotted_df = slotted_df.selectExpr(
            "*",
            f"pmod({salt_hash}, {math.ceil(num_partitions / (last_chunk + 1))}) AS _part",
            f"explode(sequence(int(_slot DIV {chunk_size}), {last_chunk})) AS _share",
        ).repartition(num_partitions, "_share", "_part")
        chunk_start = f"_share * {chunk_size}"
        dates = schedule.dates_from(
            f"greatest(_slot, {chunk_start})", until=f"{chunk_start} + {chunk_size}"
        )
    return slotted_df.selectExpr(*pointers.columns, f"explode({dates}) AS snapshotdate")


def resequence_snopit(snopit: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Reassign consecutive sequence numbers in load order per snapshot and entity.

    The previous values are kept in ``old_sequence_number``.
    """
    renamed_df = snopit.withColumnRenamed("sequence_number", "old_sequence_number")
    sort_keys = [*get_load_order(spec), "old_sequence_number", spec.business_key]
    return add_sequence_numbers(renamed_df, ["snapshotdate", spec.hash_key], sort_keys)
