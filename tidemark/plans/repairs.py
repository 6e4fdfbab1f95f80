"""Repair stored snapshots, rewriting only the affected date partitions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import to_aliased_columns
from tidemark.model import ACCOUNT, EntitySpec, IntegrityError
from tidemark.operators import layout, snapshots
from tidemark.operators.audits import has_hash_key_mismatch
from tidemark.operators.periods import filter_by_dates
from tidemark.session import collect_bounded
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import SnapshotTable

logger = logging.getLogger(__name__)


def deduplicate(table: SnapshotTable) -> DataFrame:
    """Keep each row once. Returns the distinct rows with the ``copy_count`` that they had."""
    df = table.read()
    distinct_df = materialize(
        df.groupBy(*df.columns).agg(*to_aliased_columns(copy_count="count(*)")),
        "copies",
    )
    removed_by_date = _aggregate_by_date(
        distinct_df.filter("copy_count > 1"), "sum(copy_count - 1)"
    )
    if removed_by_date:
        table.overwrite(
            layout.repartition_by_date(
                filter_by_dates(distinct_df, removed_by_date).drop("copy_count")
            )
        )
    _log_counts(table, "repeated rows removed", removed_by_date)
    return distinct_df


def rekey(table: SnapshotTable, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Recompute hash keys from business keys and return the old and new keys of changed rows.

    The changes are also saved to ``<table>_rekeyed``, since the old keys would otherwise be lost.
    """
    changes_df = (
        table.read()
        .groupBy("snapshotdate", spec.business_key, spec.hash_key)
        .count()
        .filter(has_hash_key_mismatch(spec))
        .selectExpr(
            "snapshotdate",
            spec.business_key,
            f"{spec.hash_key} AS old_hashkey",
            f"{hash_key(spec.business_key)} AS new_hashkey",
            "count AS record_count",
        )
    )
    audit_table = table.warehouse.batches(f"{table.name}_rekeyed")
    changes_df = audit_table.rows([audit_table.append(changes_df)])
    rekeyed_by_date = _aggregate_by_date(changes_df, "sum(record_count)")
    if rekeyed_by_date:
        table.overwrite(snapshots.with_hash_key(table.read(rekeyed_by_date), spec))
        if table.read(rekeyed_by_date).filter(has_hash_key_mismatch(spec)).count():
            raise IntegrityError(f"{table.name} still holds wrong hash keys")
    _log_counts(table, "rows rekeyed", rekeyed_by_date)
    return changes_df


def resequence(table: SnapshotTable, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Renumber each entity's rows 1..n in load order; return all rows with their old numbers."""
    if "sequence_number" not in table.read().columns:
        raise ValueError(f"{table.name} has no ordinals to renumber")
    renumbered_df = materialize(
        snapshots.resequence_snopit(table.read(), spec), "ordinals"
    )
    changed_by_date = _aggregate_by_date(
        renumbered_df.filter("NOT sequence_number <=> old_sequence_number"), "count(*)"
    )
    if changed_by_date:
        table.overwrite(
            layout.repartition_by_date(
                filter_by_dates(renumbered_df, changed_by_date).drop(
                    "old_sequence_number"
                )
            )
        )
        is_dense = """min(sequence_number) = 1 AND max(sequence_number) = count(*)
                   AND count(DISTINCT sequence_number) = count(*)"""
        entities_df = (
            table.read(changed_by_date)
            .groupBy("snapshotdate", spec.hash_key)
            .agg(*to_aliased_columns(dense=is_dense))
        )
        if entities_df.filter("NOT dense").count():
            raise IntegrityError(
                f"{table.name} still has gaps or repeats in its ordinals"
            )
    _log_counts(table, "rows renumbered", changed_by_date)
    return renumbered_df


def _aggregate_by_date(df: DataFrame, agg_expr: str) -> dict[date | None, int]:
    return dict(
        collect_bounded(
            df.groupBy("snapshotdate").agg(*to_aliased_columns(total=agg_expr))
        )
    )


def _log_counts(
    table: SnapshotTable, description: str, counts: dict[date | None, int]
) -> None:
    for day in sorted(counts, key=str):
        logger.info("%s, snapshot %s: %d %s", table.name, day, counts[day], description)
