"""Load the tables that snapshots reference: the log, its keyed satellites and the hub."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import literal, union_by_name
from tidemark.functions.times import to_utc_date
from tidemark.model import ACCOUNT, EntitySpec, IntegrityError, Satellite
from tidemark.operators import deliveries, layout, snapshots, timelines
from tidemark.operators.joins import salted_join
from tidemark.plans.quarantine import (
    RowValidator,
    get_quarantine_table,
    quarantine_rows,
)
from tidemark.session import collect_bounded, run_concurrently
from tidemark.sources.json_lines import parse_lines
from tidemark.sources.schemas import LANDED_LINES, LOG
from tidemark.sources.warehouse import BatchTable, new_batch_id


def ingest_lines(
    log: BatchTable, lines_df: DataFrame, delivery_id: str | None = None
) -> str:
    """Append valid lines to the log and quarantine invalid ones with their raw text and a reason.

    Reusing a ``delivery_id`` overwrites that delivery. Returns the delivery ID.
    """
    delivery_id = delivery_id or new_batch_id()
    parsed_df = parse_lines(lines_df).persist()
    valid_df = parsed_df.filter("line_status = 'loaded'").selectExpr(*LOG.names)
    rejected_df = parsed_df.filter("line_status != 'loaded'").selectExpr(
        *LANDED_LINES.names, "line_status AS reason"
    )
    try:
        run_concurrently(
            log.spark,
            lambda: log.append(valid_df, delivery_id),
            lambda: get_quarantine_table(log.warehouse, log.name).append(
                rejected_df, delivery_id
            ),
        )
    finally:
        parsed_df.unpersist()
    return delivery_id


def adopt_log(
    log: BatchTable, rows: DataFrame, period: str = "month", spec: EntitySpec = ACCOUNT
) -> None:
    """Import a log, partitioned by load 'week' or 'month' to limit how much a merge rewrites."""
    period_start = f"string(trunc({to_utc_date(spec.load_time)}, {literal(period)}))"
    batched_df = rows.selectExpr(
        "*", f"concat('loaded_', nvl({period_start}, 'never')) AS batch_id"
    )
    log.overwrite(layout.repartition_by_date(batched_df, "batch_id"))


def get_changes_table(log: BatchTable) -> BatchTable:
    """Return the table of rows upserted into the log, with one batch per merge."""
    return log.warehouse.batches(f"{log.name}_changes")


def merge_delivery(
    log: BatchTable,
    delivery_df: DataFrame,
    payload_columns: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Upsert a delivery into the log and return the full log with each row's ``merge_action``.

    The rows to upsert are first written to ``<log>_changes``, so applying them is idempotent.
    Any interrupted merge is completed before the next one reads the log.
    """
    changes_table = get_changes_table(log)
    commits_table = log.warehouse.batches(f"{log.name}_merges")

    def apply_and_commit(batch_id: str) -> None:
        _apply_changes(log, changes_table.read([batch_id]), spec)
        commits_table.append(log.spark.sql("SELECT now() AS finished_at"), batch_id)

    for table in (changes_table, log, commits_table):
        table.settle()
    for pending_batch_id in sorted(
        changes_table.partitions() - commits_table.partitions()
    ):
        apply_and_commit(pending_batch_id)

    validator = RowValidator.requiring(spec.business_key, spec.row_id, spec.load_time)
    quarantine_table = get_quarantine_table(log.warehouse, f"{log.name}_merge")
    upserts_df = deliveries.select_lines_to_upsert(
        log.read(), validator.accepted(delivery_df), payload_columns, spec
    )
    batch_id, _ = run_concurrently(
        log.spark,
        lambda: changes_table.append(upserts_df),
        lambda: quarantine_rows(quarantine_table, validator.rejected(delivery_df)),
    )
    apply_and_commit(batch_id)

    merge_keys = [spec.business_key, spec.row_id]
    unchanged_df = log.rows(log.partitions() - {batch_id}).selectExpr(
        "*", "'kept' AS merge_action"
    )
    actions_df = changes_table.read([batch_id]).select(*merge_keys, "merge_action")
    return union_by_name(
        [unchanged_df, log.rows([batch_id]).join(actions_df, merge_keys)]
    )


def _apply_changes(log: BatchTable, changes_df: DataFrame, spec: EntitySpec) -> None:
    """Write the changes as a log batch and remove the rows they supersede from other batches."""
    merge_keys = [spec.business_key, spec.row_id]
    updated_keys_df = changes_df.filter("merge_action = 'updated'").select(merge_keys)
    affected_batches_df = changes_df.selectExpr("explode(replaces)").distinct()
    affected_batch_ids = [
        batch_id for (batch_id,) in collect_bounded(affected_batches_df)
    ]
    unchanged_df = salted_join(
        log.read(affected_batch_ids), updated_keys_df, merge_keys, "left_anti"
    )
    log.overwrite(
        union_by_name([unchanged_df, changes_df.drop("merge_action", "replaces")]),
        affected_batch_ids,
    )


def load_hub(
    hub: BatchTable, sources: Mapping[str, DataFrame], spec: EntitySpec = ACCOUNT
) -> None:
    """Update the hub from ``sources``, retaining entities that are no longer in any source."""
    hub.replace(
        deliveries.build_hub_entries(
            sources, hub.rows() if hub.exists() else None, spec
        )
    )
    if hub.rows().groupBy(spec.hash_key).count().filter("count > 1").count():
        raise IntegrityError(f"different business keys share a hash key in {hub.name}")


def load_keyed_satellite(
    satellite: BatchTable,
    log: DataFrame,
    payload_columns: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> None:
    """Overwrite ``satellite`` with the log, precomputing hash keys and ordinals for readers."""
    validator = RowValidator.requiring(spec.business_key)
    run_concurrently(
        satellite.spark,
        lambda: satellite.replace(
            snapshots.build_keyed_versions(
                validator.accepted(log), payload_columns, spec
            )
        ),
        lambda: get_quarantine_table(satellite.warehouse, satellite.name).replace(
            validator.rejected(log)
        ),
    )


def append_new_versions(
    satellite: BatchTable,
    delivery_df: DataFrame,
    payload_columns: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Append and return the delivered versions that are not yet in a keyed satellite.

    The batch is written atomically, so each version is added exactly once across reruns.
    """
    validator = RowValidator.requiring(spec.business_key, spec.load_time)
    quarantine_table = get_quarantine_table(satellite.warehouse, satellite.name)
    existing = Satellite(satellite.name, satellite.rows(), tuple(payload_columns))
    batch_id, _ = run_concurrently(
        satellite.spark,
        lambda: satellite.append(
            deliveries.get_new_versions(existing, validator.accepted(delivery_df), spec)
        ),
        lambda: quarantine_rows(quarantine_table, validator.rejected(delivery_df)),
    )
    return satellite.rows([batch_id])


def compact_satellite(
    target: BatchTable, source: Satellite, spec: EntitySpec = ACCOUNT
) -> None:
    """Overwrite ``target`` with the versions of ``source`` whose payload changed.

    Versions with a null load time are quarantined first, so ``source`` may be ``target`` itself.
    """
    null_load_time_df = RowValidator.requiring(spec.load_time).rejected(source.rows)
    quarantine_rows(
        target.warehouse.batches(f"{target.name}_undated"), null_load_time_df
    )
    comparison_columns = (
        spec.hash_key,
        "sequence_number",
        spec.load_time,
        *source.payload,
    )
    passthrough_columns = [
        name for name in source.rows.columns if name not in comparison_columns
    ]
    target.replace(
        timelines.drop_unchanged_versions(source, passthrough_columns, spec).select(
            source.rows.columns
        )
    )
