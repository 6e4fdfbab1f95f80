"""Streaming jobs that incrementally maintain tables from log rows and satellite versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import (
    all_not_null,
    literal,
    to_aliased_columns,
    union_by_name,
    struct,
)
from tidemark.functions.times import truncate_to_utc_hour, ntz_to_utc_timestamp
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators import asof
from tidemark.operators.calendar import Schedule
from tidemark.operators.deliveries import get_max_ordinals
from tidemark.operators.joins import many_to_many_join
from tidemark.operators.numbering import (
    collapse_duplicates,
    expand_duplicates,
    add_sequence_numbers,
)
from tidemark.operators.snapshots import select_log_versions, with_hash_key
from tidemark.plans.loads import PIT, TableFamily
from tidemark.plans.quarantine import RowValidator
from tidemark.sources.schemas import LOG
from tidemark.sources.warehouse import Warehouse, get_schema_ddl
from tidemark.streaming.sinks import (
    StreamJob,
    UpsertTable,
    create_append_job,
    format_batch_id,
    before,
    create_upsert_job,
    create_stream_writer,
)


def append_pointers(
    warehouse: Warehouse, log_df: DataFrame, run_date: date, family: TableFamily = PIT
) -> StreamJob:
    """Build a job that appends a pointer per log row to the family's table for ``run_date``."""
    daily_table = family.table(warehouse)
    name = f"{family.name}_live"
    daily_table.create_if_missing(family.schema.ddl)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            daily_table.extend(batch_df, run_date, format_batch_id(batch_id))

    writer = create_stream_writer(
        family.snapshot(log_df, run_date), warehouse, name
    ).foreachBatch(append_batch)
    job = StreamJob(warehouse.spark, [writer], daily_table.read)
    return _with_quarantine(job, family.gate.rejected(log_df), warehouse, name)


def track_current_state(
    warehouse: Warehouse,
    log_df: DataFrame,
    payload: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> StreamJob:
    """Build a job that maintains the latest record and the record count for each entity.

    Records are ordered by load time, with ties broken by row ID and then payload.
    """
    key = spec.business_key
    latest_expr = f"max({struct(spec.load_time, spec.row_id, *payload)})"
    state_df = (
        select_log_versions(
            log_df.filter(all_not_null(key, spec.load_time)), payload, spec
        )
        .groupBy(key)
        .agg(*to_aliased_columns(latest=latest_expr, record_count="count(*)"))
    )
    job = create_upsert_job(state_df, warehouse, "current_state", [key])
    latest_fields = [
        f"latest.{name}" for name in (spec.row_id, spec.load_time, *payload)
    ]
    columns = [
        f"{hash_key(key)} AS {spec.hash_key}",
        key,
        *latest_fields,
        "record_count",
    ]
    return replace(job, read=lambda: job.read().selectExpr(*columns))


def track_active_versions(
    warehouse: Warehouse,
    satellites: Sequence[Satellite],
    schedule: Schedule,
    spec: EntitySpec = ACCOUNT,
) -> StreamJob:
    """Build a job that maintains a point-in-time (PIT) table over streaming satellites.

    Backdated versions also correct past snapshot dates. The active version for a date is the
    maximum of the per-batch active versions, so each micro-batch is converted to pointers and
    upserted independently, and the query is stateless.
    """
    satellites_without_payload = [satellite.showing() for satellite in satellites]
    satellite_names = [satellite.name for satellite in satellites_without_payload]
    versions_df = asof.union_satellite_versions(satellites_without_payload, spec)
    ddl = f"snapshotdate date, {get_schema_ddl(versions_df.drop(spec.load_time))}"
    table = UpsertTable(
        warehouse, "active_versions", ["snapshotdate", spec.hash_key], ddl
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        value_exprs = {name: name for name in satellite_names}
        spans_df = asof.active_spans(
            batch_df, [spec.hash_key], spec.load_time, value_exprs, schedule
        )
        table.upsert(
            asof.explode_spans(spans_df, schedule, spec.hash_key, *satellite_names),
            batch_id,
        )

    pointer_columns = asof.version_columns(
        satellites_without_payload, load_times=True, ordinals=True, spec=spec
    )
    return StreamJob(
        warehouse.spark,
        [
            create_stream_writer(
                versions_df, warehouse, "active_versions"
            ).foreachBatch(upsert_batch)
        ],
        lambda: table.read().selectExpr(*table.keys, *pointer_columns),
    )


def assign_ordinals(
    warehouse: Warehouse, log_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> StreamJob:
    """Build a job that assigns each distinct version its entity's next sequence number.

    Numbers are assigned on first arrival and never change. Each micro-batch reads only the
    counters for its entities and the existing versions within its load time range.
    """
    key, name = spec.business_key, "numbered_versions"
    validator = RowValidator.requiring(key, spec.row_id, spec.load_time)
    incoming_df = select_log_versions(validator.accepted(log_df), spec=spec)
    template_df = with_hash_key(
        incoming_df.selectExpr("0L AS sequence_number", "*"), spec
    )
    versions_table = warehouse.batches(name)
    versions_table.create_if_missing(get_schema_ddl(template_df))
    counters_table = UpsertTable(
        warehouse,
        f"{name}_counters",
        [key],
        get_schema_ddl(template_df.select(key, "sequence_number")),
    )

    def assign_batch_ordinals(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = before(versions_table, batch_id).filter(
            _build_load_time_filter(batch_df, spec)
        )
        new_df = (
            batch_df.distinct()
            .join(existing_df, batch_df.columns, "left_anti")
            .persist()
        )
        try:
            order_by = [spec.load_time, spec.row_id]
            offsets_df = counters_table.before(batch_id, new_df)
            numbered_df = add_sequence_numbers(
                new_df, [key], order_by, after=offsets_df
            )
            written_partition = versions_table.append(
                with_hash_key(numbered_df, spec), format_batch_id(batch_id)
            )
        finally:
            new_df.unpersist()
        counters_table.upsert(
            get_max_ordinals(versions_table.rows([written_partition]), key), batch_id
        )

    writer = create_stream_writer(incoming_df, warehouse, name).foreachBatch(
        assign_batch_ordinals
    )
    job = StreamJob(warehouse.spark, [writer], versions_table.rows)
    return _with_quarantine(job, validator.rejected(log_df), warehouse, name)


def maintain_live_mart(
    warehouse: Warehouse,
    log: Satellite,
    log_copy: Satellite,
    spec: EntitySpec = ACCOUNT,
) -> StreamJob:
    """Build a job that incrementally joins the log to its copy, regardless of arrival order.

    Both sides are stored in a table as distinct rows with counts instead of in the state store.
    Each micro-batch joins the rows within its load time range, and only then expands the
    duplicates, spreading that work across many tasks.
    """
    join_keys = [spec.business_key, spec.load_time, spec.row_id]
    incoming_df = union_by_name(
        select_log_versions(side.rows, side.payload, spec).selectExpr(
            "*", f"{side is log} AS in_log"
        )
        for side in (log, log_copy)
    ).filter(all_not_null(*join_keys))
    columns = [*join_keys, *log.payload, *log_copy.payload]
    lines_table = warehouse.batches("mart_live_lines")
    mart_table = warehouse.batches("mart_live")
    lines_table.create_if_missing(f"{get_schema_ddl(incoming_df)}, _copies bigint")
    mart_table.create_if_missing(
        get_schema_ddl(with_hash_key(incoming_df.select(columns), spec))
    )

    def join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        left_df = left_df.filter("in_log").selectExpr(
            *join_keys, *log.payload, "_copies AS _left"
        )
        right_df = right_df.filter("NOT in_log").selectExpr(
            *join_keys, *log_copy.payload, "_copies AS _right"
        )
        return many_to_many_join([left_df, right_df], join_keys).selectExpr(
            *columns, "_left * _right _copies"
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = lines_table.rows(
            [
                lines_table.append(
                    collapse_duplicates(batch_df), format_batch_id(batch_id)
                )
            ]
        )
        existing_df = before(lines_table, batch_id).filter(
            _build_load_time_filter(new_df, spec)
        )
        joined_df = expand_duplicates(
            union_by_name(
                [
                    join_sides(new_df, union_by_name([existing_df, new_df])),
                    join_sides(existing_df, new_df),
                ]
            )
        )
        mart_table.append(
            with_hash_key(joined_df.select(columns), spec), format_batch_id(batch_id)
        )

    writer = create_stream_writer(incoming_df, warehouse, mart_table.name).foreachBatch(
        join_batch
    )
    return StreamJob(warehouse.spark, [writer], mart_table.rows)


def monitor_loads(
    warehouse: Warehouse, log_df: DataFrame, late_after_seconds: int = 3600
) -> StreamJob:
    """Build a job that counts total, missing-key, overlong and late rows per UTC load hour."""
    validator = RowValidator.requiring("load_ltz")
    delay_micros_expr = f"unix_micros(load_ltz) - unix_micros({ntz_to_utc_timestamp('datetime_iso8601')})"
    hourly_metrics_df = (
        validator.accepted(log_df)
        .groupBy(*to_aliased_columns(load_hour=truncate_to_utc_hour("load_ltz")))
        .agg(
            *to_aliased_columns(
                record_count="count(*)",
                keyless_rows="count_if(log_file_name IS NULL OR log_file_row_id IS NULL)",
                overlong_rows=f"count_if({LOG.violated()})",
                late_rows=f"count_if({delay_micros_expr} > {late_after_seconds * 1_000_000})",
            )
        )
    )
    job = create_upsert_job(hourly_metrics_df, warehouse, "load_monitor", ["load_hour"])
    return _with_quarantine(job, validator.rejected(log_df), warehouse, "load_monitor")


def _build_load_time_filter(df: DataFrame, spec: EntitySpec) -> str:
    """Return a SQL predicate on the load time range of ``df``, so that scans can skip files."""
    bounds_df = df.selectExpr(
        *(f"unix_seconds({agg_func}({spec.load_time}))" for agg_func in ("min", "max"))
    )
    lower_bound, upper_bound = (
        f"timestamp_seconds({literal(epoch_seconds)})"
        for epoch_seconds in bounds_df.first()
    )
    return f"{spec.load_time} BETWEEN {lower_bound} AND {upper_bound}"


def _with_quarantine(
    job: StreamJob, rejected_df: DataFrame, warehouse: Warehouse, name: str
) -> StreamJob:
    quarantine_job = create_append_job(rejected_df, warehouse, f"{name}_quarantine")
    return replace(job, writers=[*job.writers, *quarantine_job.writers])
