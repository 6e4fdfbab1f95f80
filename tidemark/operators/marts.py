"""Build information marts by joining pointer tables to their satellite payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import (
    all_not_null,
    is_in,
    literal,
    to_aliased_columns,
    union_by_name,
    struct,
)
from tidemark.functions.times import to_utc_date, truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.calendar import Schedule
from tidemark.operators.joins import lookup_join, many_to_many_join, salted_join
from tidemark.operators.mart_sizes import select_with_join_key, build_weighted_mart
from tidemark.operators.periods import filter_by_dates
from tidemark.operators.snapshots import build_keyed_versions

MAX_PREVIEW_ROWS = 1_000


def get_payload_columns(satellites: Sequence[Satellite]) -> list[str]:
    return [column for satellite in satellites for column in satellite.payload]


def build_pit_mart(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Inner join the PIT table to every log on business key and load time truncated to the second.

    The row id is not part of the join key, so rows loaded in the same second fan out;
    :func:`build_exact_mart` avoids that. The output row id comes from the first log.
    """
    joined_df = many_to_many_join(
        _prepare_mart_join_inputs(pit_df, logs, spec),
        [spec.business_key, spec.load_time],
    )
    return joined_df.selectExpr(*_get_mart_columns(logs, spec))


def build_natural_key_mart(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build the PIT mart for business users, with no load time and the business key as hash key."""
    return build_pit_mart(pit_df, logs, spec).selectExpr(
        "snapshotdate",
        f"{spec.business_key} AS {spec.hash_key}",
        spec.business_key,
        spec.row_id,
        *get_payload_columns(logs),
    )


def build_mart_as_of(
    pit_df: DataFrame,
    logs: Sequence[Satellite],
    as_of: date,
    snapshot_date: date | None,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Build the mart for ``snapshot_date``, labeled with ``as_of``; empty if that date is None."""
    pointers_df = filter_by_dates(pit_df, [snapshot_date] if snapshot_date else [])
    mart_df = build_pit_mart(pointers_df, logs, spec).drop(spec.load_time)
    return mart_df.selectExpr(f"{literal(as_of)} AS as_of", "*")


def find_latest_valid_snapshot_date(
    snapshots_df: DataFrame, runs_df: DataFrame, table: str, as_of: date
) -> date | None:
    """Return the latest date up to ``as_of`` that has rows and a successful run in the journal."""
    successful_runs_df = runs_df.filter(
        f"target_table = {literal(table)} AND run_status = 'ok'"
    )
    candidates_df = filter_by_dates(
        snapshots_df,
        (day for day in Schedule.stored_in(successful_runs_df) if day <= as_of),
    )
    return candidates_df.selectExpr("max(snapshotdate)").first()[0]


def preview_pit_mart(
    pit_df: DataFrame,
    logs: Sequence[Satellite],
    limit: int = 10,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return the first ``limit`` rows of :func:`build_pit_mart`, sorted by all columns, nulls last.

    These rows can only come from the first ``limit`` resolvable pointers and each pointer's first
    ``limit`` matches in each log, so the full mart is never built.
    """
    if limit > MAX_PREVIEW_ROWS:
        raise ValueError(f"a preview has at most {MAX_PREVIEW_ROWS} rows")
    keys = [spec.business_key, spec.load_time]
    columns = _get_mart_columns(logs, spec)

    def sort_and_limit(df: DataFrame) -> DataFrame:
        available_columns = [name for name in columns if name in df.columns]
        return (
            df.selectExpr(*available_columns)
            .orderBy(*map(F.asc_nulls_last, available_columns))
            .limit(limit)
        )

    pointers_df, *log_dfs = _prepare_mart_join_inputs(pit_df, logs, spec)
    preview_df = sort_and_limit(
        build_weighted_mart(pointers_df, [log.showing() for log in logs], spec)
    )
    for log_df in log_dfs:
        preview_df = sort_and_limit(log_df.join(F.broadcast(preview_df), keys))
    return preview_df


def build_exact_mart(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build a mart with exactly one row per pointer, joined on hash key, load second and row id.

    Multiple matches are deduplicated by keeping the maximum payload. ``in_<log>`` indicates
    whether that log had a match.
    """
    keys = [spec.hash_key, "_second", spec.row_id]
    load_second_expr = f"{truncate_to_second(spec.load_time)} AS _second"
    payloads_df = union_by_name(
        log.rows.filter(
            all_not_null(spec.business_key, spec.load_time, spec.row_id)
        ).selectExpr(
            f"{hash_key(spec.business_key)} AS {spec.hash_key}",
            load_second_expr,
            spec.row_id,
            f"{struct(*log.payload)} AS _{log.name}",
        )
        for log in logs
    )
    max_payloads = to_aliased_columns(
        **{f"_{log.name}": f"max(_{log.name})" for log in logs}
    )
    pointer_columns = [
        "snapshotdate",
        spec.hash_key,
        spec.business_key,
        spec.row_id,
        spec.load_time,
    ]
    resolved_df = salted_join(
        pit_df.selectExpr(*pointer_columns, load_second_expr),
        payloads_df.groupBy(*keys).agg(*max_payloads),
        keys,
        "left",
    )
    return resolved_df.selectExpr(
        *pointer_columns,
        *(f"_{log.name}.*" for log in logs),
        *(f"_{log.name} IS NOT NULL AS in_{log.name}" for log in logs),
    )


def build_snopit_mart(
    snopit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Join each stored sequence number to every log, using the log's current numbering.

    Backdated and deleted rows shift the numbering, so an old sequence number may resolve to a
    different row.
    """
    keys = [spec.hash_key, "sequence_number"]
    has_key = all_not_null(spec.business_key)
    versions_df, *other_dfs = (
        build_keyed_versions(log.rows.filter(has_key), log.payload, spec).selectExpr(
            *keys, *output_columns
        )
        for log, output_columns in zip(
            logs, _get_log_output_columns(logs, spec), strict=True
        )
    )
    for other_df in other_dfs:
        versions_df = versions_df.join(other_df, keys)
    pointer_columns = [
        "snapshotdate",
        spec.hash_key,
        spec.business_key,
        "sequence_number",
    ]
    resolved_df = salted_join(snopit_df.selectExpr(*pointer_columns), versions_df, keys)
    return resolved_df.selectExpr(
        *pointer_columns, spec.row_id, *get_payload_columns(logs)
    )


def build_mart_by_ordinals(
    pointers_df: DataFrame, satellites: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Left join each ``<satellite>_sequence`` pointer to the satellite's stored sequence numbers."""
    mart_df = pointers_df
    for satellite in satellites:
        pointer_column = f"{satellite.name}_sequence"
        versions_df = satellite.rows.selectExpr(
            spec.hash_key, f"sequence_number AS {pointer_column}", *satellite.payload
        )
        mart_df = mart_df.join(
            versions_df.distinct(), [spec.hash_key, pointer_column], "left"
        )
    sequence_columns = [f"{satellite.name}_sequence" for satellite in satellites]
    return mart_df.selectExpr(
        "snapshotdate",
        spec.hash_key,
        *sequence_columns,
        *get_payload_columns(satellites),
    )


def build_mart_by_load_times(
    pointers_df: DataFrame, satellites: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Left join each load-time pointer to the version with that time's highest sequence number."""
    mart_df, columns = pointers_df, []
    for satellite in satellites:
        pointer_column = f"{satellite.name}_{spec.load_time}"
        latest_expr = f"max({struct('sequence_number', *satellite.payload)})"
        versions_df = satellite.rows.groupBy(
            spec.hash_key, *to_aliased_columns(**{pointer_column: spec.load_time})
        ).agg(*to_aliased_columns(**{satellite.name: latest_expr}))
        mart_df = mart_df.join(versions_df, [spec.hash_key, pointer_column], "left")
        columns += [
            pointer_column,
            *(f"{satellite.name}.{column}" for column in satellite.payload),
        ]
    return mart_df.selectExpr("snapshotdate", spec.hash_key, *columns)


def summarize_as_of_requests(
    requests_df: DataFrame,
    pit_df: DataFrame,
    logs: Sequence[Satellite],
    distinct_column: str,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Summarize the PIT mart rows for each request's entity on the UTC date of ``as_of_ltz``.

    ``distinct_count`` is the number of distinct values in the payload column ``distinct_column``.
    Requests for the same entity and date are computed once, and only the requested pointers are
    resolved.
    """
    request_keys = ["snapshotdate", spec.business_key]
    has_snapshot = is_in("snapshotdate", Schedule.stored_in(pit_df))
    dated_requests_df = requests_df.selectExpr(
        "request_id", f"{to_utc_date('as_of_ltz')} AS snapshotdate", spec.business_key
    )
    pointers_df = salted_join(
        pit_df.selectExpr(*request_keys, spec.load_time),
        dated_requests_df.filter(has_snapshot).selectExpr(*request_keys).distinct(),
        request_keys,
    )
    mart_df = build_weighted_mart(
        pointers_df, [log.showing(distinct_column) for log in logs], spec
    )
    summary_df = mart_df.groupBy(*request_keys).agg(
        *to_aliased_columns(
            record_count="sum(mart_rows)",
            distinct_count=f"count(DISTINCT {distinct_column})",
            last_load=f"max({spec.load_time})",
        )
    )
    return lookup_join(dated_requests_df, summary_df, request_keys, "left").selectExpr(
        "request_id",
        "snapshotdate AS as_of",
        f"coalesce({has_snapshot}, false) AS has_snapshot",
        "coalesce(record_count, 0) AS record_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        f"last_load AS last_{spec.load_time}",
    )


def _get_mart_columns(logs: Sequence[Satellite], spec: EntitySpec) -> list[str]:
    pointer_columns = ["snapshotdate", spec.hash_key, spec.business_key, spec.load_time]
    return [*pointer_columns, spec.row_id, *get_payload_columns(logs)]


def _get_log_output_columns(
    logs: Sequence[Satellite], spec: EntitySpec
) -> list[Sequence[str]]:
    first_log, *other_logs = logs
    return [(spec.row_id, *first_log.payload), *(log.payload for log in other_logs)]


def _prepare_mart_join_inputs(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec
) -> list[DataFrame]:
    return [
        select_with_join_key(pit_df, ["snapshotdate", spec.hash_key], spec),
        *(
            select_with_join_key(log.rows, output_columns, spec)
            for log, output_columns in zip(
                logs, _get_log_output_columns(logs, spec), strict=True
            )
        ),
    ]
