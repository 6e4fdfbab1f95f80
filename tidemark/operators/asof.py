"""As-of queries that return the active version per entity and snapshot date.

A version is active on a date if it is the entity's latest version loaded by the end of that UTC
day. Versions with a null load time are never active.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tidemark.functions.keys import hash_key, link_hash_key
from tidemark.functions.sql import (
    all_not_null,
    to_aliased_columns,
    union_by_name,
    struct,
)
from tidemark.functions.times import truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.calendar import Schedule


def active_spans(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_exprs: Mapping[str, str],
    schedule: Schedule,
    combine: str = "max",
) -> DataFrame:
    """Return each key's spans of schedule dates over which the running aggregates are constant.

    ``combine`` is 'max' or 'sum' and aggregates ``value_exprs`` over the key's rows up to the end
    of each date. A span covers the slots from ``slot`` to ``next_slot``, exclusive. Rows are
    pre-aggregated by key and slot before the shuffle, so even a skewed key contributes at most one
    row per date to the window.
    """
    changes_df = (
        df.filter(schedule.reaches(timestamp_col))
        .groupBy(
            *keys,
            *to_aliased_columns(slot=f"int({schedule.first_slot(timestamp_col)})"),
        )
        .agg(
            *to_aliased_columns(
                **{name: f"{combine}({expr})" for name, expr in value_exprs.items()}
            )
        )
    )
    if len(schedule) == 1:
        return changes_df.selectExpr("*", "1 AS next_slot")
    window = f"PARTITION BY {', '.join(keys)} ORDER BY slot"
    return changes_df.selectExpr(
        *keys,
        "slot",
        *(
            f"{combine}({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) {name}"
            for name in value_exprs
        ),
        f"lead(slot, 1, {len(schedule)}) OVER ({window}) AS next_slot",
    )


def explode_spans(spans_df: DataFrame, schedule: Schedule, *columns: str) -> DataFrame:
    """Explode each span into one row per ``snapshotdate``, evaluating ``columns`` once per span."""
    projected_df = spans_df.selectExpr("slot", "next_slot", *columns)
    date_expr = (
        f"explode({schedule.dates_from('slot', until='next_slot')}) AS snapshotdate"
    )
    return projected_df.selectExpr(date_expr, *projected_df.columns[2:])


def count_loaded_by_date(
    df: DataFrame, timestamp_col: str, schedule: Schedule, into: str
) -> DataFrame:
    """Return the cumulative count of rows loaded by the end of each schedule date."""
    counts_df = (
        df.filter(schedule.reaches(timestamp_col))
        .groupBy(*to_aliased_columns(slot=f"int({schedule.first_slot(timestamp_col)})"))
        .count()
        .selectExpr(f"explode({schedule.dates_from('slot')}) AS snapshotdate", "count")
    )
    total_aggs = to_aliased_columns(**{into: "coalesce(sum(count), 0)"})
    return (
        union_by_name([counts_df, schedule.frame(df.sparkSession)])
        .groupBy("snapshotdate")
        .agg(*total_aggs)
    )


def log_pointer(spec: EntitySpec = ACCOUNT) -> str:
    """Return a SQL struct of a log row's load time, truncated to the second, and its row id.

    The maximum struct identifies the active row.
    """
    return struct(
        f"{truncate_to_second(spec.load_time)} AS {spec.load_time}", spec.row_id
    )


def active_pointers(
    log_df: DataFrame, schedule: Schedule, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build the true PIT: the load time and row id of the active log row per date and entity."""
    key = spec.business_key
    spans_df = active_spans(
        log_df.filter(all_not_null(key)),
        [key],
        spec.load_time,
        {"pointer": log_pointer(spec)},
        schedule,
    )
    return explode_spans(
        spans_df, schedule, f"{hash_key(key)} AS {spec.hash_key}", key, "pointer.*"
    )


def active_links(
    log_df: DataFrame,
    hub_keys: Mapping[str, str],
    schedule: Schedule,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Build the true PIT for a link.

    ``hub_keys`` maps each member's business key column to the name of its hash key column.
    """
    business_keys = list(hub_keys)
    spans_df = active_spans(
        log_df.filter(all_not_null(*business_keys)),
        business_keys,
        spec.load_time,
        {"pointer": log_pointer(spec)},
        schedule,
    )
    return explode_spans(
        spans_df,
        schedule,
        f"{link_hash_key(*business_keys)} AS dv_hashkey_link",
        *(
            f"{hash_key(key)} AS {hash_key_col}"
            for key, hash_key_col in hub_keys.items()
        ),
        *business_keys,
        "pointer.*",
    )


def active_ordinals(
    logs: Sequence[Satellite], schedule: Schedule, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build the true SNOPIT: the ordinal of the active row in each log per date and entity.

    The ordinal equals the entity's cumulative row count, so the rows do not need to be numbered.
    """
    key = spec.business_key
    combined_df = union_by_name(
        log.rows.selectExpr(key, spec.load_time, f"1L AS {log.name}_sequence")
        for log in logs
    )
    ordinal_exprs = {f"{log.name}_sequence": f"{log.name}_sequence" for log in logs}
    spans_df = active_spans(
        combined_df.filter(all_not_null(key)),
        [key],
        spec.load_time,
        ordinal_exprs,
        schedule,
        combine="sum",
    )
    return explode_spans(
        spans_df, schedule, f"{hash_key(key)} AS {spec.hash_key}", *ordinal_exprs
    )


def union_satellite_versions(
    satellites: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Union the timestamped versions of keyed satellites, with one struct column per satellite.

    Each struct starts with the load time and ordinal, so its maximum is the active version.
    """
    versions_df = union_by_name(
        satellite.rows.selectExpr(
            spec.hash_key,
            spec.load_time,
            f"{struct(spec.load_time, 'sequence_number', *satellite.payload)} AS {satellite.name}",
        )
        for satellite in satellites
    )
    return versions_df.filter(all_not_null(spec.hash_key, spec.load_time))


def version_spans(
    satellites: Sequence[Satellite], schedule: Schedule, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return :func:`active_spans` with each keyed satellite's active version as a nullable struct."""
    version_exprs = {satellite.name: satellite.name for satellite in satellites}
    versions_df = union_satellite_versions(satellites, spec)
    return active_spans(
        versions_df, [spec.hash_key], spec.load_time, version_exprs, schedule
    )


def version_columns(
    satellites: Sequence[Satellite],
    load_times: bool = False,
    ordinals: bool = False,
    spec: EntitySpec = ACCOUNT,
) -> list[str]:
    """Return expressions that flatten each satellite's struct: requested pointers, then payload."""
    columns = []
    for satellite in satellites:
        name = satellite.name
        if load_times:
            columns.append(f"{name}.{spec.load_time} AS {name}_{spec.load_time}")
        if ordinals:
            columns.append(f"{name}.sequence_number AS {name}_sequence")
        columns += [f"{name}.{column} AS {column}" for column in satellite.payload]
    return columns


def satellite_pointers(
    satellites: Sequence[Satellite],
    schedule: Schedule,
    load_times: bool = False,
    ordinals: bool = False,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Build a PIT that points into each satellite by load time, ordinal or both."""
    without_payload = [satellite.showing() for satellite in satellites]
    columns = version_columns(without_payload, load_times, ordinals, spec)
    return explode_spans(
        version_spans(without_payload, schedule, spec),
        schedule,
        spec.hash_key,
        *columns,
    )


def get_states_as_of(
    satellites: Sequence[Satellite], schedule: Schedule, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return the active payloads and load times per date and entity without using a PIT table."""
    columns = version_columns(satellites, load_times=True, spec=spec)
    spans_df = version_spans(satellites, schedule, spec)
    return explode_spans(spans_df, schedule, spec.hash_key, *columns)
