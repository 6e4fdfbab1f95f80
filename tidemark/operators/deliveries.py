"""Incremental changes to the log, keyed satellites and the hub from a delivery of log lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import (
    all_not_null,
    to_aliased_columns,
    union_by_name,
    struct,
)
from tidemark.functions.times import to_utc_date, to_utc_epoch_day, truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.calendar import Schedule
from tidemark.operators.joins import salted_join
from tidemark.operators.numbering import add_sequence_numbers
from tidemark.operators.snapshots import select_log_versions, with_hash_key
from tidemark.operators.summaries import union_with_label
from tidemark.session import collect_bounded


def select_lines_to_upsert(
    log_df: DataFrame,
    delivery_df: DataFrame,
    payload_cols: Sequence[str],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Select the delivered lines to upsert into the log; ``merge_action`` is 'inserted' or 'updated'.

    A line is identified by its business key and row id. The delivery is deduplicated to the latest
    row per line, with ties broken by the greatest payload. That row is selected if the log does not
    contain the line or has only earlier loads of it. ``replaces`` lists the log's ``batch_id``
    values that contain those earlier loads.
    """
    line_keys = [spec.business_key, spec.row_id]
    candidates_df = delivery_df.groupBy(*line_keys).agg(
        *to_aliased_columns(row=f"max({struct(spec.load_time, *payload_cols)})")
    )
    loads_df = log_df.select(*line_keys, spec.load_time, "batch_id")
    existing_df = (
        salted_join(
            loads_df, delivery_df.select(line_keys).distinct(), line_keys, "left_semi"
        )
        .groupBy(*line_keys)
        .agg(
            *to_aliased_columns(
                replaces="collect_set(batch_id)", stored_load=f"max({spec.load_time})"
            )
        )
    )
    return (
        candidates_df.join(existing_df, line_keys, "left")
        .filter(f"stored_load IS NULL OR row.{spec.load_time} > stored_load")
        .selectExpr(*line_keys, "row.*", "replaces")
        .selectExpr("*", "nvl2(replaces, 'updated', 'inserted') AS merge_action")
    )


def find_snapshots_missing_earliest_line(
    snapshots_df: DataFrame,
    lines_df: DataFrame,
    predicate: str = "true",
    spec: EntitySpec = ACCOUNT,
) -> dict[date, int]:
    """Return row counts by date for snapshots missing the earliest line matching ``predicate``.

    Only snapshots dated on or after that line's load date are checked. A single missing line makes
    a snapshot outdated, and any snapshot expected to contain a line must contain the earliest one.
    These dates are therefore a subset of those from :func:`find_outdated_dates`, and can be
    detected in the same pass that counts their rows.
    """
    # Only a missing fingerprint flags a date, so a hash collision cannot cause a false positive.
    fingerprint_expr = fingerprint(
        spec.business_key, spec.row_id, truncate_to_second(spec.load_time)
    )
    earliest_line = (
        lines_df.filter(f"({predicate}) AND {all_not_null(spec.load_time)}")
        .selectExpr(
            f"{to_utc_epoch_day(spec.load_time)} AS day",
            f"{fingerprint_expr} AS pointer",
        )
        .orderBy("day", "pointer")
        .first()
    )
    if earliest_line is None:
        return {}
    sizes_df = (
        snapshots_df.filter(f"snapshotdate >= date_from_unix_date({earliest_line.day})")
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                size="count(*)",
                holds=f"bool_or({fingerprint_expr} = {earliest_line.pointer})",
            )
        )
    )
    return dict(collect_bounded(sizes_df.filter("NOT holds").drop("holds")))


def find_outdated_dates(
    snapshots_df: DataFrame,
    schedule: Schedule,
    lines_df: DataFrame,
    predicate: str = "true",
    spec: EntitySpec = ACCOUNT,
) -> list[date]:
    """Return the dates in ``schedule`` whose snapshot is inconsistent with ``lines_df``.

    ``lines_df`` must have one row per line. A snapshot is inconsistent if it contains a line with a
    different load time (to the second), or is missing a line that matches ``predicate`` and was
    loaded by the snapshot date. Lines are counted per date to avoid a cross join with the dates.
    """
    line_keys = [spec.business_key, spec.row_id]
    load_second = truncate_to_second(spec.load_time)
    lines_df = lines_df.selectExpr(
        *line_keys, f"{load_second} AS loaded", f"{predicate} AS fits"
    )
    expected_df = lines_df.filter(f"fits AND {schedule.reaches('loaded')}")
    counts_by_slot = dict(
        collect_bounded(
            expected_df.groupBy(
                *to_aliased_columns(slot=schedule.first_slot("loaded"))
            ).count()
        )
    )
    expected_counts = accumulate(
        counts_by_slot.get(slot, 0) for slot in range(len(schedule))
    )

    pointers_df = snapshots_df.selectExpr(
        "snapshotdate", *line_keys, f"{load_second} AS stored"
    )
    is_due_expr = f"fits AND {to_utc_date('loaded')} <= snapshotdate AS is_due"
    snapshot_stats = collect_bounded(
        salted_join(pointers_df, lines_df, line_keys)
        .selectExpr(
            "snapshotdate", *line_keys, "stored <=> loaded AS agrees", is_due_expr
        )
        .distinct()
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                agrees="every(agrees)", held="count_if(agrees AND is_due)"
            )
        )
    )
    stats_by_date = {
        day: (all_match, actual_count)
        for day, all_match, actual_count in snapshot_stats
    }
    return [
        day
        for day, count in zip(schedule, expected_counts)
        if stats_by_date.get(day, (True, 0)) != (True, count)
    ]


def get_max_ordinals(versions_df: DataFrame, key: str) -> DataFrame:
    return versions_df.groupBy(key).agg(
        *to_aliased_columns(sequence_number="max(sequence_number)")
    )


def get_new_versions(
    satellite: Satellite, delivery_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return the delivered versions that are not yet in a keyed satellite.

    Numbering continues from each entity's maximum ordinal. Backdated versions also get new
    ordinals, so stored pointers always resolve to the same version.
    """
    hash_key_col = spec.hash_key
    business_key_col = spec.business_key
    join_keys = [hash_key_col, spec.load_time]
    version_cols = [spec.load_time, *satellite.payload]
    delivered_df = with_hash_key(
        select_log_versions(delivery_df, satellite.payload, spec), spec
    )
    existing_df = satellite.rows.selectExpr(
        hash_key_col, *version_cols, "true AS stored"
    )
    matched_df = salted_join(
        existing_df, delivered_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    new_versions_df = (
        union_by_name(
            [
                delivered_df.select(hash_key_col, *version_cols, business_key_col),
                matched_df,
            ]
        )
        .groupBy(hash_key_col, *version_cols)
        .agg(
            *to_aliased_columns(
                stored="count(stored) > 0",
                **{business_key_col: f"min({business_key_col})"},
            )
        )
        .filter("NOT stored")
        .drop("stored")
    )
    max_ordinals_df = get_max_ordinals(satellite.rows, hash_key_col)
    numbered_df = add_sequence_numbers(
        new_versions_df,
        [hash_key_col],
        version_cols,
        after=max_ordinals_df,
        drawn_from=delivered_df,
    )
    return numbered_df.selectExpr(
        hash_key_col, "sequence_number", business_key_col, *version_cols
    )


def build_hub_entries(
    sources: Mapping[str, DataFrame],
    hub_df: DataFrame | None = None,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Build one row per business key in ``sources`` or the existing hub, recomputing hash keys."""
    business_key_col = spec.business_key
    first_load_col = f"first_{spec.load_time}"
    last_load_col = f"last_{spec.load_time}"
    load_second = truncate_to_second(spec.load_time)
    source_keys_df = (
        union_with_label(sources, "source")
        .filter(all_not_null(business_key_col))
        .groupBy(business_key_col, "source")
        .agg(
            *to_aliased_columns(
                **{
                    first_load_col: f"min({load_second})",
                    last_load_col: f"max({load_second})",
                }
            )
        )
    )
    if hub_df is not None:
        source_keys_df = union_by_name(
            [
                source_keys_df,
                hub_df.selectExpr(
                    business_key_col,
                    first_load_col,
                    last_load_col,
                    "explode(sources) AS source",
                ),
            ]
        )
    load_range_aggs = {
        first_load_col: f"min({first_load_col})",
        last_load_col: f"max({last_load_col})",
    }
    entries_df = source_keys_df.groupBy(business_key_col).agg(
        *to_aliased_columns(
            **load_range_aggs, sources="sort_array(collect_set(source))"
        )
    )
    return with_hash_key(entries_df, spec)
