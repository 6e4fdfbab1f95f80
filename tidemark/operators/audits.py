"""Data quality checks for stored snapshots: duplicates, gaps, key mismatches and invalid pointers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import (
    all_not_null,
    literal,
    to_aliased_columns,
    union_by_name,
)
from tidemark.functions.times import to_utc_date, truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.asof import active_spans, explode_spans
from tidemark.operators.calendar import Calendar, Schedule, is_month_end, is_week_end
from tidemark.operators.joins import salted_join
from tidemark.operators.mart_sizes import select_with_join_key, compute_join_fanout
from tidemark.operators.ordered import GroupOrder
from tidemark.operators.snapshots import build_keyed_versions
from tidemark.operators.summaries import union_with_label
from tidemark.session import compute_task_count


def sort_by_size_desc(findings_df: DataFrame, size_col: str) -> DataFrame:
    """Sort by ``size_col`` descending, breaking ties on the remaining columns.

    Without the tiebreakers, all rows with the most common size would end up in one partition.
    """
    return findings_df.orderBy(
        F.desc(size_col), *(name for name in findings_df.columns if name != size_col)
    )


def duplicate_versions(pit_df: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Find hash keys with multiple rows for the same load time, counted across all snapshots."""
    counts_df = pit_df.groupBy(spec.hash_key, spec.load_time).agg(
        *to_aliased_columns(record_count="count(*)")
    )
    return sort_by_size_desc(counts_df.filter("record_count > 1"), "record_count")


def find_ambiguous_pointers(pit_df: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Find duplicate pointers within each snapshot and classify their cause.

    ``cause`` is 'repeated' for copies of one log line, 'tied' for distinct lines with the same
    load time, or 'both'.
    """
    pointer_cols = ["snapshotdate", spec.hash_key, spec.load_time]
    cause_expr = "CASE line_count WHEN 1 THEN 'repeated' WHEN record_count THEN 'tied' ELSE 'both' END"
    return (
        pit_df.groupBy(*pointer_cols, spec.row_id)
        .count()
        .groupBy(*pointer_cols)
        .agg(*to_aliased_columns(record_count="sum(count)", line_count="count(*)"))
        .filter("record_count > 1")
        .selectExpr("*", f"{cause_expr} AS cause")
    )


def sequence_gaps(
    snopit_df: DataFrame, per_snapshot: bool = False, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Find adjacent ordinals that differ by more than 1; ``gap_size`` is their difference.

    Unless ``per_snapshot`` is set, ordinals from one snapshot can fill a gap in another.
    """
    keys = ["snapshotdate", spec.hash_key] if per_snapshot else [spec.hash_key]
    ordinals_df = snopit_df.selectExpr(*keys, "sequence_number")
    order = GroupOrder.plan(ordinals_df, keys, ["sequence_number"])
    diffs_df = order.previous(
        ordinals_df.distinct(), "sequence_number", into="gap_before"
    ).selectExpr(
        *keys,
        "gap_before",
        "sequence_number AS gap_after",
        "gap_after - gap_before AS gap_size",
    )
    return sort_by_size_desc(diffs_df.filter("gap_size > 1"), "gap_size")


def find_invalid_sequences(
    snopit_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Find the entities in each snapshot whose ordinals are not exactly 1..n in load order."""
    keys = ["snapshotdate", spec.hash_key]
    ordinals_df = snopit_df.groupBy(*keys, "sequence_number").agg(
        *to_aliased_columns(
            copies="count(*)", **{spec.load_time: f"min({spec.load_time})"}
        )
    )
    # Sort null load times first so they never separate two ordinals with non-null load times.
    order = GroupOrder.plan(
        snopit_df, keys, [f"{spec.load_time} IS NOT NULL", "sequence_number"]
    )
    missing_count_expr = (
        "greatest(max(sequence_number), 0) - count_if(sequence_number > 0)"
    )
    return (
        order.previous(ordinals_df, f"struct({spec.load_time} AS time)", into="before")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                record_count="sum(copies)",
                max_sequence="max(sequence_number)",
                missing_ordinals=missing_count_expr,
                repeated_ordinals="sum(copies - 1)",
                order_breaks=f"count_if({spec.load_time} < before.time)",
            )
        )
        .filter("missing_ordinals > 0 OR repeated_ordinals > 0 OR order_breaks > 0")
    )


def has_hash_key_mismatch(spec: EntitySpec = ACCOUNT) -> str:
    """Return a SQL predicate for rows whose stored hash key is not their business key's hash."""
    return f"NOT {spec.hash_key} <=> {hash_key(spec.business_key)}"


def check_hash_consistency(
    tables: Mapping[str, DataFrame], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Count hash key inconsistencies per table and across all tables (labeled 'all').

    Reports rows with an incorrect hash key, business keys with multiple hash keys, and hash keys
    with multiple business keys.
    """
    business_key_col = spec.business_key
    hash_key_col = spec.hash_key
    key_pairs_df = (
        union_with_label(tables, "source")
        .groupBy("source", business_key_col, hash_key_col)
        .count()
        .selectExpr(
            "explode(array(source, 'all')) AS checked_table",
            business_key_col,
            hash_key_col,
            "count",
        )
    )
    # Emit each pair in both directions; count rows only on the business key side.
    directed_pairs_df = key_pairs_df.selectExpr(
        "checked_table",
        f"""stack(2,
            true, binary(string({business_key_col})), {hash_key_col}, count, if({has_hash_key_mismatch(spec)}, count, 0L),
            false, {hash_key_col}, binary(string({business_key_col})), 0L, 0L
        ) AS (is_name, own, partner, records, wrong)""",
    )
    findings_df = directed_pairs_df.groupBy("checked_table", "is_name", "own").agg(
        *to_aliased_columns(
            records="sum(records)",
            wrong="sum(wrong)",
            ambiguous="own IS NOT NULL AND min(partner) != max(partner)",
        )
    )
    scope_literals = ", ".join(map(literal, [*tables, "all"]))
    scopes_df = findings_df.sparkSession.sql(
        f"SELECT explode(array({scope_literals})) AS checked_table"
    )
    return (
        union_by_name([findings_df, scopes_df])
        .groupBy("checked_table")
        .agg(
            *to_aliased_columns(
                record_count="coalesce(sum(records), 0)",
                wrong_hash_rows="coalesce(sum(wrong), 0)",
                names_with_several_hashes="count_if(ambiguous AND is_name)",
                hashes_with_several_names="count_if(ambiguous AND NOT is_name)",
            )
        )
    )


def check_pointer_consistency(
    pit_df: DataFrame, log_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Count missing and stale entities, and future and dangling pointers, per snapshot.

    Pointers are pre-aggregated to one per date and entity during the scan. Only the join to the
    log versions shuffles all of them, and its task count scales with the row count.
    """
    spark = pit_df.sparkSession
    key = spec.business_key
    load_time_col = spec.load_time
    schedule = Schedule.stored_in(pit_df)
    versions_df = select_with_join_key(log_df, spec=spec)
    pointers_df = select_with_join_key(
        pit_df.filter(all_not_null("snapshotdate")), ["snapshotdate"], spec
    )
    is_future = f"{to_utc_date(load_time_col)} > snapshotdate"

    expected_df = explode_spans(
        active_spans(
            versions_df, [key], load_time_col, {"due": load_time_col}, schedule
        ),
        schedule,
        key,
        "due",
    )
    actual_df = pointers_df.filter(f"NOT ({is_future})").selectExpr(
        "snapshotdate", key, f"{load_time_col} AS held"
    )
    latest_aggs = to_aliased_columns(due="max(due)", held="max(held)")
    entities_df = (
        union_by_name([actual_df, expected_df])
        .groupBy("snapshotdate", key)
        .agg(*latest_aggs)
    )

    distinct_versions_df = versions_df.distinct().selectExpr("*", "true AS real")
    num_tasks = compute_task_count(spark, pit_df.count() + log_df.count())
    invalid_pointers_df = (
        salted_join(
            pointers_df, distinct_versions_df, [key, load_time_col], "left", num_tasks
        )
        .selectExpr(
            "snapshotdate",
            key,
            load_time_col,
            f"{is_future} AS future",
            "real IS NULL AS dangling",
        )
        .filter("future OR dangling")
        .distinct()
    )
    return (
        union_by_name([entities_df, invalid_pointers_df, schedule.frame(spark)])
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                expected_entities="count(due)",
                missing_entities="count_if(due IS NOT NULL AND held IS NULL)",
                stale_entities="count_if(held < due)",
                future_pointers="count_if(future)",
                dangling_pointers="count_if(dangling)",
            )
        )
    )


def check_ordinal_drift(
    snopit_df: DataFrame, log_df: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Count ordinals per snapshot that resolve to the same log line, a different line or none."""
    join_keys = [spec.hash_key, "sequence_number"]
    line_struct = f"struct({spec.row_id} AS row_id, {truncate_to_second(spec.load_time)} AS second)"
    current_df = build_keyed_versions(
        log_df.filter(all_not_null(spec.business_key)), spec=spec
    )
    resolved_df = salted_join(
        snopit_df.selectExpr("snapshotdate", *join_keys, f"{line_struct} AS meant"),
        current_df.selectExpr(*join_keys, f"{line_struct} AS found"),
        join_keys,
        "left",
    )
    return resolved_df.groupBy("snapshotdate").agg(
        *to_aliased_columns(
            record_count="count(*)",
            stable_rows="count_if(found = meant)",
            drifted_rows="count_if(found != meant)",
            unresolved_rows="count_if(found IS NULL)",
        )
    )


def find_lost_or_duplicated_pointers(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Find pointer groups that the PIT mart join drops ('lost') or fans out ('multiplied')."""
    mismatched_df = compute_join_fanout(pit_df, logs, spec).filter(
        "mart_rows != pointer_rows"
    )
    return mismatched_df.selectExpr(
        "*", "if(mart_rows = 0, 'lost', 'multiplied') AS effect"
    )


def find_coverage_gaps(
    tables: Mapping[str, DataFrame], calendar: Calendar
) -> DataFrame:
    """Find each table's contiguous ranges of calendar days without a snapshot."""
    in_calendar = calendar.contains("snapshotdate")
    covered_dates_by_table = {
        name: df.filter(in_calendar).selectExpr("collect_set(snapshotdate) AS covered")
        for name, df in tables.items()
    }
    missing_days_df = union_with_label(
        covered_dates_by_table, "target_table"
    ).selectExpr(
        "target_table",
        f"posexplode(sort_array(array_except({calendar.daily.array}, covered))) AS (position, day)",
    )
    # Gaps and islands: day minus position is constant within a run of consecutive missing days.
    return (
        missing_days_df.groupBy(
            "target_table", *to_aliased_columns(stretch="date_sub(day, position)")
        )
        .agg(
            *to_aliased_columns(
                gap_start="min(day)",
                gap_end="max(day)",
                missing_days="count(*)",
                missing_week_ends=f"count_if({is_week_end('day')})",
                missing_month_ends=f"count_if({is_month_end('day')})",
            )
        )
        .drop("stretch")
    )
