"""Snapshot table summaries: totals, largest entities and single-entity history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import is_in, literal, to_aliased_columns, union_by_name
from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators.calendar import Schedule

SIZE_MEASURES = ("record_count", "entity_count")
ORDINAL_RANGE_MEASURES = ("min_sequence", "max_sequence")
DATE_RANGE_MEASURES = ("snapshot_date", "latest_date")


def get_measures(names: Sequence[str], spec: EntitySpec = ACCOUNT) -> list[Column]:
    """Look up the shared summary aggregates by name."""
    measure_exprs = {
        "record_count": "count(*)",
        "entity_count": f"count(DISTINCT {spec.hash_key})",
        "min_sequence": "min(sequence_number)",
        "max_sequence": "max(sequence_number)",
        "snapshot_date": "min(snapshotdate)",
        "latest_date": "max(snapshotdate)",
        f"last_{spec.load_time}": f"max({spec.load_time})",
    }
    return to_aliased_columns(**{name: measure_exprs[name] for name in names})


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, adding a leading ``label_col`` with each row's source table name."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in tables.items()
    )


def compute_sizes_by_date(
    tables: Mapping[str, DataFrame],
    label_col: str,
    schedule: Schedule,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Compute exact row and entity counts per table and snapshot date in a single pass.

    A plain distinct count would shuffle each entity once per date. Instead, its dates are encoded
    as a bitmap with one word per 64 slots of ``schedule``. Dates outside the schedule are still
    counted, but without this optimization.
    """
    key = spec.hash_key
    is_scheduled = is_in("snapshotdate", schedule)
    slot = f"if({is_scheduled}, {schedule.slot_of('snapshotdate')}, {len(schedule)})"
    encoded_df = union_with_label(tables, label_col).selectExpr(
        label_col,
        key,
        f"if({is_scheduled}, NULL, snapshotdate) AS other_date",
        f"int({slot} DIV 64) AS word",
        f"shiftleft(1L, {slot} % 64) AS bit",
    )
    group_cols = [label_col, "other_date", "word"]
    date_expr = f"coalesce(get({schedule.array}, 64 * word + place), other_date)"
    # One grouping set counts rows per date; the other builds each entity's date bitmap.
    return (
        encoded_df.groupingSets(
            [[*group_cols, "bit"], [*group_cols, key]], *group_cols, "bit", key
        )
        .agg(*to_aliased_columns(records="count(*)", dates="bit_or(bit)"))
        .groupBy(*group_cols, "dates")
        .agg(
            *to_aliased_columns(
                records="sum(if(bit IS NULL, 0, records))", entities=f"count({key})"
            )
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(dates, place) = 1")
        .groupBy(label_col, *to_aliased_columns(snapshotdate=date_expr))
        .agg(
            *to_aliased_columns(
                record_count="sum(records)", entity_count="sum(entities)"
            )
        )
    )


def summarize_snapshots(snapshots: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Return one row with row and entity counts, sequence number range (if any) and date range."""
    sequence_measures = (
        ORDINAL_RANGE_MEASURES if "sequence_number" in snapshots.columns else ()
    )
    return snapshots.agg(
        *get_measures([*SIZE_MEASURES, *sequence_measures, *DATE_RANGE_MEASURES], spec)
    )


def summarize_with_prefix(
    snapshots: DataFrame, prefix: str, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Run :func:`summarize_snapshots` and add ``prefix`` to the size and date column names."""
    rename_map = {
        name: f"{prefix}_{name}" for name in (*SIZE_MEASURES, *DATE_RANGE_MEASURES)
    }
    return summarize_snapshots(snapshots, spec).withColumnsRenamed(rename_map)


def combine_summaries(summaries: Sequence[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with disjoint column names into one row."""
    combined_df = union_by_name(summaries)
    return combined_df.selectExpr(
        *(f"max({name}) AS {name}" for name in combined_df.columns)
    )


def top_entities(
    snopit: DataFrame, limit: int = 10, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return the top entities by descending row count, with their sequence number ranges."""
    return (
        snopit.groupBy(spec.hash_key)
        .agg(*get_measures(["record_count", *ORDINAL_RANGE_MEASURES], spec))
        .orderBy(F.desc("record_count"), F.asc_nulls_last(spec.hash_key))
        .limit(limit)
    )


def get_entity_history(
    snapshots: DataFrame, key: bytes | None = None, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return an entity's pointers in all snapshots, sorted by sequence number (if any) and load time.

    ``key`` defaults to the lowest stored hash key.
    """
    if key is None:
        key = snapshots.selectExpr(f"min({spec.hash_key})").first()[0]
    sequence_cols = [name for name in snapshots.columns if name == "sequence_number"]
    sort_keys = [*sequence_cols, spec.load_time, "snapshotdate"]
    return (
        snapshots.filter(f"{spec.hash_key} = {literal(key)}")
        .selectExpr(spec.hash_key, spec.business_key, *sort_keys)
        .orderBy(*map(F.asc_nulls_last, sort_keys))
    )


def get_refresh_status(
    tables: Mapping[str, DataFrame], runs: DataFrame, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return row, entity and load attempt counts and the last refresh time per table and date."""
    keys = ["target_table", "snapshotdate"]
    attempts = runs.filter(f"target_table IN ({', '.join(map(literal, tables))})")
    status_df = (
        union_by_name([union_with_label(tables, "target_table"), attempts])
        .filter("snapshotdate IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                record_count="count_if(run_id IS NULL)",
                entity_count=f"count(DISTINCT {spec.hash_key})",
                attempt_count="count(run_id)",
                ok_count="count_if(run_status = 'ok')",
                refreshed_at="max(if(run_status IN ('ok', 'rebuilt'), finished_at, NULL))",
            )
        )
    )
    latest_refresh = "max(refreshed_at) OVER (PARTITION BY target_table)"
    return status_df.selectExpr(
        "*", f"coalesce(refreshed_at = {latest_refresh}, false) AS is_last_refresh"
    )
