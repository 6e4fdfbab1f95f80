"""Compute mart row counts without building the marts.

The PIT mart grows cubically with the number of rows loaded in the same second. Its row counts are
products of group sizes, so reports and audits use those and their cost scales with the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import all_not_null, to_aliased_columns, union_by_name
from tidemark.functions.times import truncate_to_second
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.joins import lookup_join, salted_join


def select_with_join_key(
    df: DataFrame, columns: Sequence[str] = (), spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Select the PIT mart's join key followed by ``columns``, dropping rows with a null key."""
    load_second_expr = f"{truncate_to_second(spec.load_time)} AS {spec.load_time}"
    non_null_df = df.filter(all_not_null(spec.business_key, spec.load_time))
    return non_null_df.selectExpr(spec.business_key, load_second_expr, *columns)


def count_rows_per_key(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key, including null keys, with one count column named after each table."""
    union_df = union_by_name(
        df.selectExpr(*keys, f"{index} AS _side")
        for index, df in enumerate(tables.values())
    )
    count_exprs = {
        name: f"count_if(_side = {index})" for index, name in enumerate(tables)
    }
    return union_df.groupBy(*keys).agg(*to_aliased_columns(**count_exprs))


def compute_join_fanout(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return ``pointer_rows``, each ``<log>_rows`` and their product per PIT mart join key."""
    tables = {"pointer_rows": pit_df} | {f"{log.name}_rows": log.rows for log in logs}
    counts_df = count_rows_per_key(
        [spec.business_key, spec.load_time],
        **{name: select_with_join_key(df, spec=spec) for name, df in tables.items()},
    )
    return counts_df.filter("pointer_rows > 0").selectExpr(
        "*", f"{' * '.join(tables)} AS mart_rows"
    )


def compute_entity_sizes(
    pit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return each ``<log>_rows`` and the PIT ``mart_rows`` per hashed business key, even if null."""
    load_second_expr = f"{truncate_to_second(spec.load_time)} AS {spec.load_time}"
    log_dfs = {
        f"{log.name}_rows": log.rows.selectExpr(spec.business_key, load_second_expr)
        for log in logs
    }
    counts_df = count_rows_per_key(
        [spec.business_key, spec.load_time],
        pointer_rows=select_with_join_key(pit_df, spec=spec),
        **log_dfs,
    )
    sum_exprs = {name: f"sum({name})" for name in log_dfs}
    return (
        counts_df.selectExpr("*", f"{hash_key(spec.business_key)} AS {spec.hash_key}")
        .groupBy(spec.hash_key)
        .agg(
            *to_aliased_columns(
                **sum_exprs, mart_rows=f"sum(pointer_rows * {' * '.join(log_dfs)})"
            )
        )
    )


def build_weighted_mart(
    pointers_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Build a pre-aggregated PIT mart over the given pointer and payload columns.

    ``mart_rows`` is the number of rows in the full mart that each output row represents.
    """
    keys = [spec.business_key, spec.load_time]
    has_payload = any(log.payload for log in logs)

    def count_duplicates(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(
            *to_aliased_columns(**{count_column: "count(*)"})
        )

    matches_df, *other_dfs = (
        count_duplicates(
            select_with_join_key(log.rows, log.payload, spec), f"_{log.name}_rows"
        )
        for log in logs
    )
    for other_df in other_dfs:
        matches_df = (
            lookup_join(matches_df, other_df, keys)
            if has_payload
            else matches_df.join(other_df, keys)
        )
    weight_columns = [f"_{log.name}_rows" for log in logs]

    non_key_columns = [name for name in pointers_df.columns if name not in keys]
    pointers_df = select_with_join_key(pointers_df, non_key_columns, spec)
    if has_payload:
        # A key can have several matches here, so collapse duplicate pointers to limit fan-out.
        mart_df = lookup_join(
            count_duplicates(pointers_df, "_pointer_rows"), matches_df, keys
        )
        weight_columns.append("_pointer_rows")
    else:
        mart_df = salted_join(pointers_df, matches_df, keys)
    return mart_df.selectExpr("*", f"{' * '.join(weight_columns)} AS mart_rows").drop(
        *weight_columns
    )


def find_resolvable_ordinals(
    snopit_df: DataFrame, logs: Sequence[Satellite], spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return the snapshot date and hash key of each SNOPIT mart row.

    These are the pointers whose sequence number exists in every log.
    """
    key = spec.business_key
    counts_df = count_rows_per_key(
        [key], **{f"{log.name}_rows": log.rows for log in logs}
    )
    max_sequence_df = counts_df.filter(all_not_null(key)).selectExpr(
        f"{hash_key(key)} AS {spec.hash_key}",
        f"array_min(array({', '.join(f'{log.name}_rows' for log in logs)})) AS reach",
    )
    pointers_df = snopit_df.select("snapshotdate", spec.hash_key, "sequence_number")
    matched_df = salted_join(pointers_df, max_sequence_df, [spec.hash_key])
    return matched_df.filter("sequence_number BETWEEN 1 AND reach").drop(
        "sequence_number", "reach"
    )
