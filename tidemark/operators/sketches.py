"""Approximate aggregates from mergeable sketches, for tables too large for exact daily counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import all_not_null, to_aliased_columns
from tidemark.functions.times import to_utc_date, ntz_to_utc_timestamp
from tidemark.model import ACCOUNT, EntitySpec

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB per sketch.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# Counters per frequent-items sketch; keeps the count error below 0.1% of the rows.
_MAX_TRACKED_KEYS = 10_000
_SKETCH_GROUPS = 1_024


def build_snapshot_sketches(pit: DataFrame, spec: EntitySpec = ACCOUNT) -> DataFrame:
    """Return the row count and HyperLogLog sketches of entities and versions per snapshot date."""

    def build_hll_expr(*columns: str) -> str:
        value = f"if({all_not_null(*columns)}, {fingerprint(*columns)}, NULL)"
        return f"hll_sketch_agg({value}, {_HLL_BITS})"

    return (
        pit.filter("snapshotdate IS NOT NULL")
        .groupBy("snapshotdate")
        .agg(
            *to_aliased_columns(
                record_count="count(*)",
                entities=build_hll_expr(spec.hash_key),
                versions=build_hll_expr(spec.hash_key, spec.load_time),
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct entities and versions at 'day', 'month' and 'all' grains."""
    periods = """stack(3, 'day', snapshotdate, 'month', trunc(snapshotdate, 'MONTH'), 'all', NULL)
                 AS (grain, period)"""
    return (
        sketches.selectExpr("*", periods)
        .groupBy("grain", "period")
        .agg(
            *to_aliased_columns(
                period_start="coalesce(period, min(snapshotdate))",
                record_count="sum(record_count)",
                entity_estimate="hll_sketch_estimate(hll_union_agg(entities))",
                version_estimate="hll_sketch_estimate(hll_union_agg(versions))",
            )
        )
        .drop("period")
    )


def estimate_load_lag_quantiles(
    log: DataFrame, event_time_col: str, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return event-to-load lag in seconds per UTC load month: exact min/max, approximate quantiles."""
    quantiles = f"percentile_approx(lag, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        log.filter(all_not_null(spec.load_time, event_time_col))
        .selectExpr(
            f"trunc({to_utc_date(spec.load_time)}, 'MONTH') AS load_month",
            f"unix_seconds({spec.load_time}) - unix_seconds({ntz_to_utc_timestamp(event_time_col)}) AS lag",
        )
        .groupBy("load_month")
        .agg(
            *to_aliased_columns(
                record_count="count(*)",
                min_lag_seconds="min(lag)",
                p50_seconds=f"{quantiles}[0]",
                p90_seconds=f"{quantiles}[1]",
                p99_seconds=f"{quantiles}[2]",
                max_lag_seconds="max(lag)",
            )
        )
    )


def find_hot_keys(
    df: DataFrame, min_share: float = 0.0045, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return hash keys estimated to account for at least ``min_share`` of rows with a non-null key.

    Each task emits one fixed-size frequent-items sketch, regardless of key cardinality.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.001 to 1, not {min_share}")
    top_k_expr = f"approx_top_k(key, {_MAX_TRACKED_KEYS}, {_MAX_TRACKED_KEYS})"
    # Store the total row count under a null sentinel key, which therefore has the highest count.
    counts = f"array_append({top_k_expr}, named_struct('item', string(NULL), 'count', count(*)))"
    top_keys_df = (
        df.filter(all_not_null(spec.hash_key))
        .selectExpr(
            f"hex({spec.hash_key}) AS key",
            f"spark_partition_id() % {_SKETCH_GROUPS} part",
        )
        .groupBy("part")
        .agg(*to_aliased_columns(counts=counts))
        .selectExpr("inline(counts)")
        .groupBy("item")
        .agg(*to_aliased_columns(record_estimate="sum(count)"))
        .orderBy(F.desc("record_estimate"))
        .limit(2 * math.ceil(1 / min_share))
    )
    return (
        top_keys_df.selectExpr(
            "collect_list(struct(*)) AS keys", "max(record_estimate) AS total_rows"
        )
        .selectExpr("inline(keys)", "total_rows")
        .filter(f"item IS NOT NULL AND record_estimate >= {min_share}D * total_rows")
        .selectExpr(f"unhex(item) AS {spec.hash_key}", "record_estimate", "total_rows")
    )
