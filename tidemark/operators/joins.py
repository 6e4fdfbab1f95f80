"""Skew-resistant equi-joins.

Adaptive query execution (AQE) detects skewed partitions by shuffle size in bytes. That misses
duplicate rows, which compress very well, and keys whose join output is much larger than their
input. To handle those cases, skewed keys are detected by sampling and salted: each key's largest
side is split across salt buckets (``_lane``) and its other sides are replicated to every bucket.
Sampling affects only the partition balance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import all_not_null, to_aliased_columns, union_by_name
from tidemark.session import get_min_slice_rows, get_shuffle_partitions

# Any key outside the top 10,000 produces under 0.01% of the output and needs no salting.
MAX_SALTED_KEYS = 10_000
_SAMPLES_PER_SALT_BUCKET = 1_024
_SALT_BUCKETS_PER_PARTITION = 4


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions even if a side was just aggregated on ``keys``.

    AQE splits partitions only if both sides come directly from a shuffle. Adding the key
    fingerprint to the join keys forces that shuffle and gives the sort a cheap leading column.
    """
    fact_df, lookup_df = _add_key_fingerprints([fact_df, lookup_df], keys)
    return fact_df.join(lookup_df, ["_fingerprint", *keys], how).drop("_fingerprint")


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a salted inner or left :func:`lookup_join` for stored facts that may have many duplicates.

    Setting ``num_partitions`` stops Spark from coalescing partitions by their compressed size.
    """
    fact_df, lookup_df = _add_key_fingerprints([fact_df, lookup_df], keys)
    join_keys = ["_fingerprint", *keys]
    if skewed_keys := _find_skewed_keys([fact_df]):
        # Hashing the partition id spreads duplicate rows and stays deterministic on task retry.
        salt_hash = fingerprint(*fact_df.columns, "spark_partition_id()")
        fact_df = _add_salt(_add_salt_bucket_counts(fact_df, skewed_keys), 0, salt_hash)
        lookup_df = _add_salt(
            _add_salt_bucket_counts(lookup_df, skewed_keys), 1, draw="0"
        )
        join_keys.append("_lane")
    if num_partitions:
        fact_df, lookup_df = (
            df.repartition(num_partitions, *join_keys) for df in (fact_df, lookup_df)
        )
    return fact_df.join(lookup_df, join_keys, how).drop("_fingerprint", "_lane")


def many_to_many_join(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join DataFrames that may all contain duplicate keys, salting the skewed keys.

    Without salting, a key with 1,000 rows on each of three sides yields a billion rows in one task.
    """
    dfs = _add_key_fingerprints([df.filter(all_not_null(*keys)) for df in dfs], keys)
    join_keys = ["_fingerprint", *keys]
    if skewed_keys := _find_skewed_keys(dfs):
        # Even a few duplicate rows must be spread across buckets, so salt by row position.
        # Sorting first keeps the salt deterministic on task retry.
        dfs = [
            _add_salt(
                _add_salt_bucket_counts(df, skewed_keys).sortWithinPartitions(
                    "_fingerprint", *df.columns
                ),
                side_index,
                draw=fingerprint("monotonically_increasing_id()"),
            )
            for side_index, df in enumerate(dfs)
        ]
        join_keys.append("_lane")
    # An explicit partition count stops Spark from coalescing partitions by their pre-join size.
    joined_df = dfs[0].repartition(
        get_shuffle_partitions(dfs[0].sparkSession), *join_keys
    )
    for df in dfs[1:]:
        joined_df = joined_df.join(df, join_keys)
    return joined_df.drop("_fingerprint", "_lane")


def build_many_to_many_join_query(
    spark: SparkSession,
    queries: Sequence[str],
    keys: Sequence[str],
    pointer_query: str | None = None,
) -> str:
    """Build view SQL for :func:`many_to_many_join` that detects skewed keys at read time.

    Skewed keys are joined in a separate branch, which Spark skips if there are none. The salt is
    derived from row values so that filters on the view are still pushed down to the scans.
    Duplicate rows therefore need a distinguishing column, such as their position in the file.

    ``pointer_query`` is an additional side, assumed to have about as many rows per key as the
    others. It is left out of the key counts, since a full scan would defeat any pruning on it.
    Keys that are skewed only on that side are left to AQE, as in :func:`lookup_join`.
    """
    sides = {
        f"side{i}": query
        for i, query in enumerate(filter(None, [*queries, pointer_query]))
    }
    fingerprint_expr = f"{fingerprint(*keys)} AS _fingerprint"
    keys_not_null = all_not_null(*keys)
    ctes = [
        f"{name} AS (SELECT *, {fingerprint_expr} FROM ({sides[name]}) WHERE {keys_not_null})"
        for name in sides
    ]
    skewed_keys_query = _build_skewed_keys_query(
        spark, [*sides][: len(queries)], bool(pointer_query)
    )
    join_keys = ", ".join(["_fingerprint", *keys])

    # Both branches read the same columns of the skewed keys CTE, so Spark computes it only once.
    unsalted_query, *middle_queries, last_query = (
        f"""SELECT /*+ BROADCAST(heavy) */ * EXCEPT (_fingerprint, _dealt, _lanes)
            FROM {name} LEFT JOIN heavy USING (_fingerprint)
            WHERE _dealt IS NULL AND _lanes IS NULL""" for name in sides
    )
    for side_query in middle_queries:
        unsalted_query = f"SELECT * FROM ({unsalted_query}) JOIN ({side_query}) USING ({', '.join(keys)})"
    unsalted_query = _build_lookup_join_query(unsalted_query, last_query, keys)

    # An explicit partition count stops Spark from coalescing partitions by their pre-join size.
    salted_query, *other_queries = (
        f"""SELECT /*+ BROADCAST(heavy), REPARTITION({get_shuffle_partitions(spark)}, {join_keys}, _lane) */
                   side.* EXCEPT (_draw), explode({_build_salt_array_expr(side_index, "_draw")}) AS _lane
            FROM (SELECT *, {fingerprint("*")} AS _draw FROM {name}) AS side
            JOIN heavy ON side._fingerprint = heavy._fingerprint"""
        for side_index, name in enumerate(sides)
    )
    for side_query in other_queries:
        salted_query = f"SELECT * FROM ({salted_query}) JOIN ({side_query}) USING ({join_keys}, _lane)"
    return f"""WITH {", ".join(ctes)}, heavy AS ({skewed_keys_query})
               {unsalted_query} UNION ALL SELECT * EXCEPT (_fingerprint, _lane) FROM ({salted_query})"""


def _build_lookup_join_query(
    left_query: str, right_query: str, keys: Sequence[str]
) -> str:
    """Build SQL for :func:`lookup_join`. Fingerprints compress poorly, so they are not shuffled."""
    left_keys, right_keys = ([f"{alias}.{key}" for key in keys] for alias in ("l", "r"))
    join_exprs = [
        [fingerprint(*columns), *columns] for columns in (left_keys, right_keys)
    ]
    join_condition = " AND ".join(
        f"{left} = {right}" for left, right in zip(*join_exprs, strict=True)
    )
    non_key_columns = f"* EXCEPT ({', '.join(keys)})"
    return f"""SELECT {", ".join(left_keys)}, l.{non_key_columns}, r.{non_key_columns}
               FROM ({left_query}) AS l JOIN ({right_query}) AS r ON {join_condition}"""


def _build_skewed_keys_query(
    spark: SparkSession, cte_names: Sequence[str], has_pointer_side: bool
) -> str:
    """Build SQL for :func:`_find_skewed_keys`, using exact counts so all uses in a query agree."""
    bucket_rows = get_min_slice_rows(spark)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    key_queries = (
        f"SELECT _fingerprint, {index} side FROM {name}"
        for index, name in enumerate(cte_names)
    )
    count_exprs = [
        f"double(count_if(side = {index}))" for index in range(len(cte_names))
    ]
    output_rows = "product * array_max(sizes)" if has_pointer_side else "product"
    return f"""
        SELECT _fingerprint, array_position(sizes, array_max(sizes)) - 1 AS _dealt,
               int(ceil(least({output_rows} / {bucket_rows}, array_max(sizes), {max_buckets}))) AS _lanes
        FROM (
            SELECT _fingerprint, array({", ".join(count_exprs)}) AS sizes, {" * ".join(count_exprs)} AS product
            FROM ({" UNION ALL ".join(key_queries)}) GROUP BY _fingerprint
        )
        WHERE {output_rows} > {2 * bucket_rows}
        ORDER BY {output_rows} DESC, _fingerprint LIMIT {MAX_SALTED_KEYS}
    """


def _add_key_fingerprints(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    _validate_key_types(dfs, keys)
    return [df.selectExpr("*", f"{fingerprint(*keys)} AS _fingerprint") for df in dfs]


def _validate_key_types(dfs: Sequence[DataFrame], keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if a join key's type differs between the DataFrames.

    Equal values of different types have different fingerprints and would silently fail to match.
    """
    for key in keys:
        if len(types := {dict(df.dtypes)[key] for df in dfs}) > 1:
            raise TypeError(f"the join key {key} has several types: {sorted(types)}")


def _find_skewed_keys(dfs: Sequence[DataFrame]) -> list[tuple[int, int, int]]:
    """Return (fingerprint, largest side index, salt bucket count) for keys with oversized output."""
    spark = dfs[0].sparkSession
    bucket_rows = get_min_slice_rows(spark)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / bucket_rows)
    sample_df = union_by_name(
        df.sample(fraction, seed=index).selectExpr("_fingerprint", f"{index} AS side")
        for index, df in enumerate(dfs)
    )
    # A single sampled row says nothing about a key's frequency, so scale up only additional rows.
    count_exprs = [
        f"1 + greatest(count_if(side = {i}) - 1, 0) / {fraction}D"
        for i in range(len(dfs))
    ]
    top_keys = (
        sample_df.groupBy("_fingerprint")
        .agg(
            *to_aliased_columns(
                sizes=f"array({', '.join(count_exprs)})",
                output=f"({') * ('.join(count_exprs)})",
            )
        )
        .filter(f"output > {2 * bucket_rows}")
        .orderBy(F.desc("output"))
        .take(MAX_SALTED_KEYS)
    )
    return [
        (
            key,
            counts.index(max(counts)),
            math.ceil(min(output_rows / bucket_rows, max(counts), max_buckets)),
        )
        for key, counts, output_rows in top_keys
    ]


def _add_salt_bucket_counts(
    df: DataFrame, skewed_keys: Sequence[tuple[int, int, int]]
) -> DataFrame:
    values_sql = ", ".join(map(str, skewed_keys))
    buckets_df = df.sparkSession.sql(
        f"VALUES {values_sql} AS heavy(_fingerprint, _dealt, _lanes)"
    )
    return df.join(
        F.broadcast(buckets_df), "_fingerprint", "left"
    )  # At most MAX_SALTED_KEYS rows.


def _build_salt_array_expr(side_index: int, draw: str) -> str:
    """Build SQL for a row's salts: one bucket chosen by ``draw`` on the split side, else all."""
    return f"""CASE WHEN _lanes IS NULL THEN array(0)
                    WHEN _dealt = {side_index} THEN array(int(pmod({draw}, _lanes)))
                    ELSE sequence(0, _lanes - 1) END"""


def _add_salt(df: DataFrame, side_index: int, draw: str) -> DataFrame:
    salted_df = df.selectExpr(
        "* EXCEPT (_dealt, _lanes)",
        f"{_build_salt_array_expr(side_index, draw)} AS _choices",
    )
    return salted_df.selectExpr("* EXCEPT (_choices)", "explode(_choices) AS _lane")
