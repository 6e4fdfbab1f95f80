"""Skew-resistant row numbering for groups of any size, including groups of duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import to_aliased_columns, union_by_name, struct
from tidemark.operators.ordered import GroupOrder
from tidemark.session import get_min_slice_rows, get_shuffle_partitions

# Any group outside the 10,000 largest holds under 0.01% of the rows.
MAX_SLICED_GROUPS = 10_000


def nulls_last(column: str) -> tuple[str, str]:
    """Return the sort expressions that order a column ascending with nulls last."""
    return f"{column} IS NULL", column


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``_copies``."""
    return df.groupBy(*df.columns).agg(*to_aliased_columns(_copies="count(*)"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered by ``_copy``; split large counts across tasks."""
    explode_blocks, explode_copies = _build_expansion_generators(df.sparkSession)
    blocks_df = df.selectExpr("*", explode_blocks)
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks_df.columns
    )
    return repartitioned_df.selectExpr(*df.columns, explode_copies)


def _build_expansion_generators(spark: SparkSession) -> tuple[str, str]:
    """Build the expressions that explode ``_copies`` into blocks and each block into rows."""
    block_size = get_min_slice_rows(spark)
    return (
        f"explode(sequence(0L, _copies - 1, {block_size}L)) AS _before",
        f"explode(sequence(_before + 1, least(_before + {block_size}, _copies))) AS _copy",
    )


def add_sequence_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    after: DataFrame | None = None,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add a ``sequence_number`` that runs 1..n within each group.

    Ties in ``order_by`` are broken by the remaining columns from left to right, so only identical
    rows tie and the result is deterministic regardless of input order or task retries. ``after``
    holds at most one ``sequence_number`` per group, from which that group's numbering continues.
    If ``df`` is expensive to compute, pass its source table as ``drawn_from`` to plan the slice
    boundaries on that instead.
    """
    columns = df.columns
    order_by = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    plan = GroupOrder.plan(df if drawn_from is None else drawn_from, keys, order_by)
    weighted_df = (
        collapse_duplicates(df)
        if plan.heavy_ties
        else df.selectExpr("*", "1L AS _copies")
    )
    if after is None:
        numbered_df = plan.running_total(weighted_df, "_copies", into="_last")
    else:
        # Prepend each group's offset as a weighted row to avoid a join on the group key alone.
        offsets_df = after.selectExpr(
            *keys, "sequence_number AS _copies", "true AS _is_start"
        )
        numbered_df = (
            plan.led_by("_is_start IS NOT NULL")
            .running_total(
                union_by_name([weighted_df, offsets_df]), "_copies", into="_last"
            )
            .filter("_is_start IS NULL")
        )

    if plan.heavy_ties:
        sequence_expr = "_last - _copies + _copy AS sequence_number"
        return expand_duplicates(numbered_df).selectExpr(*columns, sequence_expr)
    return numbered_df.selectExpr(*columns, "_last AS sequence_number")


def build_sequence_number_query(
    df: DataFrame,
    query: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Sequence[str],
) -> str:
    """Build view SQL for :func:`add_sequence_numbers` that detects large groups at read time.

    ``order_by`` must cover all non-key columns. Large groups are sliced on ``slice_by``, which must
    be a coarser form of ``order_by``; each slice is sorted separately and running totals carry over
    between slices. ``df`` is the current result of ``query``; if it is heavily duplicated, the view
    collapses duplicates before numbering.
    """
    spark = df.sparkSession
    plan = GroupOrder.plan(df, keys, order_by)
    columns = ", ".join(df.columns)
    group_key = struct(*keys)
    weighted_query = f"SELECT *, 1L AS _copies FROM ({query})"
    if plan.heavy_ties:
        weighted_query = (
            f"SELECT {columns}, count(*) AS _copies FROM ({query}) GROUP BY {columns}"
        )
    running_total_query = f"""
        WITH large AS (
            SELECT _large FROM (SELECT {group_key} AS _large, count(*) AS n FROM ({query}) GROUP BY 1)
            WHERE n > {2 * get_min_slice_rows(spark)} ORDER BY n DESC, _large LIMIT {MAX_SLICED_GROUPS}
        ), sliced AS (
            SELECT /*+ BROADCAST(large) */ *,
                   struct({group_key} AS owner, nvl2(_large, {struct(*slice_by)}, NULL) AS part) _slice
            FROM ({weighted_query}) LEFT JOIN large ON _large = {group_key}
        ), carries AS (
            SELECT _slice, sum(n) OVER (PARTITION BY _slice.owner ORDER BY _slice.part) - n _carry
            FROM (SELECT _slice, sum(_copies) n FROM sliced WHERE _large IS NOT NULL GROUP BY 1)
        )
        SELECT {columns}, _copies, coalesce(_carry, 0) + sum(_copies) OVER (
                   PARTITION BY _slice ORDER BY {", ".join(order_by)} ROWS UNBOUNDED PRECEDING
               ) AS _last
        FROM sliced LEFT JOIN carries USING (_slice)
    """
    if not plan.heavy_ties:
        return (
            f"SELECT {columns}, _last AS sequence_number FROM ({running_total_query})"
        )
    explode_blocks, explode_copies = _build_expansion_generators(spark)
    return f"""
        SELECT {columns}, _last - _copies + _copy AS sequence_number FROM (
            SELECT *, {explode_copies} FROM (
                SELECT /*+ REPARTITION({get_shuffle_partitions(spark)}, {columns}, _before) */ *
                FROM (SELECT *, {explode_blocks} FROM ({running_total_query}))
            )
        )
    """
