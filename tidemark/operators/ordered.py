"""Skew-resistant window functions for groups of any size.

Spark sorts each window partition in a single task, which adaptive query execution cannot split.
This module samples the data to find oversized groups and range-partitions them into slices along
the sort order. The window runs per slice, and a small table with one summary per slice carries
running totals and lag/lead values across slice boundaries. Sampling affects only the boundaries,
never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import (
    is_in,
    literal,
    to_aliased_columns,
    search_sorted,
    struct,
)
from tidemark.session import get_min_slice_rows, get_shuffle_partitions

MAX_SLICES = 8_192

_SLICES_PER_PARTITION = 16
_SAMPLES_PER_SLICE = 16
_MAX_SAMPLES = 2 * MAX_SLICES * _SAMPLES_PER_SLICE
_FULL_PRECISION_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC')"
)


@dataclass(frozen=True)
class _SlicedWindowFunction:
    """A window function decomposed into per-slice and cross-slice SQL expressions."""

    within: str
    """The window expression evaluated within a slice, with a ``{window}`` placeholder."""
    summary: str
    """The aggregate that summarizes one slice."""
    across: str = "last({}, true)"
    """The aggregate over the summaries of all preceding slices, ordered by ``direction``."""
    merge: str = "coalesce({}, {})"
    """The expression that combines the per-slice result with the carry-over value."""
    direction: str = "ASC"


@dataclass(frozen=True)
class GroupOrder:
    """A sort order within groups, with the boundaries that split oversized groups into slices.

    ``keys`` are column names; nulls group together. ``order`` holds SQL expressions, each sorted
    ascending with nulls first. Results may have an extra ``_slice`` column, which lets the next
    window operation reuse the same shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_oversized: str | None = None
    slice_number: str = "int(NULL)"
    heavy_ties: bool = False
    """Whether rows tied on the full sort key overflow a slice, which no boundary can split."""

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> GroupOrder:
        """Count and sample ``df`` to choose slice boundaries, reusable for derived DataFrames."""
        spark, keys, order_by = df.sparkSession, tuple(keys), tuple(order_by)
        total_rows = df.count()
        num_partitions = get_shuffle_partitions(spark)
        num_slices = min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
        slice_rows = max(get_min_slice_rows(spark), total_rows // num_slices)
        # A group smaller than half an average partition is too small to cause a straggler task.
        skew_threshold = max(2 * slice_rows, total_rows // (2 * num_partitions))
        if total_rows <= skew_threshold:
            return cls(keys, order_by)

        group_hash = fingerprint(*keys)
        sort_key = struct(
            f"{group_hash} AS g",
            *(f"{expr} AS o{i}" for i, expr in enumerate(order_by)),
        )
        fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
        sort_keys_df = df.sample(fraction, seed=0).selectExpr(f"{sort_key} AS place")
        sample_rows = (
            sort_keys_df.orderBy("place")
            .limit(_MAX_SAMPLES)
            .selectExpr(
                "place.g", f"to_json(place, {_FULL_PRECISION_OPTIONS}) AS place"
            )
            .collect()
        )

        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        oversized_groups, boundaries = [], []
        for group_id, group_rows in groupby(sample_rows, key=lambda row: row.g):
            sampled_keys = [row.place for row in group_rows]
            if len(sampled_keys) > skew_threshold * fraction:
                oversized_groups.append(group_id)
                boundaries += sampled_keys[stride::stride]
        if not oversized_groups:
            return cls(keys, order_by)

        distinct_boundaries = list(dict.fromkeys(boundaries))
        boundaries_json = literal(f"[{','.join(distinct_boundaries)}]")
        boundary_array = f"from_json({boundaries_json}, 'array<{sort_keys_df.dtypes[0][1]}>', {_FULL_PRECISION_OPTIONS})"
        is_oversized = is_in(group_hash, oversized_groups)
        return cls(
            keys,
            order_by,
            is_oversized,
            f"if({is_oversized}, {search_sorted(sort_key, boundary_array, len(distinct_boundaries))}, NULL)",
            heavy_ties=any(lower == upper for lower, upper in pairwise(boundaries)),
        )

    def led_by(self, condition: str) -> GroupOrder:
        """Return a copy that sorts rows matching ``condition`` first within each group."""
        first_slice = f"if({self.is_oversized or 'false'}, 0, NULL)"
        return replace(
            self,
            order=(f"NOT ({condition})", *self.order),
            slice_number=f"if({condition}, {first_slice}, {self.slice_number})",
        )

    def running_total(self, df: DataFrame, weight: str, into: str) -> DataFrame:
        """Add the cumulative sum of a non-null ``weight`` within each group."""
        func = _SlicedWindowFunction(
            within=f"sum({weight}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
            summary=f"sum({weight})",
            across="sum({})",
            merge="{} + coalesce({}, 0)",
        )
        return self._scan(df, {into: func})

    def previous(self, df: DataFrame, value: str, into: str) -> DataFrame:
        """Add the ``lag`` of a non-null ``value``; null on the group's first row."""
        func = _SlicedWindowFunction(
            f"lag({value}) OVER ({{window}})", f"max_by({value}, {struct(*self.order)})"
        )
        return self._scan(df, {into: func})

    def following(self, df: DataFrame, value: str, into: str) -> DataFrame:
        """Add the ``lead`` of a non-null ``value``; null on the group's last row."""
        func = _SlicedWindowFunction(
            f"lead({value}) OVER ({{window}})",
            f"min_by({value}, {struct(*self.order)})",
            direction="DESC",
        )
        return self._scan(df, {into: func})

    def fill_forward(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Forward-fill nulls in ``columns`` with the group's last preceding non-null value."""
        window_funcs = {
            column: _SlicedWindowFunction(
                f"last({column}, true) OVER ({{window}} ROWS UNBOUNDED PRECEDING)",
                f"max_by({column}, {struct(*self.order)}) FILTER (WHERE {column} IS NOT NULL)",
            )
            for column in columns
        }
        return self._scan(df, window_funcs)

    def _scan(
        self, df: DataFrame, window_funcs: Mapping[str, _SlicedWindowFunction]
    ) -> DataFrame:
        keys = ", ".join(self.keys)
        order_by = ", ".join(self.order)
        if self.is_oversized is None:
            window = f"PARTITION BY {keys} ORDER BY {order_by}"
            return df.withColumns(
                {
                    name: F.expr(func.within.format(window=window))
                    for name, func in window_funcs.items()
                }
            )

        if "_slice" not in df.columns:
            df = df.selectExpr("*", f"{self.slice_number} AS _slice")
        carryover_df = self._carries(df, window_funcs)
        join_condition = " AND ".join(
            f"{key} <=> _of_{key}" for key in (*self.keys, "_slice")
        )
        window = f"PARTITION BY {keys}, _slice ORDER BY {order_by}"
        result_columns = {
            name: F.expr(
                func.merge.format(func.within.format(window=window), f"_carry_{name}")
            )
            for name, func in window_funcs.items()
        }
        # Safe to broadcast: at most one row per slice, and the sample size bounds the slice count.
        joined_df = df.join(F.broadcast(carryover_df), F.expr(join_condition), "left")
        return joined_df.withColumns(result_columns).drop(*carryover_df.columns)

    def _carries(
        self, df: DataFrame, window_funcs: Mapping[str, _SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the values carried into each slice of an oversized group from preceding slices."""
        summaries_df = (
            df.filter(self.is_oversized)
            .groupBy(*self.keys, "_slice")
            .agg(
                *to_aliased_columns(
                    **{name: func.summary for name, func in window_funcs.items()}
                )
            )
        )
        return summaries_df.selectExpr(
            *(f"{key} AS _of_{key}" for key in (*self.keys, "_slice")),
            *(
                f"{func.across.format(name)} OVER (PARTITION BY {', '.join(self.keys)}"
                f" ORDER BY _slice {func.direction}"
                f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carry_{name}"
                for name, func in window_funcs.items()
            ),
        )
