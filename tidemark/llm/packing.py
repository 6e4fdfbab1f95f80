"""Bin packing of pieces into training sequences without truncation (Ding et al., ICML 2024).

Best-fit packing is sequential, so it is parallelised as a tree reduction. Each group of pieces is
packed independently with best-fit decreasing, and its nearly full bins are final. Underfull bins
from several groups become the items of the next round, until one group remains or no groups can
be merged.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.sources.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    group_size: int = 50_000,
    fan_in: int = 8,
    min_fill_ratio: float = 0.98,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``; pieces are contiguous from offset 0.

    Each task packs about ``group_size`` lengths regardless of row contents, and the full rows are
    shuffled only once. Duplicate rows are separate pieces, and ties between bins go to the earlier
    one. A null length counts as 0; a length that is negative or above ``capacity`` raises an error.
    Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives empty output.
    Which pieces share a sequence depends on how the input is partitioned.
    """
    if fan_in < 2 or group_size < 1:
        raise ValueError("fan_in must be at least 2 and group_size at least 1")
    size = F.coalesce(batches.column(length).cast("long"), F.lit(0)).alias("size")
    rows_df = pieces.select(F.struct("*").alias("row"), size)
    rows_df = materialize(
        rows_df.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    is_valid_size = F.col("size").between(0, capacity)
    num_pieces, num_invalid = rows_df.select(
        F.count("*"), F.count_if(~is_valid_size)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces do not fit a sequence of {capacity}")

    num_groups = max(1, math.ceil(num_pieces / group_size))
    items_df = rows_df.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
    )
    round_dfs = [_run_best_fit_round(items_df, capacity)]
    while num_groups > 1:
        underfull_df = round_dfs[-1].filter(
            f"item = bin AND load < {min_fill_ratio * capacity}"
        )
        next_num_groups = max(
            math.ceil(num_groups / fan_in), math.ceil(underfull_df.count() / group_size)
        )
        if next_num_groups >= num_groups:
            break
        parent_group_expr = f"group * {next_num_groups} DIV {num_groups} AS group"
        items_df = underfull_df.selectExpr("item", "load AS size", parent_group_expr)
        round_dfs.append(_run_best_fit_round(items_df, capacity))
        num_groups = next_num_groups

    assignments_df = round_dfs.pop()
    for round_df in reversed(round_dfs):
        bin_mapping_df = assignments_df.selectExpr(
            "item AS bin", "bin AS final", "offset AS shift"
        )
        assignments_df = round_df.join(bin_mapping_df, "bin", "left").selectExpr(
            "item", "nvl(final, bin) AS bin", "offset + nvl(shift, 0) AS offset"
        )
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_columns = [F.col("row")[name].alias(name) for name in passthrough_names]
    return rows_df.join(assignments_df, "item").select(
        *passthrough_columns, F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame, ids: str = "ids") -> DataFrame:
    """Concatenate binary ``ids`` per ``sequence_id`` and list piece offsets as ``boundaries``."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", batches.column(ids).alias("ids")))
    )
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
        ).alias("ids"),
        F.col("parts.offset").alias("boundaries"),
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset. A bin's id is the index of its first item."""
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        best_fit_index = bisect.bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        bisect.insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _run_best_fit_round(items_df: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``group`` and materialize each item's ``bin``, ``offset`` and bin ``load``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit_decreasing(sizes, capacity)
        loads = np.bincount(bins, sizes).astype(np.int64)[bins]
        columns = [
            group["item"],
            group["group"],
            group["item"].take(bins),
            offsets,
            loads,
        ]
        return pa.table(columns, ["item", "group", "bin", "offset", "load"])

    batches.distribute_library(items_df.sparkSession)
    schema = "item long, group long, bin long, offset long, load long"
    return materialize(
        items_df.groupBy("group").applyInArrow(pack_group, schema), "bins"
    )
