"""Vector search over a sharded index, running every query block against every shard.

Shards and blocks are hash-partitioned by id, so their sizes are balanced regardless of the vector
distribution. A task processes one shard and one block at a time, and each shard returns only its
top ``k`` results per query.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.session import get_shuffle_partitions
from tidemark.sources.scratch import materialize

# Size limit per shard or block. High-dimensional vectors get fewer rows per block to stay under it.
_MAX_BLOCK_BYTES = 32 << 20
_TASKS_PER_PARTITION = 8


class Shard(Protocol):
    """A search index over one partition of the vectors."""

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, excluding ``query_id``."""


@dataclass(frozen=True)
class Vectors:
    """Materialised rows with a unique long ``id`` and a ``vector`` of length ``dimension``."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, vector: Column, dimension: int | None = None
    ) -> Vectors:
        """Select the rows with a non-null key and a vector of length ``dimension``.

        ``dimension`` defaults to the most common length. Rows are deduplicated by key, keeping the
        minimum vector.
        """
        df = df.select(
            batches.column(key).cast("long").alias("id"), vector.alias("vector")
        )
        df = (
            df.filter("id IS NOT NULL")
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        df = materialize(df, "vectors").filter("array_size(vector) > 0")
        dimension_counts_df = df.groupBy(
            F.array_size("vector").alias("dimension")
        ).count()
        if dimension is not None:
            dimension_counts_df = dimension_counts_df.filter(
                F.col("dimension") == dimension
            )
        dimension, count = dimension_counts_df.orderBy(
            F.desc("count"), F.desc("dimension")
        ).first() or (0, 0)
        return cls(df.filter(F.array_size("vector") == dimension), count, dimension)

    def in_blocks(
        self, block_size: int, build_fn: Callable[[np.ndarray, np.ndarray], object]
    ) -> Blocks:
        """Partition the rows into blocks and apply ``build_fn`` to each one's sorted ids and matrix."""
        block_size = max(
            1, min(block_size, _MAX_BLOCK_BYTES // (8 * max(self.dimension, 1)))
        )
        num_blocks = max(1, math.ceil(self.count / block_size))
        batches.distribute_library(self.rows.sparkSession)
        bucketed_df = self.rows.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(num_blocks))
        )
        grouped = bucketed_df.repartition(
            _get_num_tasks(bucketed_df, num_blocks), "block"
        ).groupBy("block")

        def serialize_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("id")
            content = pickle.dumps(
                build_fn(block["id"].to_numpy(), vectors_to_matrix(block["vector"]))
            )
            return pa.table({"block": block["block"][:1], "content": [content]})

        return Blocks(
            grouped.applyInArrow(serialize_block, "block long, content binary"),
            num_blocks,
        )


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``block`` index less than ``count`` and the block's pickled ``content``."""

    rows: DataFrame
    count: int

    def stored(self) -> Blocks:
        return Blocks(materialize(self.rows, "index"), self.count)


def is_finite_vector(vector: Column) -> Column:
    """Return whether every element of an array of doubles is non-null and finite."""
    return F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    )


def vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def search_shards(
    shards: Blocks,
    queries: Vectors,
    k: int,
    score_type: str,
    score_order: Column,
    block_size: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and ``score`` for each query's top ``k``.

    Scores have type ``score_type`` and are ranked best first by ``score_order``. Ties are broken by
    the smaller id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks = queries.in_blocks(block_size, lambda ids, vectors: (ids, vectors))
    shards_df = shards.rows.selectExpr(
        "block AS shard",
        f"explode(sequence(0L, {query_blocks.count - 1})) AS asked",
        "content AS index",
    )
    queries_df = query_blocks.rows.selectExpr(
        f"explode(sequence(0L, {shards.count - 1})) AS shard",
        "block AS asked",
        "content AS queries",
    )
    num_tasks = _get_num_tasks(shards_df, shards.count * query_blocks.count)
    shards_df, queries_df = (
        df.repartition(num_tasks, "shard", "asked") for df in (shards_df, queries_df)
    )
    pairs_df = shards_df.join(queries_df.hint("merge"), ["shard", "asked"]).select(
        "index", "queries"
    )
    schema = f"query_id long, neighbour_id long, score {score_type}"
    candidates_df = batches.map_batches(pairs_df, partial(_search_pairs, k=k), schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "neighbour_id")
    )
    ranked_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _get_num_tasks(df: DataFrame, num_work_items: int) -> int:
    """Return an explicit task count, since Spark's size-based estimate understates the compute cost."""
    return min(
        4 * num_work_items,
        _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    )


def _search_pairs(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        for pickled_shard, pickled_queries in zip(batch["index"], batch["queries"]):
            shard: Shard = pickle.loads(pickled_shard.as_buffer())
            query_ids, vectors = pickle.loads(pickled_queries.as_buffer())
            neighbour_ids, scores = zip(
                *(shard.search(*query, k) for query in zip(vectors, query_ids))
            )
            columns = [
                np.repeat(query_ids, list(map(len, neighbour_ids))),
                *map(np.concatenate, (neighbour_ids, scores)),
            ]
            yield pa.record_batch(columns, ["query_id", "neighbour_id", "score"])
