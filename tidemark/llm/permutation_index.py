"""Approximate nearest neighbour search with a permutation index (Amato and Savino, InfoScale 2008).

Nearby vectors rank the pivots by distance in a similar order. Each vector is therefore represented
by an ordered list of its nearest pivots, and added to each pivot's posting list with that position.
A query reads the posting lists of its own nearest pivots, ranks the vectors by the Spearman
footrule distance between the two permutations, and reranks the top candidates by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.fitting import stratified_sample
from tidemark.llm.vectors import (
    Blocks,
    Vectors,
    is_finite_vector,
    vectors_to_matrix,
    search_shards,
)
from tidemark.llm.words import lengths_to_offsets

_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded inverted index over all valid vectors.

    A row is excluded, as a candidate and as a query, if its key is null or its vector is null,
    empty, zero, has a null or non-finite component, or is not of the most common dimension. Rows
    are deduplicated by key. Other columns are ignored, and empty input gives an empty result.
    """

    shards: Blocks
    dimension: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        pivots: int = 1_024,
        prefix: int = 128,
        rerank_factor: int = 32,
        sample_size: int = 4_096,
        shard_size: int = 16_384,
    ) -> PermutationIndex:
        """Select ``pivots`` from a sample of at most ``sample_size`` vectors, then index every row.

        Each vector is indexed under its ``prefix`` nearest pivots. A search reranks
        ``rerank_factor * k`` candidates per shard, and doubles that depth while results improve.
        """
        vectors = Vectors.of(df, key, _valid_vector_or_null(vector))
        candidates_df = vectors.rows.select(F.lit(0).alias("all"), "id", "vector")
        sample = stratified_sample(candidates_df, "all", sample_size, F.xxhash64("id"))
        sample = sample.toArrow().sort_by("draw")
        pivot_vectors = (
            _select_farthest_first_pivots(vectors_to_matrix(sample["vector"]), pivots)
            if len(sample)
            else None
        )
        broadcast_pivots = batches.broadcast(pivot_vectors)
        shards = vectors.in_blocks(
            shard_size,
            lambda *block: InvertedFiles(
                *block, broadcast_pivots.value, prefix, rerank_factor
            ),
        )
        return cls(shards.stored(), vectors.dimension)

    def nearest(
        self,
        queries_df: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        block_size: int = 4_096,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding its own id.

        The output columns are ``query_id``, ``rank``, ``neighbour_id`` and ``score``, the exact
        Euclidean distance. Ties are broken by the smaller id.
        """
        query_vectors = Vectors.of(
            queries_df, key, _valid_vector_or_null(vector), self.dimension
        )
        return search_shards(
            self.shards, query_vectors, k, "double", F.asc("score"), block_size
        )


class InvertedFiles:
    """One index shard: for each pivot, a posting list of rows and the pivot's position in each."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        prefix: int,
        rerank_factor: int,
    ):
        self.ids = ids
        self.vectors = vectors
        self.rerank_factor = rerank_factor
        self.prefix = min(prefix, len(pivots))
        self.centre = pivots.mean(axis=0)
        self.pivots = pivots - self.centre
        self.half_squares = np.square(self.pivots).sum(axis=1) / 2

        chunks = np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
        pivot_indices = np.concatenate(
            [self.permutations(chunk) for chunk in chunks]
        ).ravel()
        rows, positions = np.divmod(
            np.argsort(pivot_indices, kind="stable"), self.prefix
        )
        split_offsets = lengths_to_offsets(
            np.bincount(pivot_indices, minlength=len(pivots))
        )[1:-1]
        self.rows = np.split(rows.astype(np.min_scalar_type(len(ids))), split_offsets)
        self.positions = np.split(
            positions.astype(np.min_scalar_type(self.prefix)), split_offsets
        )

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        distance_scores = self.half_squares - (vectors - self.centre) @ self.pivots.T
        nearest = np.argsort(distance_scores, axis=1)[:, : self.prefix]
        return nearest.astype(np.min_scalar_type(len(self.pivots)))

    def footrule(self, query: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to the query: the sum of pivot position differences.

        A missing pivot is ranked just after the prefix. Each row starts at the distance between
        disjoint permutations, and the contribution of each shared pivot is subtracted.
        """
        permutation = self.permutations(query[None])[0]
        rows = np.concatenate([self.rows[pivot] for pivot in permutation])
        max_positions = [
            np.maximum(self.positions[pivot], position)
            for position, pivot in enumerate(permutation)
        ]
        overlap = np.bincount(
            rows, self.prefix - np.concatenate(max_positions), len(self.ids)
        )
        return self.prefix * (self.prefix + 1) - 2 * overlap.astype(np.int64)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        num_rows = len(self.ids)
        ranked = (
            np.sort(self.footrule(query) * num_rows + np.arange(num_rows)) % num_rows
        )
        ranked = ranked[self.ids[ranked] != query_id]
        best_rows, distances = ranked[:0], np.zeros(0)
        num_reranked, depth = 0, self.rerank_factor * k
        while len(new_rows := ranked[num_reranked:depth]):
            candidates = np.append(best_rows, new_rows)
            new_distances = np.sqrt(
                np.square(self.vectors[new_rows] - query).sum(axis=1)
            )
            distances = np.append(distances, new_distances)
            top_k = np.lexsort((candidates, distances))[:k]
            improved = top_k.max() >= len(best_rows)
            best_rows = candidates[top_k]
            distances = distances[top_k]
            if not improved:
                break
            num_reranked, depth = depth, 2 * depth
        return self.ids[best_rows], distances


def _valid_vector_or_null(column_name: str) -> Column:
    vector = batches.column(column_name).cast("array<double>")
    return F.when(is_finite_vector(vector) & F.exists(vector, lambda x: x != 0), vector)


def _select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, which avoids wasting pivots on duplicates."""
    centred = sample - sample.mean(axis=0)
    squared_norms = np.square(centred).sum(axis=1)
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots, len(sample))):
        selected.append(row := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            squared_norms + squared_norms[row] - 2 * (centred @ centred[row]),
        )
        min_sq_distances[row] = -np.inf
    return sample[selected]
