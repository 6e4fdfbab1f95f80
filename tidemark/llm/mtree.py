"""Exact top-k inner-product search in M-trees (Ciaccia, Patella and Zezula, VLDB 1997).

The inner product is not a metric, but adding one coordinate maps all vectors onto a sphere, where
a higher product means a smaller Euclidean distance (Bachrach et al., RecSys 2014). Distances are
only used for traversal and pruning. Scores are exact integers, and ties are broken by id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.vectors import Blocks, Vectors, is_finite_vector, search_shards

# Below this squared norm, just under 2 ** 63, the inner product of two vectors fits in a long.
_MAX_SQUARED_LENGTH = 9.2e18
# Relative tolerance on the search radius, so that rounding error never prunes a tie.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MTreeIndex:
    """Sharded M-trees over all valid vectors, with components quantised to ``floor(scale * x)``.

    Rows are excluded, both as candidates and as queries, if their key is null or their vector is
    null, is empty, has a null or non-finite component, differs from the most common dimension, or
    has a norm so large that inner products could overflow a long. Zero vectors are included. Rows
    are deduplicated by key. Other columns are ignored, and empty input gives an empty result.
    """

    shards: Blocks
    dimension: int
    scale: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        scale: float = 1.0,
        leaf_capacity: int = 512,
        fan_out: int = 16,
        shard_size: int = 16_384,
    ) -> MTreeIndex:
        """Bulk-load one tree per shard.

        Leaves hold at most ``leaf_capacity`` entries and internal nodes at most ``fan_out``.
        """
        if min(leaf_capacity, fan_out) < 2:
            raise ValueError("a page must hold at least two entries")
        vectors = Vectors.of(df, key, _quantise_vector(vector, scale))
        build_tree = partial(MTree, leaf_capacity=leaf_capacity, fan_out=fan_out)
        return cls(
            vectors.in_blocks(shard_size, build_tree).stored(), vectors.dimension, scale
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector: str = "embedding",
        block_size: int = 2_048,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring neighbours per query, excluding the query's own id.

        The output columns are ``query_id``, ``rank``, ``neighbour_id`` and ``score``, the integer
        inner product. Ties go to the smaller id.
        """
        query_vectors = Vectors.of(
            queries, key, _quantise_vector(vector, self.scale), self.dimension
        )
        return search_shards(
            self.shards, query_vectors, k, "long", F.desc("score"), block_size
        )


class MTreeNode(NamedTuple):
    """A tree node. Each entry has a vector, a distance to the parent vector and a covering radius.

    ``targets`` holds vector ids in a leaf and child node indices in an internal node.
    """

    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    targets: np.ndarray
    is_leaf: bool


class MTree:
    """A balanced M-tree, built bottom-up. ``computed`` counts inner products across searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_capacity: int, fan_out: int
    ):
        squared_norms = np.square(vectors.astype(float)).sum(axis=1)
        self.radius = math.sqrt(squared_norms.max())
        self.pages: list[MTreeNode] = []
        self.computed = 0

        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng = np.random.default_rng(0)
        indices = np.arange(len(ids))
        radii = np.zeros(len(ids))
        targets = ids
        while not self.pages or len(indices) > 1:
            is_leaf, parent_entries = not self.pages, []
            for cluster in _cluster_points(
                points[indices], leaf_capacity if is_leaf else fan_out, rng
            ):
                members = indices[cluster]
                centre = members[
                    _euclidean_distances(
                        points[members], points[members].mean(axis=0)
                    ).argmin()
                ]
                parent_distances = _euclidean_distances(points[members], points[centre])
                parent_entries.append(
                    (centre, (parent_distances + radii[cluster]).max(), len(self.pages))
                )
                node_vectors = vectors[members].astype(float)
                self.pages.append(
                    MTreeNode(
                        node_vectors,
                        parent_distances,
                        radii[cluster],
                        targets[cluster],
                        is_leaf,
                    )
                )
            indices, radii, targets = map(np.array, zip(*parent_entries))

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores using best-first search.

        Nodes are visited in order of their distance lower bound until none can improve the result.
        An entry is pruned without being scored if its stored distance to the parent differs from
        the query's by more than its radius plus the distance of the current k-th best result.
        """
        query_norm = math.sqrt(np.square(query.astype(float)).sum())
        # Scaling the query onto the sphere preserves the ranking and tightens the bounds.
        query_scale = self.radius / query_norm if query_norm else 0.0
        squared_norm_sum = self.radius**2 + (query_scale * query_norm) ** 2
        # Doubles are faster to multiply, and exact as long as no sum can exceed 2 ** 53.
        query = query.astype(float if query_norm * self.radius < 2.0**52 else np.int64)

        def to_distance(scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sum - 2 * query_scale * scores, 0))

        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0, query.dtype)
        kth_score, search_radius = -math.inf, math.inf
        frontier = [(0.0, len(self.pages) - 1, 0.0)]
        while frontier and frontier[0][0] <= search_radius:
            _, node_index, query_distance = heapq.heappop(frontier)
            vectors, parent_distances, radii, targets, is_leaf = self.pages[node_index]
            (unpruned,) = (
                abs(parent_distances - query_distance) - radii <= search_radius
            ).nonzero()
            if len(unpruned) < len(targets):
                vectors = vectors[unpruned]
                radii = radii[unpruned]
                targets = targets[unpruned]
            scores = vectors.astype(query.dtype, copy=False) @ query
            self.computed += len(scores)
            if not is_leaf:
                distances = to_distance(scores)
                lower_bounds = distances - radii
                for entry in zip(
                    lower_bounds.tolist(), targets.tolist(), distances.tolist()
                ):
                    heapq.heappush(frontier, entry)
            elif len(candidates := (scores >= kth_score).nonzero()[0]):
                candidates = candidates[targets[candidates] != query_id]
                top_ids = np.concatenate([top_ids, targets[candidates]])
                top_scores = np.concatenate([top_scores, scores[candidates]])
                top_indices = np.lexsort((top_ids, -top_scores))[:k]
                top_ids = top_ids[top_indices]
                top_scores = top_scores[top_indices]
                if len(top_ids) == k:
                    kth_score = top_scores[-1]
                    search_radius = (
                        to_distance(top_scores[-1]) + _DISTANCE_TOLERANCE * self.radius
                    )
        return top_ids, top_scores.astype(np.int64)


def _quantise_vector(column_name: str, scale: float) -> Column:
    scaled = F.transform(
        batches.column(column_name).cast("array<double>"), lambda x: x * float(scale)
    )
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = is_finite_vector(scaled) & (squared_norm < _MAX_SQUARED_LENGTH)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def _euclidean_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=1))


def _cluster_points(
    points: np.ndarray, capacity: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the indices of clusters of at most ``capacity`` nearby points.

    Points are assigned to the nearest of a few seeds, each sampled with probability proportional
    to its squared distance from the earlier seeds (k-means++ seeding). If the split is heavily
    skewed, for example by duplicate points, the cluster is halved instead.
    """
    pending = [np.arange(len(points))]
    while pending:
        cluster = pending.pop()
        if len(cluster) <= capacity:
            yield cluster
            continue
        members = points[cluster]
        min_sq_distances = (
            _euclidean_distances(members, members[rng.integers(len(cluster))]) ** 2
        )
        assignments = np.zeros(len(cluster), int)
        for seed_index in range(1, min(16, math.ceil(len(cluster) / capacity))):
            if min_sq_distances.any():
                seed_point = members[
                    rng.choice(
                        len(cluster), p=min_sq_distances / min_sq_distances.sum()
                    )
                ]
                sq_distances = _euclidean_distances(members, seed_point) ** 2
                assignments[sq_distances < min_sq_distances] = seed_index
                min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        if np.bincount(assignments).max() > 0.95 * len(cluster):
            pending += np.array_split(
                cluster[np.lexsort((min_sq_distances, assignments))], 2
            )
        else:
            pending += [
                cluster[assignments == seed_index]
                for seed_index in np.unique(assignments)
            ]
