import math

import numpy as np
import pytest

from tests.llm.corpus import table
from tests.tables import values
from tidemark.llm.mtree import MTree, MTreeIndex
from tidemark.llm.permutation_index import InvertedFiles, PermutationIndex

INVALID_VECTOR_ROWS = [
    (900, None),
    (910, []),
    (920, [1.0, None, 1.0, 1.0]),
    (930, [1.0, math.nan, 1.0, 1.0]),
    (940, [1.0, -math.inf, 1.0, 1.0]),
    (950, [1.0, 1.0]),
    (None, [1.0, 1.0, 1.0, 1.0]),
]
ZERO_VECTOR_ROW = (960, [0.0, 0.0, 0.0, 0.0])


def create_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<float>", rows)


def generate_vectors_with_ties():
    """Return (id, vector) rows on a coarse grid, with a third of the vectors identical."""
    grid = np.random.default_rng(0).integers(-8, 9, (150, 4)) / 4
    grid[::3] = grid[0]
    return list(enumerate(grid.tolist(), start=-20))


def brute_force_top_k(rows, k, cost_fn):
    results = []
    for query_id, query_vector in (row for row in rows if row[0] % 10 == 0):
        ranked = sorted(
            (cost_fn(query_vector, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def distance(a, b):
    return math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b)))


def brute_force_top_inner_products(rows, k, scale):
    def negative_inner_product(a, b):
        return -sum(math.floor(scale * x) * math.floor(scale * y) for x, y in zip(a, b))

    return [
        (*row[:3], -row[3])
        for row in brute_force_top_k(rows, k, negative_inner_product)
    ]


def test_mtree_matches_brute_force_across_shards_with_ties_and_invalid_rows(spark):
    rows = [*generate_vectors_with_ties(), ZERO_VECTOR_ROW]
    vectors_df = create_embeddings_df(
        spark, rows + INVALID_VECTOR_ROWS + rows[:30] + [(970, [3e38] * 4)]
    )
    index = MTreeIndex.build(
        vectors_df, scale=3, leaf_capacity=5, fan_out=3, shard_size=60
    )
    result_df = index.top_k(
        vectors_df.filter("nvl(vec_id, 0) % 10 = 0"), k=7, block_size=6
    )
    assert values(result_df) == brute_force_top_inner_products(rows, 7, scale=3)


def test_mtree_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2.0**30, 1.0 + n % 3]) for n in range(12)]
    vectors_df = create_embeddings_df(spark, rows)
    result_df = MTreeIndex.build(vectors_df, leaf_capacity=2).top_k(
        vectors_df.filter("vec_id % 10 = 0"), 20
    )
    assert values(result_df) == brute_force_top_inner_products(rows, 20, scale=1)


def build_clustered_tree():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (40, 16))
    vectors = centroids[rng.integers(40, size=4_000)] + rng.integers(-9, 9, (4_000, 16))
    return vectors, MTree(np.arange(4_000), vectors, leaf_capacity=32, fan_out=8)


def test_mtree_prunes_most_inner_products_on_clustered_data():
    vectors, tree = build_clustered_tree()
    for query in vectors[:50]:
        ids, _ = tree.search(query, -1, 10)
        assert list(ids) == list(np.argsort(-vectors @ query, kind="stable")[:10])
    assert tree.computed < 0.15 * 50 * len(vectors)


def test_mtree_is_balanced_with_bounded_page_sizes():
    _, tree = build_clustered_tree()
    level = tree.pages[-1:]
    while not any(page.is_leaf for page in level):
        assert all(len(page.targets) <= 8 for page in level)
        level = [
            tree.pages[child_index] for page in level for child_index in page.targets
        ]
    assert all(page.is_leaf and len(page.targets) <= 32 for page in level)
    assert sorted(np.concatenate([page.targets for page in level])) == list(
        range(4_000)
    )


@pytest.mark.parametrize("k", [5, 200])
def test_permutation_index_breaks_ties_by_id_and_excludes_invalid_rows(spark, k):
    rows = generate_vectors_with_ties()
    vectors_df = create_embeddings_df(
        spark, [*rows, *INVALID_VECTOR_ROWS, ZERO_VECTOR_ROW, *rows[:30]]
    )
    index = PermutationIndex.build(vectors_df, pivots=16, prefix=6, shard_size=60)
    result_df = index.nearest(
        vectors_df.filter("nvl(vec_id, 0) % 10 = 0"), k, block_size=6
    )
    assert values(result_df) == brute_force_top_k(rows, k, distance)


def test_permutation_index_reaches_90_percent_recall_on_random_vectors(spark):
    points = np.random.default_rng(2).normal(size=(12_000, 64))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors_df = create_embeddings_df(spark, enumerate(points))
    result_df = PermutationIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id % 100 = 0"), 10
    )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, len(points), 100)
        for neighbour_id in np.argsort(-points @ points[query_id])[1:11]
    }
    assert len(
        ground_truth & set(values(result_df, "query_id", "neighbour_id"))
    ) >= 0.9 * len(ground_truth)


def test_inverted_files_compute_footrule_distance_of_truncated_permutations():
    points, pivots = np.split(np.random.default_rng(3).normal(size=(70, 5)), [50])
    index = InvertedFiles(np.arange(50), points, pivots, prefix=6, rerank_factor=1)
    distances = np.linalg.norm(points[:, None] - pivots, axis=2)
    positions = np.minimum(distances.argsort(axis=1).argsort(axis=1), 6)
    assert list(index.footrule(points[7])) == list(
        abs(positions - positions[7]).sum(axis=1)
    )


@pytest.mark.parametrize(
    "rows",
    [[], INVALID_VECTOR_ROWS[:5], [(0, [1.0])]],
    ids=["empty", "unusable", "one"],
)
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = create_embeddings_df(spark, rows)
    assert values(PermutationIndex.build(vectors_df).nearest(vectors_df, 3)) == []
    assert values(MTreeIndex.build(vectors_df).top_k(vectors_df, 3)) == []
