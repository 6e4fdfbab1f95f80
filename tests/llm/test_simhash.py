import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tests.tables import sort_rows, values
from tidemark.llm.simhash import SimHash
from tidemark.session import configured


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_pairs_within_distance(nodes, max_distance):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_corpus():
    words = generate_text("chain", 1_500).split()
    edited_texts = [
        " ".join(["changed"] * 4 * step + words[4 * step :]) for step in range(4)
    ]
    prefix_texts = [" ".join(words[:size]) for size in range(1_000, 1_060, 3)]
    texts = [
        *edited_texts,
        *prefix_texts,
        *(generate_text(n, 1 + n) for n in range(20)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
    ]
    texts += ["Same  WORDS\there", "same words here", "ÄB c d", "äb c d"] + [
        "a copy"
    ] * 30
    random.Random(1).shuffle(texts)
    edge_case_rows = [
        (None, "a copy"),
        (None, "has no id"),
        (5, texts[5]),
        (6, "shares an id"),
    ]
    return [*enumerate(texts), *edge_case_rows]


@pytest.fixture(scope="module")
def expected():
    fingerprint_rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in generate_corpus()
    ]
    nodes = {fingerprint for _, fingerprint in fingerprint_rows}
    components = find_connected_components(nodes, find_pairs_within_distance(nodes, 2))
    assert (
        max(map(len, components.values())) > 3
    ), "the corpus must hold a chain of near copies"
    rows_with_id = sorted(
        (row for row in fingerprint_rows if row[0] is not None), reverse=True
    )
    min_id_by_component = {
        components[fingerprint]: doc_id for doc_id, fingerprint in rows_with_id
    }
    return [
        (doc_id, fingerprint, min_id_by_component.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprint_rows
    ]


def test_fingerprints_and_components_match_brute_force(spark, expected):
    assert values(
        SimHash().components(create_documents_df(spark, generate_corpus()))
    ) == sort_rows(expected)


def test_deduplicate_keeps_one_row_per_component_and_preserves_schema(spark, expected):
    docs = create_documents_df(spark, generate_corpus())
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in values(deduplicated_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        {row[:2] for row in expected if row[0] == row[2]}
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(2, 32), (2, 8), (0, 32), (1, 64), (3, 16), (4, 1)]
)
def test_grid_join_components_match_brute_force(spark, distance, segments):
    rng, nodes = random.Random(distance), set()
    for bits in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(12):
            nodes.add(to_signed_int64(bits))
            start = rng.choice([0, 30, 58, None])
            bit_positions = range(64) if start is None else range(start, start + 6)
            bits ^= sum(
                1 << bit
                for bit in rng.sample(bit_positions, rng.randint(1, distance + 1))
            )
    simhash = SimHash(max_distance=distance, segments=segments)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        edges = values(
            simhash.links(table(spark, "node long", [(node,) for node in nodes]))
        )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_pairs_within_distance(nodes, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    nodes = [
        0,
        *(to_signed_int64(1 << a | 1 << b) for a in range(40) for b in range(a + 1)),
    ]
    edges = values(
        SimHash().links(table(spark, "node long", [(node,) for node in nodes]))
    )
    assert len(find_connected_components(nodes, edges)[0]) == len(nodes)
    assert len(edges) < len(find_pairs_within_distance(nodes, 2)) / 5


def make_same_cell_fingerprint(selector):
    """Return a fingerprint with one bit set per segment, chosen by the bits of ``selector``."""
    return to_signed_int64(
        sum(1 << 2 * segment + (selector >> segment & 1) for segment in range(32))
    )


@pytest.mark.parametrize("max_cell", [1, 5, 256])
def test_components_match_brute_force_with_skewed_cells(spark, max_cell):
    rng = random.Random(max_cell)
    same_cell_nodes = [
        make_same_cell_fingerprint(selector)
        for selector in rng.sample(range(2**12), 400)
    ]
    perturbed_nodes = [
        node ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63)
        for node in same_cell_nodes[:60]
    ]
    nodes = {*same_cell_nodes, *perturbed_nodes, 0, 1}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        edges = values(
            SimHash(max_cell=max_cell).links(table(spark, "node long", zip(nodes)))
        )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_pairs_within_distance(nodes, 2)
    )


def test_many_fingerprints_with_same_embedding_avoid_all_pairs_comparison(spark):
    nodes = [
        make_same_cell_fingerprint(selector)
        for selector in range(2**15)
        if selector.bit_count() % 2 == 0
    ]
    hub_node = make_same_cell_fingerprint(1)
    edges = values(SimHash().links(table(spark, "node long", zip([hub_node, *nodes]))))
    expected_component = {
        node for node in nodes if ((node ^ hub_node) % 2**64).bit_count() <= 2
    } | {hub_node}
    assert (
        {node for edge in edges for node in edge}
        == find_connected_components(expected_component, edges)[hub_node]
        == expected_component
    )


def test_embedding_distance_never_exceeds_hamming_distance():
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 500), np.uint64)
    for segments in (1, 8, 32):
        embed = SimHash(segments=segments).embed
        assert (abs(embed(a) - embed(b)).sum(axis=1) <= np.bitwise_count(a ^ b)).all()


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        values(SimHash().components(empty_df))
        == values(SimHash().deduplicate(empty_df))
        == []
    )


def test_segment_count_must_divide_fingerprint_width():
    with pytest.raises(ValueError, match="do not divide"):
        SimHash(segments=5)
