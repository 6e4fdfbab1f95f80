"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import math
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tests.support import get_query_plan
from tests.tables import values
from tidemark.llm import queries
from tidemark.sources.scratch import materialize

TABLES = ("documents", "labels", "embeddings", "pages")
QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.language_id,
        queries.nearest_neighbours,
        queries.simhash_components,
        queries.warc_round_trip,
        queries.top_inner_products,
        queries.sampled_pieces,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.language_model_scores,
        queries.packed_sequences,
    )
}


def run_all_queries(spark, folder):
    def run_query(query):
        result_df = query(spark, str(folder))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
        )
        return result_df.toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES.values())))


@pytest.fixture(scope="module")
def ask(spark, data_dir):
    """Yield a function that runs DuckDB SQL against the sample tables and query results.

    Each result is registered as a view named after its query.
    """
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/sf0.1/{name}.parquet'"
            )
        for name, result in run_all_queries(spark, data_dir / "sf0.1").items():
            connection.register(name, result)
        yield lambda sql: connection.execute(sql).fetchall()


@pytest.mark.parametrize("name", ["warc_round_trip", "top_inner_products"])
def test_result_matches_reference_sql(ask, name):
    expected = ask(f"FROM ({queries.get_expected_sql(name)}) ORDER BY ALL")
    assert ask(f"FROM {name} ORDER BY ALL") == expected


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [
        ("language_id", 3, 1),
        ("toxicity_scores", 5, 0),
        ("quality_scores", 5, 0),
        ("language_model_scores", 7, 2),
    ],
)
def test_every_document_has_finite_score_and_correct_held_out_flag(
    ask, name, folds, fold
):
    doc_ids = [doc_id for (doc_id,) in ask("SELECT doc_id FROM documents ORDER BY 1")]
    expected = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % folds == fold) for doc_id in doc_ids
    ]
    assert (
        ask(f"SELECT doc_id, held_out FROM {name} WHERE isfinite(score) ORDER BY 1")
        == expected
    )


def test_language_id_is_accurate_on_held_out_documents(ask):
    accuracy_sql = "SELECT avg((lang = lang_pred)::INT) FROM language_id JOIN documents USING (doc_id)"
    assert ask(f"{accuracy_sql} WHERE held_out")[0][0] >= 0.99


@pytest.mark.parametrize(
    ("name", "label", "least"),
    [
        ("toxicity_scores", "toxic", [0.99, 0.85]),
        ("quality_scores", "quality", [0.95, 0.99]),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(ask, name, label, least):
    recall_sql = (
        f"SELECT avg((predicted = {label})::INT) FROM {name} JOIN labels USING (doc_id)"
    )
    recalls = ask(f"{recall_sql} WHERE held_out GROUP BY {label} ORDER BY {label}")
    assert all(
        recall >= min_recall
        for (recall,), min_recall in zip(recalls, least, strict=True)
    ), recalls


def test_nearest_neighbours_have_high_recall_and_exact_distances(ask):
    [(recall, max_error)] = ask("""
        SELECT count(score) / count(*), max(abs(score - distance)) FROM (
            SELECT a.vec_id AS query_id, b.vec_id,
                   list_distance(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) AS distance
            FROM embeddings a, embeddings b WHERE a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id
            QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY distance) <= 10
        ) LEFT JOIN nearest_neighbours USING (query_id, vec_id)
    """)
    assert recall >= 0.9 and max_error < 1e-12


def test_near_duplicate_fingerprints_share_a_component(ask):
    [(pair_count, cross_component_count, all_valid_hex)] = ask("""
        WITH prints AS (SELECT *, ('0x' || fingerprint)::UBIGINT AS bits FROM simhash_components)
        SELECT count(*), count_if(a.component_id <> b.component_id),
               bool_and(regexp_full_match(a.fingerprint, '[0-9a-f]{16}'))
        FROM prints a JOIN prints b ON bit_count(xor(a.bits, b.bits)) BETWEEN 1 AND 2
    """)
    assert pair_count > 0 and cross_component_count == 0 and all_valid_hex


def test_sampled_segmentations_decode_to_original_text(ask):
    round_trip_count = ask("SELECT count_if(round_trip) FROM sampled_pieces")
    assert round_trip_count == ask("SELECT count(*) FROM documents")


def test_trigram_model_outperforms_baseline_on_held_out_text(ask):
    assert (
        ask("SELECT sum(score - base_score) FROM language_model_scores WHERE held_out")[
            0
        ][0]
        > 0
    )


@pytest.mark.parametrize("name", ["packed_sequences", "run"])
def test_sequence_count_is_near_optimal(ask, name):
    [(sequence_count, token_count)] = ask(
        f"SELECT count(DISTINCT sequence_id), sum(length) FROM {name}"
    )
    assert math.ceil(token_count / 2048) <= sequence_count <= 1.002 * token_count / 2048


def test_pipeline_deduplicates_and_drops_low_quality_documents(ask):
    retained_docs_sql = "documents SEMI JOIN run USING (doc_id)"
    assert ask(f"SELECT count(*) = count(DISTINCT text) FROM {retained_docs_sql}") == [
        (True,)
    ]
    [(low_quality_retention,), (high_quality_retention,)] = ask("""
        SELECT avg((component_id IN (SELECT doc_id FROM run))::INT)
        FROM simhash_components JOIN labels USING (doc_id) GROUP BY quality ORDER BY quality
    """)
    assert low_quality_retention < 0.03 and high_quality_retention > 0.995


def test_empty_input_returns_empty_results(spark, data_dir, tmp_path):
    for name in TABLES:
        source = data_dir / "sf0.001" / f"{name}.parquet"
        target = tmp_path / f"{name}.parquet"
        duckdb.execute(f"COPY (FROM '{source}' LIMIT 0) TO '{target}'")
    assert {len(result) for result in run_all_queries(spark, tmp_path).values()} == {0}
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/packed"], spark)
    assert spark.read.parquet(f"{tmp_path}/packed").columns[-2:] == [
        "sequence_id",
        "offset",
    ]


def test_each_stage_keeps_expected_rows_on_edge_case_input(spark, tmp_path):
    valid_rows = [
        (n, generate_text(n, 50 + n), "aa" if n % 10 else None) for n in range(100)
    ]
    valid_rows += [
        (None, generate_text("no id", 70)),
        (100, generate_text("long", 30_000), "aa"),
    ]
    no_letter_rows = [
        (200 + n, text, "aa") for n, text in enumerate(EDGE_CASE_TEXTS[:4])
    ]
    # Synthetic text, deliberately corrupted to fail the quality filter.
    corrupted_rows = [
        (300 + n, "!! ".join(generate_text(-n, 60).upper().split()), "aa")
        for n in range(20)
    ]
    duplicate_rows = [
        valid_rows[3],
        (400, valid_rows[4][1], "aa"),
        (None, valid_rows[5][1]),
    ]
    labels = [(n, 1) for n in range(101)] + [(None, 1), (7, None), (8, 1), (8, 0)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs = input_df = create_documents_df(
        spark, valid_rows + no_letter_rows + corrupted_rows + duplicate_rows
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_by_stage = [
        valid_rows + corrupted_rows + duplicate_rows,
        valid_rows + duplicate_rows,
        valid_rows,
    ]
    for (name, stage), expected_rows in zip(
        filter_stages, expected_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes and values(docs) == values(
            create_documents_df(spark, expected_rows)
        ), name
    packed_df = packing_stage(spark, docs, str(tmp_path))
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(docs, "doc_id")
