import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tests.tables import values
from tidemark.llm.quality import (
    STATISTIC_NAMES,
    fit_quality_model,
    compute_text_statistics,
)


def generate_corrupted_text(seed):
    """Generate synthetic text with one of three corruption patterns, unique for each seed."""
    words = generate_text(seed, 40 + seed % 50).split()
    repetitive_text = " ".join(words[:1] * (30 + seed // 6) + words[1 : 2 + seed % 2])
    return [repetitive_text, "!! ".join(words).upper(), "### ".join(words)][seed % 3]


def generate_mixed_quality_rows(num_clean, num_corrupted):
    return [
        (
            n,
            (
                generate_text(n, 40 + n % 50)
                if n < num_clean
                else generate_corrupted_text(n)
            ),
        )
        for n in range(num_clean + num_corrupted)
    ]


def fit_model(spark, rows, positive_ids, **options):
    positive_ids_df = table(
        spark, "doc_id long", [(doc_id,) for doc_id in positive_ids]
    )
    return fit_quality_model(
        create_documents_df(spark, rows), positive_ids_df, **options
    )


def scores(spark, model, texts):
    scored_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score().alias("score")
    )
    return [score for _, score in values(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(0, generate_corrupted_text(0))]
        + [(900, generate_corrupted_text(1))] * 300
    )
    return fit_model(
        spark,
        generate_mixed_quality_rows(480, 120) + edge_case_rows,
        [None, 0, *range(200)],
    )


def test_separates_clean_and_corrupted_text_without_negative_labels(spark, model):
    assert (
        min(scores(spark, model, [generate_text(-n, 60) for n in range(1, 30)])) > 0.6
    )
    assert (
        max(
            scores(
                spark, model, [generate_corrupted_text(n) for n in range(1000, 1030)]
            )
        )
        < 0.25
    )


def test_prior_estimates_clean_fraction_of_distinct_texts(spark, model):
    assert model.prior == pytest.approx(0.8, abs=0.05)
    subsampled_model = fit_model(
        spark, generate_mixed_quality_rows(300, 450), range(150), sample_size=120
    )
    assert subsampled_model.prior == pytest.approx(0.4, abs=0.05)


def test_edge_case_scores_are_in_range_and_equal_for_duplicates(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert actual[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]


def test_long_text_is_not_scored_on_prefix_alone(spark, model):
    assert (
        scores(spark, model, [generate_text(1, 2_000) + " SPAM!!" * 100_000])[0] < 0.1
    )


def test_repetition_statistics_are_computed_per_text():
    texts = pa.array(["a b c\na b c\nd d", "a b c"])
    first_stats, second_stats = (
        dict(zip(STATISTIC_NAMES, row)) for row in compute_text_statistics(texts)
    )
    assert first_stats["share of words seen earlier in the text"] == 4 / 10
    assert first_stats["share of words equal to the one before"] == 1 / 10
    assert first_stats["share of word triples seen earlier in the text"] == 1 / 10
    assert first_stats["share of lines seen earlier in the text"] == 1 / 5
    assert not any(value for name, value in second_stats.items() if "earlier" in name)


def test_fit_is_independent_of_row_order(spark):
    forward_model, reversed_model = (
        fit_model(
            spark, generate_mixed_quality_rows(40, 10)[::step], range(20), prior=0.8
        )
        for step in (1, -1)
    )
    assert np.allclose(forward_model.weights, reversed_model.weights)


@pytest.mark.parametrize(
    "rows", [[], generate_mixed_quality_rows(3, 3)], ids=["no rows", "no labels"]
)
def test_scores_are_neutral_without_positive_labels(spark, rows):
    assert scores(
        spark,
        fit_model(spark, rows, []),
        [generate_text(1, 9), generate_corrupted_text(1), None],
    ) == [0.5, 0.5, 0]


def test_single_positive_example_scores_high(spark):
    rows = generate_mixed_quality_rows(1, 0)
    assert scores(spark, fit_model(spark, rows, [0]), [rows[0][1]])[0] > 0.9
