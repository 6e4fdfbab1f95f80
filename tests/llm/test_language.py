from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tidemark.llm.crf import Crf
from tidemark.llm.language import fit_language_model

TRAINING_ROWS = [
    (n, generate_text(n, 60, language), language)
    for n, language in enumerate([*SYLLABLES] * 30)
]
EDGE_CASE_TRAINING_ROWS = [
    (None, None, "aa"),
    (1, "42", "digits"),
    (2, "unlabelled words", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_documents_df(
            spark, TRAINING_ROWS + EDGE_CASE_TRAINING_ROWS + TRAINING_ROWS[:1] * 40
        )
    )


def apply_to_texts(spark, column, texts):
    rows = (
        create_documents_df(spark, enumerate(texts)).select("doc_id", column).collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 8, 9])
    emissions = rng.random((9, 3))
    crf = Crf(np.zeros((3, 0)), rng.normal(size=(3, 3)))
    expected_marginals = np.zeros((9, 3))
    expected_pair_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        positions = np.arange(start, end)
        weights = [
            emissions[positions, path].prod()
            * np.exp(crf.transitions[path[:-1], path[1:]].sum())
            for path in paths
        ]
        for path, weight in zip(paths, weights):
            expected_marginals[positions, path] += weight / sum(weights)
            np.add.at(
                expected_pair_counts, (path[:-1], path[1:]), weight / sum(weights)
            )
    marginals, pair_counts = crf.forward_backward(emissions, offsets)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        pair_counts, expected_pair_counts
    )


def test_model_learns_lexicons_and_favours_self_transitions(model):
    assert model.languages == ("aa", "bb", "cc")
    assert list(model.crf.transitions.argmax(axis=1)) == [0, 1, 2]
    lexicon_membership = dict(zip(model.lexicon.to_pylist(), model.listed.tolist()))
    assert lexicon_membership["ka"] == [True, False, False] and lexicon_membership[
        "zo"
    ] == [True, True, True]


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    segments = ["Дамир zo нело стда", "kalo mitu zo renka", "schwö zo bergpf üsch"]
    text = "🎲 " + ", ".join(segments)
    spans, null_text_spans = apply_to_texts(spark, model.spans(), [text, None])
    assert [text[span.start : span.end] for span in spans] == segments
    assert [span.language for span in spans] == [
        "cc",
        "aa",
        "bb",
    ] and null_text_spans == []


def test_prediction_uses_all_words_of_long_text(spark, model):
    [prediction] = apply_to_texts(
        spark,
        model.predict(),
        [f"{generate_text(1, 10_000)} {generate_text(2, 30_000, 'bb')}"],
    )
    assert prediction.language == "bb" and prediction.score == pytest.approx(
        0.75, abs=0.01
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = apply_to_texts(spark, model.predict(), EDGE_CASE_TEXTS * 2)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for text, (language, score) in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_crf = Crf(0 * model.crf.weights, 0 * model.crf.transitions)
    uniform_model = type(model)(
        model.languages, model.lexicon, model.listed, zero_weight_crf
    )
    assert apply_to_texts(spark, uniform_model.predict(), ["zo"]) == [
        ("aa", pytest.approx(1 / 3))
    ]


def test_fit_is_independent_of_partitioning_and_ids(spark):
    first_model, second_model = (
        fit_language_model(
            create_documents_df(spark, rows, partitions), passages_per_language=10
        )
        for rows, partitions in [
            (TRAINING_ROWS, 1),
            ([(7, *row[1:]) for row in TRAINING_ROWS[::-1]], 4),
        ]
    )
    assert np.allclose(first_model.crf.weights, second_model.crf.weights)


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_language_model(empty_df)
    assert empty_df.select(model.predict()).collect() == []
    assert apply_to_texts(spark, model.predict(), ["words", ""]) == [
        ("und", 1),
        ("und", 0),
    ]
