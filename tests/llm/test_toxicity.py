"""Tests for the toxicity model. All toxic examples are synthetic."""

from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tidemark.llm import fitting, levenshtein
from tidemark.llm.toxicity import fit_toxicity_model
from tidemark.session import configured

INSULTS = ["blockhead", "dunce", "nitwit"]


def edit_distance(a, b):
    cost = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in cost:
        if i and j:
            substitution_cost = cost[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            cost[i, j] = min(substitution_cost, cost[i - 1, j] + 1, cost[i, j - 1] + 1)
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            cost[i, j] = min(cost[i, j], cost[i - 2, j - 2] + 1)
    return cost[len(a), len(b)]


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéx🎲", max_size=7), max_size=30),
    st.sampled_from([0, 1 << 20]),
)
def test_automaton_nearest_term_matches_brute_force(lexicon, words, max_table_cells):
    automaton = levenshtein.LexiconAutomaton([*lexicon], [*lexicon.values()])
    with mock.patch.object(levenshtein, "_MAX_TABLE_CELLS", max_table_cells):
        automaton.match(pa.array(words[::2], pa.string()))
        terms, edits = automaton.match(pa.array(words, pa.string()))
    for word, actual in zip(words, zip(edits, terms)):
        distances = {term: edit_distance(word, term) for term in lexicon}
        candidates = [
            (distances[t], n)
            for n, t in enumerate(lexicon)
            if distances[t] <= lexicon[t]
        ]
        assert actual == min(candidates, default=(-1, -1))


def fit_model(spark, rows, **options):
    labels_df = table(
        spark, "doc_id long, toxic int", [(doc_id, label) for doc_id, _, label in rows]
    )
    return fit_toxicity_model(
        create_documents_df(spark, [row[:2] for row in rows]), labels_df, **options
    )


def score_texts(spark, model, texts):
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", model.assess())
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row.doc_id)]


def generate_labelled_texts():
    clean = [
        (n, f"{generate_text(n, 30)} {'dance' * (n % 9 == 0)}", 0) for n in range(400)
    ]
    toxic = [
        (n, f"{generate_text(n, 15)} {INSULTS[n % 3]} {generate_text(-n, 15)}", 1)
        for n in range(400, 460)
    ]
    spam = f"{generate_text('spam', 80)} bystander nitwit {generate_text('more', 80)}"
    near_duplicates = [(n, f"{spam} {n % 50}", 1) for n in range(500, 730)]
    edge_cases = [
        (None, "dunce", 1),
        (800, None, 1),
        (801, "dunce", None),
        (400, toxic[0][1], 0),
    ]
    return clean + toxic + near_duplicates + edge_cases


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, generate_labelled_texts())


def test_model_is_unchanged_when_labels_exceed_broadcast_limit(
    spark, model, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_BROADCAST_LABELS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_join_model = fit_model(spark, generate_labelled_texts())
    assert shuffle_join_model.lexicon.terms == model.lexicon.terms
    assert shuffle_join_model.match_weights == pytest.approx(model.match_weights)
    assert shuffle_join_model.document_weights == pytest.approx(model.document_weights)


def test_lexicon_includes_insults_and_excludes_benign_words_from_near_duplicates(model):
    assert set(model.lexicon.terms[:3]) == set(INSULTS)
    assert "bystander" not in model.lexicon.terms


def test_matches_misspelled_terms_but_not_known_clean_words(spark, model):
    edits_by_spelling = {
        "NITWIT": 0,
        "n1twit": 1,
        "nitiwt": 1,
        "d*nce": 1,
        "blokhed": 2,
    }
    texts = [f"Ü🎲 what a {word}!" for word in [*edits_by_spelling, "dance", "nitrite"]]
    *toxic_results, dance_result, nitrite_result = score_texts(spark, model, texts)
    for text, (word, edits), (score, [match]) in zip(
        texts, edits_by_spelling.items(), toxic_results
    ):
        assert (text[match.start : match.end], match.edits) == (
            word,
            edits,
        ) and score > 0.5
    assert (
        dance_result.matches == nitrite_result.matches == []
        and dance_result.score < 0.1
    )


def test_quoted_reported_and_negated_insults_are_not_toxic(spark, model):
    mentions = [
        'The note read "what a nitwit" in red.',
        "Le billet disait « quel nitwit » hier.",
        "> what a nitwit\nPlease be kind.",
        "Someone called the referee a nitwit.",
        "The referee is not a nitwit.",
    ]
    abusive_texts = [
        "You nitwit.",
        '"Fine" is all I get, nitwit? "Fine"?',
        "It's the nitwit's fault.",
    ]
    results = score_texts(spark, model, mentions + abusive_texts)
    assert all(len(result.matches) == 1 for result in results)
    assert [result.score >= 0.5 for result in results] == [False] * 5 + [True] * 3


def test_context_does_not_leak_across_documents(spark, model):
    documents_df = create_documents_df(
        spark, enumerate(["not", "nitwit", "you and you"]), partitions=1
    )
    batch_results = dict(documents_df.select("doc_id", model.assess()).collect())
    assert batch_results[1] == score_texts(spark, model, ["nitwit"])[0]


def test_edge_case_texts_score_clean_and_long_text_is_not_truncated(spark, model):
    long_result, *edge_results = score_texts(
        spark, model, ["so " * 300_000 + "you dunce " * 20, *EDGE_CASE_TEXTS * 2]
    )
    assert long_result.score > 0.5 and len(long_result.matches) == 20
    assert all(0 <= score < 0.1 and not matches for score, matches in edge_results)
    assert edge_results[: len(EDGE_CASE_TEXTS)] == edge_results[len(EDGE_CASE_TEXTS) :]


@pytest.mark.parametrize(("seeds", "toxic"), [([], False), (["Nitwit"], True)])
def test_model_without_labels_uses_only_seed_terms(spark, seeds, toxic):
    model = fit_model(spark, [], seed_terms=seeds)
    assert (score_texts(spark, model, ["you nitwitt"])[0].score >= 0.5) == toxic
    assert score_texts(spark, model, []) == []
