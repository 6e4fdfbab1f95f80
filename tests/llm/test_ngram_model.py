import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.tables import sort_rows, values
from tidemark.llm import bloom, ngram_model
from tidemark.llm.ngram_model import BloomLanguageModel, WordCounts
from tidemark.session import configured

COMMON_PHRASE = "one swallow does not make a summer"
TRAINING_TEXTS = [
    *(f"{generate_text(n, 40)} {COMMON_PHRASE}" for n in range(60)),
    *EDGE_CASE_TEXTS,
    *["A copy"] * 30,
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:5],
    *EDGE_CASE_TEXTS,
    "a COPY",
    "ÄB äb",
    generate_text(-1, 30),
    generate_text(-2, 40_000),
]
SCORING_ROWS = [*enumerate(SCORING_TEXTS), (None, COMMON_PHRASE), (0, SCORING_TEXTS[0])]


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), None]


def extract_ngrams(text):
    """Yield the n-grams (n <= 3) ending at each token, shortest first."""
    padded_tokens = (None, *tokenize(text))
    for end in range(2, len(padded_tokens) + 1):
        yield [padded_tokens[end - size : end] for size in range(1, min(end, 3) + 1)]


NGRAM_COUNTS = Counter(
    ngram
    for text in TRAINING_TEXTS
    for ngrams in extract_ngrams(text)
    for ngram in ngrams
)
WORD_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
NORMALISER = WORD_COUNTS.total() + len(WORD_COUNTS) + 1


def score_without_false_positives(text):
    def get_quantised_count(ngram):
        count = NGRAM_COUNTS[ngram] * (len(ngram) < 3 or NGRAM_COUNTS[ngram] > 1)
        return count and 0.75 * 2 ** count.bit_length() - 0.5

    log_prob = 0.0
    for unigram, *higher_order_ngrams in extract_ngrams(text):
        prob = (get_quantised_count(unigram) + 1) / NORMALISER
        for ngram in higher_order_ngrams:
            if context_count := get_quantised_count(ngram[:-1]):
                weight = 0.5 * context_count / (context_count + 20)
                prob = (
                    weight * get_quantised_count(ngram) / context_count
                    + (1 - weight) * prob
                )
        log_prob += math.log10(prob)
    return log_prob


@pytest.fixture(scope="module")
def training(spark):
    return create_documents_df(spark, enumerate(TRAINING_TEXTS))


@pytest.mark.parametrize("head_size", [0, 20, 1 << 20])
def test_baseline_scores_are_exact_for_any_broadcast_size(spark, training, head_size):
    counts = WordCounts.of(training)
    assert (counts.total, counts.distinct) == (WORD_COUNTS.total(), len(WORD_COUNTS))
    actual = values(
        counts.score(
            create_documents_df(spark, SCORING_ROWS), ["doc_id"], head_size=head_size
        )
    )
    for row, (doc_id, text) in zip(actual, sort_rows(SCORING_ROWS), strict=True):
        token_counts = [WORD_COUNTS[token] for token in tokenize(text)]
        expected_score = sum(
            math.log10((count + 1) / NORMALISER) for count in token_counts
        )
        assert row == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(expected_score, rel=1e-12),
        )


@pytest.mark.parametrize(
    ("budget", "tolerance"), [(0, 1e-9), (1_500, 0.06), (1 << 20, 0.06)]
)
def test_scores_match_reference_for_any_filter_memory_budget(
    spark, training, budget, tolerance
):
    model = BloomLanguageModel.fit(training, max_filter_bytes=budget)
    assert sum(broadcast.value.words.nbytes for broadcast in model.filters) <= budget
    assert (model.overflow is None) == (budget == 1 << 20)
    actual = values(model.score(create_documents_df(spark, SCORING_ROWS), ["doc_id"]))
    for row, (doc_id, text) in zip(actual, sort_rows(SCORING_ROWS), strict=True):
        expected = score_without_false_positives(text)
        assert row == (
            doc_id,
            pytest.approx(expected, rel=tolerance, abs=15 * tolerance),
        )


def test_overflow_lookups_are_correct_across_chunks_and_buckets(
    spark, training, monkeypatch
):
    monkeypatch.setattr(ngram_model, "_TOKENS_PER_BUCKET", 300)
    model = BloomLanguageModel.fit(training, max_filter_bytes=0)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        scored_df = model.score_with_baseline(
            create_documents_df(spark, SCORING_ROWS), ["doc_id"]
        )
        actual = values(scored_df, "doc_id", "n_tokens", "score")
    for row, (doc_id, text) in zip(actual, sort_rows(SCORING_ROWS), strict=True):
        expected = pytest.approx(score_without_false_positives(text), rel=1e-9)
        assert row == (doc_id, len(tokenize(text)), expected)
    assert values(model.score(create_documents_df(spark, []), ["doc_id"])) == []


def test_training_phrase_scores_higher_than_shuffled_or_unseen_words(spark, training):
    words = COMMON_PHRASE.split()
    texts = [
        COMMON_PHRASE,
        " ".join(random.Random(0).sample(words, len(words))),
        "q r s t u v w",
    ]
    scored_df = BloomLanguageModel.fit(training).score(
        create_documents_df(spark, enumerate(texts)), ["doc_id"]
    )
    phrase_score, shuffled_score, unseen_score = (
        score for _, score in values(scored_df)
    )
    assert 0 > phrase_score > shuffled_score + 5 > unseen_score + 10


def test_bloom_filter_rarely_overestimates_and_never_underestimates(spark):
    rng = np.random.default_rng(0)
    keys, absent_keys = np.sort(rng.integers(0, 2**64, (2, 20_000), np.uint64))
    counts = rng.zipf(1.7, len(keys))
    count_halves = (counts // 2, counts - counts // 2)
    partial_counts = [
        row
        for half in count_halves
        for row in bloom.group_by_bucket(keys, 5, counts=half).to_pylist()
    ]
    counts_df = spark.createDataFrame(partial_counts, bloom.COUNTS_SCHEMA)
    bloom_filter, _ = bloom.build_filter(
        counts_df, buckets=5, min_count=1, max_bytes=1 << 20
    )
    max_levels = np.full(len(keys), bloom.MAX_LEVEL)
    level_errors = bloom_filter.levels(keys, max_levels) - bloom.quantise_counts(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.15
    assert (bloom_filter.levels(absent_keys, max_levels) > 0).mean() < 0.025
    assert bloom_filter.words.nbytes < 2 * len(keys)


def test_model_fit_on_empty_input_scores_zero(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "some words")])
    model = BloomLanguageModel.fit(empty_df)
    assert values(model.score(single_doc_df, ["doc_id"])) == [(1, 0)]
    assert values(model.words.score(single_doc_df, ["doc_id"])) == [(1, 3, 0, 0)]
    assert values(model.score(empty_df, ["doc_id"])) == []
