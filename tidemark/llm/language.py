"""Word-level language identification, so that code-switched text is labelled span by span.

A linear-chain CRF uses each word's prefixes, suffixes, character n-grams and lexicon membership
as features. Its learned transitions use context to disambiguate words shared by several languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.crf import Crf, Features, fit_crf
from tidemark.llm.fitting import stratified_sample
from tidemark.llm.words import (
    LETTER,
    MARK,
    Texts,
    Words,
    to_code_points,
    positions_within_items,
)
from tidemark.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PASSAGE_CHARACTERS = 300
_WORDS_PER_SPAN = 12
_WORDS_PER_SEQUENCE = 48


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. ``listed[w, l]`` is true if ``lexicon[w]`` is common in l."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    listed: np.ndarray
    crf: Crf

    def predict(self, text: str = "text") -> Column:
        """Return a struct column with each text's overall ``language`` and ``score``.

        The score is the expected fraction of words in that language; ties are broken
        alphabetically. Null texts and texts with no letters get ``und`` and 0. The result depends
        only on the row's text, so duplicate rows get identical results.
        """
        return_type = "struct<language: string, score: double>"
        return batches.apply_text_udf(
            batches.broadcast_method(self._predict),
            return_type,
            batches.clean_text_column(text),
        )

    def spans(self, text: str = "text") -> Column:
        """Return an array column of each text's single-language spans, with character offsets."""
        return_type = (
            "array<struct<start: long, end: long, language: string, score: double>>"
        )
        return batches.apply_text_udf(
            batches.broadcast_method(self._spans),
            return_type,
            batches.clean_text_column(text),
        )

    def _label(self, texts: Texts) -> tuple[Words, np.ndarray]:
        words = _tokenize(texts)
        emissions = self.crf.emissions(
            _extract_features(words.vocabulary, self.lexicon, self.listed)
        )
        return (
            words,
            self.crf.forward_backward(emissions[words.codes], words.offsets)[0],
        )

    def _predict(self, strings: pa.Array) -> pa.Array:
        texts = Texts.of(strings)
        words, probabilities = self._label(texts)
        fractions = np.stack(
            [words.total(language_probs) for language_probs in probabilities.T]
        )
        fractions = fractions / np.maximum(words.lengths, 1)
        has_letters = texts.count(texts.classes & LETTER) > 0
        labels = np.where(has_letters, fractions.argmax(axis=0), len(self.languages))
        return batches.build_struct_array(
            language=pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(labels),
            score=np.minimum(fractions.max(axis=0), 1.0) * has_letters,
        )

    def _spans(self, strings: pa.Array) -> pa.Array:
        texts = Texts.of(strings)
        words, probabilities = self._label(texts)
        labels = probabilities.argmax(axis=1)
        span_keys = words.rows * len(self.languages) + labels
        first = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last = np.flatnonzero(np.diff(span_keys, append=-1))
        spans = batches.build_struct_array(
            start=texts.characters_before(words.starts[first]),
            end=texts.characters_before(words.ends[last]),
            language=pa.array(self.languages).take(labels[first]),
            score=np.add.reduceat(probabilities.max(axis=1), first)
            / (last - first + 1),
        )
        return batches.build_list_array(spans, words.rows[first], len(texts))


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    passages_per_language: int = 1_000,
    lexicon_size: int = 20_000,
) -> LanguageModel:
    """Fit a model on documents labelled with one language each. Supports up to 256 languages.

    A language's lexicon contains the words with a relative frequency of at least
    ``1 / lexicon_size`` across all its documents. The CRF is fitted on a sample of at most
    ``passages_per_language`` passages of 300 characters. These are split into short spans and
    shuffled to produce synthetic code-switched sequences with a label for every word.

    Rows with a null language or no letters are ignored. If no rows remain, the model's only
    language is ``und``, which it predicts with score 1 for every text that contains a letter.
    """
    labelled_df = docs.select(
        batches.column(language).cast("string").alias("language"),
        batches.clean_text_column(text).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))

    num_start_positions = (
        F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(0)) + 1
    )
    start = F.pmod(F.xxhash64("text"), num_start_positions).cast("int") + 1
    passages_df = labelled_df.withColumn(
        "text", F.substring("text", start, _PASSAGE_CHARACTERS)
    )
    sample = stratified_sample(
        passages_df, "language", passages_per_language, F.xxhash64("text")
    )
    sample = sample.toArrow().sort_by(
        [("draw", "ascending"), ("language", "ascending")]
    )

    languages = sorted(set(sample["language"].to_pylist())) or [UNDETERMINED_LANGUAGE]
    common_words = _find_common_words(labelled_df, lexicon_size).toArrow()
    lexicon = pc.unique(common_words["word"]).cast(pa.large_string())
    membership = np.zeros((len(lexicon), len(languages)), bool)
    language_names = pa.array(languages)
    membership[
        _find_indices(common_words["word"], lexicon),
        _find_indices(common_words["language"], language_names),
    ] = True

    words = _tokenize(Texts.of(sample["text"].combine_chunks()))
    labels = _find_indices(sample["language"], language_names)[words.rows]
    permutation, offsets = _shuffle_spans(len(labels))
    features = _extract_features(words.vocabulary, lexicon, membership)
    shape = (len(languages), (1 << _FEATURE_BITS) + len(languages))
    crf = fit_crf(
        features, words.codes[permutation], labels[permutation], offsets, shape
    )
    return LanguageModel(tuple(languages), lexicon, membership, crf)


def _tokenize(texts: Texts) -> Words:
    return texts.runs(texts.classes & (LETTER | MARK) > 0).lower()


def _find_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _find_common_words(labelled_df: DataFrame, lexicon_size: int) -> DataFrame:
    """Return up to ``lexicon_size`` words per language, dropping counts below five as noise."""
    counts_df = batches.map_batches(
        labelled_df, _count_words, "language string, word string, n long"
    )
    counts_df = materialize(
        counts_df.groupBy("language", "word").agg(F.sum("n").alias("n")), "lexicon"
    )
    totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
    frequent_df = counts_df.filter("n >= 5 AND length(word) <= 40").join(
        F.broadcast(totals_df), "language"
    )
    return frequent_df.filter(f"n >= total / {lexicon_size}").select("language", "word")


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for language in pc.unique(batch["language"]):
            for chunk in batches.iter_text_chunks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                words = _tokenize(Texts.of(chunk["text"]))
                counts = np.bincount(words.codes)
                key_columns = [
                    pa.repeat(language, len(counts)),
                    words.vocabulary.cast("string"),
                ]
                yield pa.record_batch([*key_columns, counts], ["language", "word", "n"])


def _shuffle_spans(num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a word permutation that shuffles random-length spans, and the sequence offsets."""
    rng = np.random.default_rng(0)
    span_ids = np.cumsum(rng.random(num_words) < 1 / _WORDS_PER_SPAN)
    permutation = np.argsort(rng.random(num_words + 1)[span_ids], kind="stable")
    return permutation, np.append(
        np.arange(0, num_words, _WORDS_PER_SEQUENCE), num_words
    )


def _extract_features(
    vocabulary: pa.Array, lexicon: pa.Array, membership: np.ndarray
) -> Features:
    """Extract hashed n-grams, prefixes and suffixes, plus one feature per matching lexicon."""
    code_points, offsets = to_code_points(vocabulary)
    lengths = np.diff(offsets)
    word_indices = np.repeat(np.arange(len(lengths)), lengths)
    remaining_chars = lengths[word_indices] - positions_within_items(offsets)

    feature_pairs: list[tuple[np.ndarray, np.ndarray]] = []
    ngrams = np.ones(len(code_points), np.uint32)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngrams = ngrams * np.uint32(1_000_003) + np.roll(code_points, 1 - size)
        eligible_words = np.flatnonzero(lengths >= size)
        feature_pairs.append(
            (eligible_words, _hash_ngrams(ngrams[offsets[eligible_words]], "^"))
        )
        feature_pairs.append(
            (
                eligible_words,
                _hash_ngrams(ngrams[offsets[eligible_words + 1] - size], "$"),
            )
        )
        if size <= _MAX_NGRAM_LENGTH:
            within_word = remaining_chars >= size
            feature_pairs.append(
                (word_indices[within_word], _hash_ngrams(ngrams[within_word], "*"))
            )

    lexicon_indices = _find_indices(vocabulary, lexicon)
    known_words = np.flatnonzero(lexicon_indices >= 0)
    member_indices, language_indices = np.nonzero(
        membership[lexicon_indices[known_words]]
    )
    feature_pairs.append(
        (known_words[member_indices], (1 << _FEATURE_BITS) + language_indices)
    )
    return Features(
        *(np.concatenate(arrays) for arrays in zip(*feature_pairs)), len(lengths)
    )


def _hash_ngrams(ngrams: np.ndarray, feature_type: str) -> np.ndarray:
    """Apply multiplicative hashing, salted by feature type (prefix, suffix or n-gram)."""
    salted = ngrams * np.uint32(1_000_003) + np.uint32(ord(feature_type))
    return salted * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)
