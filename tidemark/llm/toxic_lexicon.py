"""Learn a lexicon of abusive terms from document frequencies over all labelled documents."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import create_literal_df, to_aliased_columns
from tidemark.llm import batches
from tidemark.llm.levenshtein import LexiconAutomaton
from tidemark.llm.words import DIGIT, LETTER, MARK, Texts, Words
from tidemark.sources.scratch import materialize

# Minimum log odds ratio for a term: it must raise a document's odds of toxicity at least 8-fold.
MIN_STRENGTH = math.log(8)
# Minimum term lengths for fuzzy matching at edit distances 1 and 2, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_ALLOWLIST_WORDS = 100_000

# Symbols used to obfuscate a letter in the middle of a word.
_OBFUSCATION_SYMBOLS = b"*@$!#"
_MAX_TERM_LENGTH = 40
_SMOOTHING_DOCUMENTS = 2
_SEED_PSEUDO_COUNT = 50
# Approximate upper bound on the expected number of words selected as terms by chance.
_EXPECTED_FALSE_TERMS = 100

Counts = TypeVar("Counts", np.ndarray, Column)


def tokenize_for_toxicity(texts: Texts) -> Words:
    """Split texts into lower-cased alphanumeric tokens, keeping lone mid-word obfuscation symbols."""
    in_word = texts.classes & (LETTER | MARK | DIGIT) > 0
    gaps = np.flatnonzero(in_word[:-2] & (texts.classes[1:-1] == 0) & in_word[2:]) + 1
    in_word[gaps[np.isin(texts.data[gaps], list(_OBFUSCATION_SYMBOLS))]] = True
    return texts.runs(in_word).lower()


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms with their document frequencies in ``toxic`` and ``clean`` documents.

    ``innocent`` is an allowlist of words that resemble a term but are known from clean text, and
    never match. ``stray`` counts the clean occurrences of each term's remaining fuzzy matches, and
    is used to down-weight its misspellings.
    """

    terms: tuple[str, ...]
    toxic: np.ndarray
    clean: np.ndarray
    stray: np.ndarray
    innocent: pa.Array
    base_rate: float
    min_documents: int

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        max_edits = [
            sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)
            for term in self.terms
        ]
        return LexiconAutomaton(self.terms, max_edits)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's exact or fuzzy matching term index (-1 if none) and edit distance."""
        term_indices, edits = self.automaton.match(words)
        fuzzy_indices = np.flatnonzero(edits > 0)
        term_indices[
            fuzzy_indices[
                np.asarray(pc.is_in(words.take(fuzzy_indices), self.innocent))
            ]
        ] = -1
        return term_indices, edits

    def strength(
        self,
        term_indices: np.ndarray,
        edits: np.ndarray,
        doc_labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log odds ratio of toxicity for each match.

        For training documents, pass ``doc_labels`` to exclude each document's own contribution
        from the counts (leave-one-out).
        """
        toxic = self.toxic[term_indices]
        clean = self.clean[term_indices] + self.stray[term_indices] * (edits > 0)
        if doc_labels is not None:
            toxic = toxic - (edits == 0) * doc_labels
            clean = clean - (edits == 0) * (1 - doc_labels)
        return np.log(_smoothed_odds_ratio(toxic, clean, self.base_rate)) * (
            toxic >= self.min_documents
        )


def learn_lexicon(
    labelled_df: DataFrame,
    base_rate: float,
    max_terms: int,
    seed_terms: Sequence[str] = (),
) -> Lexicon:
    """Learn the top ``max_terms`` terms by odds ratio from rows with ``text`` and a 0/1 ``label``.

    The minimum number of toxic documents per term grows with the vocabulary size, to limit false
    discoveries. Each seed term gets a pseudo-count of 50 additional toxic documents.
    """
    spark = labelled_df.sparkSession
    seed_rows = [(term.lower(), _SEED_PSEUDO_COUNT, 0) for term in seed_terms]
    counts_df = batches.map_batches(
        labelled_df, _count_document_frequencies, "word string, toxic long, clean long"
    )
    counts_df = counts_df.union(
        create_literal_df(spark, seed_rows, word="string", toxic="long", clean="long")
    )
    counts_df = counts_df.groupBy("word").agg(
        *to_aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    counts_df = materialize(
        counts_df.filter(f"length(word) BETWEEN 1 AND {_MAX_TERM_LENGTH}"), "words"
    )

    chance_threshold = math.log(
        max(counts_df.count() / _EXPECTED_FALSE_TERMS, 1)
    ) / -math.log(base_rate)
    min_documents = min(max(2, math.ceil(chance_threshold)), _SEED_PSEUDO_COUNT)
    # Discount one clean occurrence, so a left-out clean training document can yield a false positive.
    odds_ratio = _smoothed_odds_ratio(
        F.col("toxic"), F.expr("greatest(clean - 1, 0)"), base_rate
    )
    candidates_df = counts_df.filter(
        (F.col("toxic") >= min_documents) & (F.log(odds_ratio) >= MIN_STRENGTH)
    )
    top_terms = (
        candidates_df.orderBy(odds_ratio.desc(), "word").limit(max_terms).toArrow()
    )
    lexicon = Lexicon(
        terms=tuple(top_terms["word"].to_pylist()),
        toxic=top_terms["toxic"].to_numpy(),
        clean=top_terms["clean"].to_numpy(),
        stray=np.zeros(len(top_terms)),
        innocent=pa.array([], pa.string()),
        base_rate=base_rate,
        min_documents=min_documents,
    )
    return _add_allowlist(lexicon, counts_df.filter("clean > toxic"))


def _smoothed_odds_ratio(toxic: Counts, clean: Counts, base_rate: float) -> Counts:
    smoothing = _SMOOTHING_DOCUMENTS
    return (toxic / base_rate + smoothing) / (clean / (1 - base_rate) + smoothing)


def _add_allowlist(lexicon: Lexicon, clean_words_df: DataFrame) -> Lexicon:
    match_fn = batches.broadcast_method(lexicon.match)

    def find_fuzzy_matches(words: pa.Array) -> pa.Array:
        term_indices, edits = match_fn(words)
        return pa.array(term_indices, mask=edits < 1)

    fuzzy_df = clean_words_df.withColumn(
        "term", batches.apply_text_udf(find_fuzzy_matches, "long", F.col("word"))
    )
    fuzzy_df = materialize(fuzzy_df.filter("term IS NOT NULL"), "look-alikes")
    allowlist_df = (
        fuzzy_df.filter("clean > 1")
        .orderBy(F.desc("clean"), "word")
        .limit(MAX_ALLOWLIST_WORDS)
    )
    allowlist = allowlist_df.toArrow()
    term_totals = (
        fuzzy_df.groupBy("term").agg(*to_aliased_columns(clean="sum(clean)")).toArrow()
    )
    total_counts, allowlisted_counts = (
        np.bincount(
            table["term"].to_numpy(), table["clean"].to_numpy(), len(lexicon.terms)
        )
        for table in (term_totals, allowlist)
    )
    return replace(
        lexicon,
        stray=total_counts - allowlisted_counts,
        innocent=allowlist["word"].combine_chunks(),
    )


def _count_document_frequencies(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_text_chunks(rows):
        words = tokenize_for_toxicity(Texts.of(chunk["text"]))
        word_doc_keys = np.sort(words.codes.astype(np.int64) * len(chunk) + words.rows)
        codes, doc_indices = np.divmod(
            word_doc_keys[np.diff(word_doc_keys, prepend=-1) > 0], len(chunk)
        )
        word_label_bins = 2 * codes + chunk["label"].to_numpy()[doc_indices]
        counts = np.bincount(word_label_bins, minlength=2 * len(words.vocabulary))
        columns = [words.vocabulary.cast(pa.string()), counts[1::2], counts[0::2]]
        yield pa.record_batch(columns, ["word", "toxic", "clean"])
