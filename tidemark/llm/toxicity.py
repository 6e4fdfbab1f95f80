"""Context-aware toxicity scoring based on exact and fuzzy lexicon matches.

Each match gets an abuse probability from its term's strength, its edit distance and the surrounding
words. Quoted, reported or negated insults are down-weighted, and insults aimed at the reader are
up-weighted. A document's score is the sum of those probabilities adjusted for its length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.fitting import (
    clean_binary_labels,
    stratified_sample,
    minimise_with_adam,
    sigmoid,
    join_labels,
)
from tidemark.llm.toxic_lexicon import (
    MIN_STRENGTH,
    Lexicon,
    learn_lexicon,
    tokenize_for_toxicity,
)
from tidemark.llm.words import Texts, Words, splitmix64
from tidemark.sources.scratch import materialize

# Cue words that indicate how a nearby term is used, in English, German, French and Spanish.
CONTEXT_CUES = {
    "reported": "said says called calling wrote quote quoted word term slur insult"
    " sagte nannte wort dit mot insulte dijo llamó palabra",
    "negated": "not never nobody isn aren wasn nicht kein keine pas jamais nunca",
    "addressed": "you your yourself bist dich toi vous eres tú",
}

# Match features and their prior weights, which are updated by fitting on labelled examples. The
# first three model whether the word is an insult, and the rest whether it is used as one.
PRIOR_WEIGHTS = {
    "any term": -2.0,
    "strength": 2.5,
    "edits": -0.5,
    "any use": 2.0,
    "quoted": -7.0,
    "reported": -6.0,
    "negated": -6.0,
    "addressed": 1.5,
    "near another match": 0.5,
}
_USAGE_FEATURE_MASK = np.arange(len(PRIOR_WEIGHTS)) >= 3
# Prior weights of the document features: intercept, log of summed abuse probability, log length.
_PRIOR_DOCUMENT_WEIGHTS = (3.0, 2.5, -0.5)
_ABUSE_SMOOTHING = 0.05
_L2_PENALTY = 1.0

_QUOTATION_PATTERN = re.compile(
    r"""
    "[^"\n]{1,400}" | [“„][^“”\n]{1,400}[”“] | «[^«»\n]{1,400}» | ‘[^‘’\n]{1,400}’
    | (?<!\w)'[^'\n]{1,400}'(?!\w) | ^[ \t]*>.*
    """,
    re.VERBOSE | re.MULTILINE,
)
_NUM_MINHASHES = 3
_MINHASH_SHINGLE_WORDS = 5


class _Matches(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    features: np.ndarray
    text_lengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and model weights. Context cues apply within ``window`` words of a match."""

    lexicon: Lexicon
    window: int
    match_weights: np.ndarray
    document_weights: np.ndarray

    def assess(self, text: str = "text") -> Column:
        """Return a struct column with the full text's ``score`` (0 to 1) and its ``matches``.

        Each match has character offsets, the term, the edit distance and an abuse probability. Null
        and empty texts have no matches and score near 0. The result depends only on the text, so
        duplicate rows get identical results and other columns are ignored.
        """
        match_type = (
            "struct<start: long, end: long, term: string, edits: long, abuse: double>"
        )
        return_type = f"struct<score: double, matches: array<{match_type}>>"
        return batches.apply_text_udf(
            batches.broadcast_method(self._assess),
            return_type,
            batches.clean_text_column(text),
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        matches = self._matches(texts)
        abuse_probs = np.multiply(
            *_match_probabilities(matches.features, self.match_weights)
        )
        doc_features = _build_document_features(
            np.bincount(matches.rows, abuse_probs, len(texts)), matches.text_lengths
        )
        match_structs = batches.build_struct_array(
            start=matches.starts,
            end=matches.ends,
            term=pa.array(self.lexicon.terms, pa.string()).take(matches.terms),
            edits=matches.edits,
            abuse=abuse_probs,
        )
        return batches.build_struct_array(
            score=sigmoid((doc_features * self.document_weights).sum(axis=1)),
            matches=batches.build_list_array(match_structs, matches.rows, len(texts)),
        )

    def _matches(self, strings: pa.Array, labels: np.ndarray | None = None) -> _Matches:
        texts = Texts.of(strings)
        words = tokenize_for_toxicity(texts)
        term_indices, edits = self.lexicon.match(words.vocabulary)
        positions = np.flatnonzero((term_indices >= 0)[words.codes])
        term_indices, edits = (
            term_indices[words.codes[positions]],
            edits[words.codes[positions]],
        )
        doc_labels = None if labels is None else labels[words.rows[positions]]
        strength = self.lexicon.strength(term_indices, edits, doc_labels) - MIN_STRENGTH
        positions, term_indices, edits, strength = (
            values[strength >= 0]
            for values in (positions, term_indices, edits, strength)
        )

        rows = words.rows[positions]
        starts, ends = (
            texts.characters_before(offsets[positions])
            for offsets in (words.starts, words.ends)
        )
        features = {
            "any term": np.ones(len(positions)),
            "any use": np.ones(len(positions)),
            "strength": np.round(np.minimum(strength, 4.0), 1),
            "edits": edits,
            "quoted": _is_quoted(strings, rows, starts),
            **self._context(words, positions),
        }
        feature_matrix = np.stack([features[name] for name in PRIOR_WEIGHTS], axis=1)
        return _Matches(
            rows, starts, ends, term_indices, edits, feature_matrix, words.lengths
        )

    def _context(self, words: Words, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each match's context features. Reporting and negation cues must precede it."""
        offsets = np.delete(np.arange(-self.window, self.window + 1), self.window)
        neighbours = np.clip(positions[:, None] + offsets, 0, len(words.codes) - 1)
        in_window = (words.rows[neighbours] == words.rows[positions, None]) & (
            neighbours != positions[:, None]
        )
        context = {
            "near another match": (np.isin(neighbours, positions) & in_window).any(
                axis=1
            )
        }
        for name, cues in CONTEXT_CUES.items():
            is_cue = np.asarray(pc.is_in(words.vocabulary, pa.array(cues.split())))
            in_scope = in_window if name == "addressed" else in_window & (offsets < 0)
            context[name] = (is_cue[words.codes[neighbours]] & in_scope).any(axis=1)
        return context

    def _examples(self, texts: pa.Array, labels: pa.Array) -> pa.Array:
        """Return each training text's length and its distinct feature vectors with their counts."""
        matches = self._matches(texts, labels.to_numpy())
        keyed_features = np.column_stack([matches.rows, matches.features])
        distinct_features, counts = np.unique(
            keyed_features, axis=0, return_counts=True
        )
        counted_features = np.column_stack([counts, distinct_features[:, 1:]])
        rows = np.repeat(distinct_features[:, 0], counted_features.shape[1])
        return batches.build_struct_array(
            length=matches.text_lengths,
            tallies=batches.build_list_array(
                counted_features.ravel(), rows, len(texts)
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    seed_terms: Sequence[str] = (),
    max_terms: int = 1_000,
    window: int = 4,
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined on the integer ``key`` to the 0/1 ``label`` in ``labels``.

    The lexicon, of at most ``max_terms`` terms, is learned from all labelled documents. The weights
    are fitted on at most ``sample_size`` documents per class. Exact and near duplicates count once;
    otherwise every rare word in a widely copied insult would become a term. Null keys and labels
    are ignored, and a key with conflicting labels is treated as toxic. With no toxic examples and
    no seed terms, all scores are near 0.
    """
    minhashes = batches.apply_text_udf(_compute_minhashes, "array<long>", F.col("text"))
    deduplicated_df = _drop_near_duplicates(
        join_labels(docs, clean_binary_labels(labels, label, key), key, text, minhashes)
    )
    class_counts = np.zeros(2)
    for label_value, count in deduplicated_df.groupBy("label").count().collect():
        class_counts[label_value] = count
    base_rate = float((class_counts[1] + 1) / (class_counts.sum() + 10))
    lexicon = learn_lexicon(
        join_labels(docs, deduplicated_df, key, text), base_rate, max_terms, seed_terms
    )
    model = ToxicityModel(
        lexicon,
        window,
        np.array([*PRIOR_WEIGHTS.values()]),
        np.array(_PRIOR_DOCUMENT_WEIGHTS),
    )

    sampled_labels_df = stratified_sample(
        deduplicated_df, "label", sample_size, F.xxhash64("family")
    ).select("id", "label")
    sample_df = join_labels(docs, materialize(sampled_labels_df, "sample"), key, text)
    return_type = "struct<length: long, tallies: array<double>>"
    featurize_fn = batches.broadcast_method(model._examples)
    example = batches.apply_text_udf(
        featurize_fn, return_type, F.col("text"), F.col("label")
    )
    sample_df = sample_df.select("id", "label", example.alias("example"))
    sample_df = sample_df.groupBy("id", "label").agg(F.max("example").alias("example"))
    return _fit_weights(
        model, sample_df.select("id", "label", "example.*").toArrow(), class_counts
    )


def _fit_weights(
    model: ToxicityModel, sample: pa.Table, class_counts: np.ndarray
) -> ToxicityModel:
    """Fit MAP weights around the model's priors, reweighting the sample to ``class_counts``."""
    sample = sample.sort_by("id")
    labels = sample["label"].to_numpy()
    lengths = sample["length"].to_numpy()
    width = 1 + len(PRIOR_WEIGHTS)
    counted_features = pc.list_flatten(sample["tallies"]).to_numpy().reshape(-1, width)
    vectors_per_doc = pc.list_value_length(sample["tallies"]).to_numpy() // width
    rows = np.repeat(np.arange(len(labels)), vectors_per_doc)
    counts = counted_features[:, 0]
    features = counted_features[:, 1:]
    class_weights = (
        class_counts
        / max(class_counts.sum(), 1)
        / np.maximum(np.bincount(labels, minlength=2), 1)
    )
    sample_weights = class_weights[labels] * len(labels)

    def compute_gradients(
        match_weights: np.ndarray, document_weights: np.ndarray
    ) -> list[np.ndarray]:
        insult_probs, usage_probs = _match_probabilities(features, match_weights)
        expected_abuse = counts * insult_probs * usage_probs
        total_abuse = np.bincount(rows, expected_abuse, len(labels))
        doc_features = _build_document_features(total_abuse, lengths)
        errors = sample_weights * (sigmoid(doc_features @ document_weights) - labels)
        match_errors = (
            expected_abuse
            * (errors * document_weights[1] / (total_abuse + _ABUSE_SMOOTHING))[rows]
        )
        usage_grad, term_grad = (
            (match_errors * (1 - probs)) @ features
            for probs in (usage_probs, insult_probs)
        )
        return [
            np.where(_USAGE_FEATURE_MASK, usage_grad, term_grad)
            + _L2_PENALTY * (match_weights - model.match_weights),
            errors @ doc_features
            + _L2_PENALTY * (document_weights - model.document_weights),
        ]

    fitted_weights = minimise_with_adam(
        compute_gradients, [model.match_weights, model.document_weights], 300, rate=0.05
    )
    return replace(
        model, match_weights=fitted_weights[0], document_weights=fitted_weights[1]
    )


def _match_probabilities(features: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the probabilities that each matched word is an insult and that it is used as one."""
    return [
        sigmoid(np.einsum("ij,j->i", features, weights * mask))
        for mask in (~_USAGE_FEATURE_MASK, _USAGE_FEATURE_MASK)
    ]


def _build_document_features(
    total_abuse: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(total_abuse)),
            np.log(total_abuse + _ABUSE_SMOOTHING),
            np.log(lengths + 10),
        ]
    )


def _is_quoted(texts: pa.Array, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each match is inside quotation marks or a block quote."""
    quoted = np.zeros(len(rows), bool)
    for row, first_index, count in zip(
        *np.unique(rows, return_index=True, return_counts=True)
    ):
        boundaries = [
            offset
            for quote in _QUOTATION_PATTERN.finditer(texts[row].as_py())
            for offset in quote.span()
        ]
        row_slice = slice(first_index, first_index + count)
        quoted[row_slice] = (
            np.searchsorted(boundaries, starts[row_slice], side="right") % 2
        )
    return quoted


def _drop_near_duplicates(labelled_df: DataFrame) -> DataFrame:
    """Keep one ``id`` per group of documents that share a label and a MinHash value."""
    members_df = labelled_df.selectExpr(
        "label", "struct(summary AS least, id) AS member"
    )
    for hash_index in range(_NUM_MINHASHES):
        bucket_key = F.col("member.least")[hash_index].alias("family")
        members_df = members_df.groupBy("label", bucket_key).agg(
            F.min("member").alias("member")
        )
    return materialize(members_df.select("member.id", "label", "family"), "families")


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    words = Texts.of(texts).split()
    shingles = word_hashes = words.hashes()[words.codes]
    for _ in range(_MINHASH_SHINGLE_WORDS - 1):
        shingles = splitmix64(words.previous(shingles)) ^ word_hashes
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.int64)
    for column in signatures.T:
        shingles = splitmix64(shingles)
        has_words = words.lengths > 0
        column[has_words] = np.minimum.reduceat(
            shingles.view(np.int64), words.offsets[:-1][has_words]
        )
    return batches.matrix_to_list_array(signatures)
