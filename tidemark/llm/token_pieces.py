"""Tokenise documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm import batches
from tidemark.llm.words import Texts, lengths_to_offsets, positions_within_items

# Normaliser and pre-tokeniser steps used by lower-casing BPE tokenisers with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))
_MAX_CACHED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has the integer ``key``, the ``piece`` index, its ``start`` and ``length`` in
    tokens, and ``ids`` as little-endian uint32 values. Null or empty text yields only ``end_id``.
    Duplicate rows and null keys are processed like any other row. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts_df = docs.select(
        batches.column(key).cast("long"), batches.clean_text_column(text)
    )
    split_fn = batches.broadcast_method(
        partial(_encode_and_split, encoder=encoder, capacity=capacity, end_id=end_id)
    )
    schema = "id long, piece int, start long, length long, ids binary"
    return batches.map_batches(
        texts_df.toDF("id", "text"), split_fn, schema
    ).withColumnRenamed("id", key)


class CachingEncoder:
    """Encoder that matches a ``tokenizers`` definition exactly, without adding special tokens.

    If the definition encodes words independently, each distinct word is encoded once and cached
    for the lifetime of the worker, which is many times faster. Otherwise whole texts are encoded.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        special_matches = (
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        self.by_word = steps == _WORD_NORMALIZER_STEPS and all(special_matches)
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self.by_word:
            ids = pa.array(map(self._encode_text, strings.to_pylist()), self.ids.type)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = _separate_punctuation(Texts.of(strings)).split()
        is_ascii_alpha = pc.ascii_is_alpha(words.vocabulary)
        lowercased = pc.if_else(
            is_ascii_alpha, pc.ascii_lower(words.vocabulary), words.vocabulary
        )
        lowercased = pc.dictionary_encode(lowercased)
        ids = self._encode_words(lowercased.dictionary).take(
            lowercased.indices.to_numpy()[words.codes]
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self.tokenizer.model.tokenize(word)]
        return self._encode_text(word)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self.words, words)
        cache_indices = np.flatnonzero(input_indices.is_valid())
        hit_indices = input_indices.take(cache_indices).to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        encoded = pa.array(
            map(self._encode_word, uncached_words.to_pylist()), self.ids.type
        )
        ids = pa.concat_arrays([self.ids.take(cache_indices), encoded])
        if len(self.words) < _MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(uncached_words), _MAX_CACHED_WORD_LENGTH
            )
            self.words = pa.concat_arrays(
                [self.words, uncached_words.filter(is_cacheable)]
            )
            self.ids = pa.concat_arrays([self.ids, encoded.filter(is_cacheable)])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _separate_punctuation(texts: Texts) -> Texts:
    """Insert a space before punctuation that follows an ASCII letter (already a word boundary)."""
    positions = np.flatnonzero(
        np.frombuffer(texts.data.tobytes().translate(_IS_PUNCTUATION), bool)
    )
    previous_bytes = texts.data[positions - 1] | 0x20
    positions = positions[(previous_bytes >= ord("a")) & (previous_bytes <= ord("z"))]
    offsets = texts.offsets + np.searchsorted(positions, texts.offsets)
    return Texts(np.insert(texts.data, positions, ord(" ")), offsets)


def _encode_and_split(
    rows: Iterator[pa.RecordBatch], encoder: CachingEncoder, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_text_chunks(rows):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = positions_within_items(lengths_to_offsets(piece_counts))
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        piece_bytes = [
            ids[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(lengths))
        ]
        columns = [
            chunk["id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
        ]
        yield pa.record_batch(
            [*columns, piece_bytes], ["id", "piece", "start", "length", "ids"]
        )
