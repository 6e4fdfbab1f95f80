"""Columnar representation of a text batch as flat byte arrays and dictionary-encoded words.

Operators run expensive computations once per distinct word and map the results back to each
occurrence by indexing, which avoids running Python code for every word in the corpus.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

LETTER, MARK, DIGIT, SPACE, UPPER = 1, 2, 4, 8, 16


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    return {"L": LETTER, "M": MARK, "N": DIGIT}.get(category[0], 0) | UPPER * (
        category == "Lu"
    )


_ASCII_CLASSES = bytes(
    _classify_character(chr(byte)) if byte < 128 else 0 for byte in range(256)
)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, after: str = "\n") -> Texts:
        """Concatenate non-null texts, appending ``after`` to each so words cannot span texts."""
        terminator, separator = (
            pa.scalar(value, pa.large_string()) for value in (after, "")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), terminator, separator
        )
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[: offsets[-1]],
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def classes(self) -> np.ndarray:
        """The class flags (``LETTER``, etc.) of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii_positions = np.flatnonzero(self.data >= 128)
        code_points = _decode_code_points(self.data[non_ascii_positions])
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        flags = np.array(
            [_classify_character(chr(point)) for point in unique_points], np.uint8
        )
        classes[non_ascii_positions] = np.repeat(
            flags[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int32)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to character offsets from the start of each text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[self.rows_at(positions)]
        continuation_counts = np.searchsorted(
            continuations, positions
        ) - np.searchsorted(continuations, starts)
        return positions - starts - continuation_counts

    def runs(self, mask: np.ndarray) -> Words:
        """Return the maximal runs of bytes selected by ``mask`` as words.

        ``mask`` must be false for the last byte of each text.
        """
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        words_and_gaps = self.slices(
            boundaries if len(boundaries) else np.zeros(1, np.int64)
        )
        words = words_and_gaps.take(np.arange(0, len(boundaries), 2))
        return self._coded(words, boundaries[0::2], boundaries[1::2])

    def split(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def cut(self, starts: np.ndarray) -> Words:
        """Split all bytes into words at ``starts``, which must include the start of every text."""
        boundaries = np.append(starts, len(self.data))
        return self._coded(self.slices(boundaries), boundaries[:-1], boundaries[1:])

    def slices(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive byte positions."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)

    def _coded(self, words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> Words:
        encoded = pc.dictionary_encode(words)
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends
        )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    ``starts`` and ``ends`` are each occurrence's byte positions in the :class:`Texts`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-occurrence ``values`` by text."""
        return np.bincount(self.rows, values, len(self.lengths))

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-occurrence ``values`` by one, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = 0
        return shifted

    def lower(self) -> Words:
        """Lowercase the words and re-encode them so that equal words share a code."""
        encoded = pc.dictionary_encode(pc.utf8_lower(self.vocabulary))
        codes = encoded.indices.to_numpy()[self.codes]
        return replace(self, vocabulary=encoded.dictionary, codes=codes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry that is stable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words and each word's offset into them."""
    return _decode_code_points(Texts.of(words, after="").data), lengths_to_offsets(
        pc.utf8_length(words)
    )


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def positions_within_items(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its item, for items delimited by ``offsets``."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective output function of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
