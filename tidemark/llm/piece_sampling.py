"""Sampled SentencePiece segmentations for subword regularisation (Kudo, ACL 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the
paths into each position, and backward sampling then draws one path exactly in proportion to its
weight. Random draws are hashes of the row key and the position, so the output is deterministic
across runs, partitionings and task retries, and varies with the seed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm import batches
from tidemark.llm.words import (
    Texts,
    lengths_to_offsets,
    positions_within_items,
    splitmix64,
)

# The character that represents a space in SentencePiece vocabularies.
_SPACE_MARKER = "\u2581"
_CHUNK_BYTES = 1 << 20


class _Lattice(NamedTuple):
    """A segmentation lattice. Edges ``first[i]`` to ``last[i]`` are pieces ending at byte ``i``."""

    first: np.ndarray
    last: np.ndarray
    pieces: np.ndarray
    chances: np.ndarray


class PieceSampler:
    """Samples segmentations from a vocabulary of piece log-probabilities, with byte fallback."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        """``pieces`` maps id to (text, log-probability); ``byte_ids`` has the 256 fallback ids."""
        piece_bytes = {
            piece_id: text.encode() for piece_id, (text, _) in pieces.items()
        }
        self._build_trie(piece_bytes)
        self.joined = np.zeros(1 << 16, bool)
        self.joined[
            [a << 8 | b for text in piece_bytes.values() for a, b in pairwise(text)]
        ] = True
        self.joined.reshape(256, 256)[:, 0x80:0xC0] = True

        self.byte_ids = np.array(byte_ids, np.int32)
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        all_ids = range(max(piece_bytes) + 1)
        self.spellings = pa.array(
            [piece_bytes.get(n, b"") for n in all_ids], pa.large_binary()
        )
        self.widths = pc.binary_length(self.spellings).to_numpy()
        self.is_character = np.array(
            [n in pieces and len(pieces[n][0]) == 1 for n in all_ids]
        )
        fallback_score = min((score for _, score in pieces.values()), default=0.0) - 10
        self.scores = np.array(
            [pieces[n][1] if n in pieces else fallback_score for n in all_ids]
        )

    @classmethod
    def load(cls, model_file: str) -> PieceSampler:
        """Load a SentencePiece model, which must have byte fallback for decoding to be lossless.

        A unigram model's scores are log-probabilities. A BPE model stores only integer ranks,
        so its pieces are assigned probabilities by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if (scores == np.round(scores)).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        texts = [model.id_to_piece(n).replace(_SPACE_MARKER, " ") for n in ids]
        return cls(dict(zip(ids, zip(texts, scores))), byte_ids)

    def encode(
        self, key: str, text: str = "text", alpha: float = 0.5, seed: int = 0
    ) -> Column:
        """Encode each full text as piece ids, sampled in proportion to ``probability ** alpha``.

        As in SentencePiece, a space is prepended; no other normalisation is applied. Null text
        returns null and empty text an empty array. Rows with the same key (including null) and
        the same text get the same ids, regardless of other columns.
        """
        return _apply_seeded_udf(
            partial(self.sample, alpha=alpha), "array<int>", key, text, seed
        )

    def encode_and_verify(
        self, key: str, text: str = "text", alpha: float = 0.5, seed: int = 0
    ) -> Column:
        """Return a struct of the ``ids`` from :meth:`encode` and a ``round_trip`` flag.

        The flag is true if the ids decode to the input text. Decoding in the same UDF avoids
        serialising the ids to a second Python worker.
        """
        return_type = "struct<ids: array<int>, round_trip: boolean>"
        return _apply_seeded_udf(
            partial(self._sample_and_decode, alpha=alpha), return_type, key, text, seed
        )

    def decode(self, ids: Column) -> Column:
        """Decode piece ids to the exact original text, skipping control, null and unknown ids."""
        broadcast_piece_bytes = batches.broadcast(self.spellings)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunk_starts = range(0, len(id_lists), 256)
            return pa.concat_arrays(
                [
                    _decode_pieces(
                        id_lists.slice(start, 256), broadcast_piece_bytes.value
                    )
                    for start in chunk_starts
                ]
            )

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )

    def sample(self, strings: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        """Sample one segmentation per text, or return null where the seed is null.

        If no piece spans two adjacent bytes, every path has a boundary there. The spans between
        such boundaries are independent, so forward filtering runs once per distinct span and each
        occurrence is sampled separately.
        """
        prefixed = pc.utf8_replace_slice(strings, 0, 0, " ")
        texts = Texts.of(pc.if_else(pc.equal(strings, ""), strings, prefixed), after="")
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        words = texts.cut(np.flatnonzero(is_boundary[:-1]))
        distinct_words = Texts.of(words.vocabulary, after="")
        lattice = self._filter_forward(distinct_words, alpha)

        streams = splitmix64(seeds.fill_null(0).to_numpy().view(np.uint64))
        streams = (streams - texts.offsets[:-1].view(np.uint64))[words.rows]
        piece_by_end = np.full(len(texts.data), -1, np.int32)
        positions, starts = words.ends - 1, words.starts
        shifts = distinct_words.offsets[words.codes] - starts
        while len(positions):
            draws = (
                splitmix64(streams + positions.view(np.uint64)) >> np.uint64(11)
            ) * 2.0**-53
            piece_by_end[positions] = pieces = _sample_pieces(
                lattice, positions + shifts, draws
            )
            positions = positions - self.widths[pieces]
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]
            shifts = shifts[active]
            streams = streams[active]
        ends = np.flatnonzero(piece_by_end >= 0)
        offsets = np.searchsorted(ends, texts.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, piece_by_end[ends], mask=seeds.is_null()
        )

    def _sample_and_decode(
        self, strings: pa.Array, seeds: pa.Array, alpha: float
    ) -> pa.Array:
        ids = self.sample(strings, seeds, alpha)
        matches_input = pc.equal(
            _decode_pieces(ids, self.spellings), strings.cast(pa.binary())
        )
        return batches.build_struct_array(
            ids=ids, round_trip=matches_input.fill_null(True)
        )

    def _build_trie(self, piece_bytes: Mapping[int, bytes]) -> None:
        """Build a trie of reversed pieces, keyed by nibble to keep the transition table small."""
        children = [[0] * 16, [0] * 16]
        piece_at = [-1, -1]
        for piece_id, encoded in piece_bytes.items():
            node = 1
            for nibble in (
                nibble for byte in reversed(encoded) for nibble in divmod(byte, 16)
            ):
                if not children[node][nibble]:
                    children[node][nibble] = len(children)
                    children.append([0] * 16)
                    piece_at.append(-1)
                node = children[node][nibble]
            piece_at[node] = piece_id
        self.children = np.array(children, np.int32).ravel()
        self.piece_at = np.array(piece_at, np.int32)

    def _edges(
        self, data: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte index and the id of every piece that matches in ``data``.

        ``depths`` holds each byte's offset within its word.
        """
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        covered = np.zeros(len(data), bool)
        ends = np.arange(len(data))
        nodes = np.ones(len(data), np.int32)
        lookback = 0
        while len(ends):
            byte = data[ends - lookback]
            nodes = self.children[
                self.children[nodes * 16 + (byte >> 4)] * 16 + (byte & 15)
            ]
            hits = np.flatnonzero(self.piece_at[nodes] >= 0)
            matches.append((ends[hits], pieces := self.piece_at[nodes[hits]]))
            covered[
                ends[hits][self.is_character[pieces]] - np.arange(lookback + 1)[:, None]
            ] = True
            active = np.flatnonzero((nodes > 0) & (depths[ends] > lookback))
            ends = ends[active]
            nodes = nodes[active]
            lookback = lookback + 1
        matches.append((np.flatnonzero(~covered), self.byte_ids[data[~covered]]))
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))

    def _filter_forward(self, words: Texts, alpha: float) -> _Lattice:
        """Compute each edge's probability given its end byte, vectorised across all words."""
        depths = positions_within_items(words.offsets)
        ends, pieces = self._edges(words.data, depths)
        order = np.argsort(depths[ends] * len(depths) + ends, kind="stable")
        ends, pieces = ends[order], pieces[order]
        edge_offsets = np.append(np.flatnonzero(np.diff(ends, prepend=-1)), len(ends))
        nodes = ends[edge_offsets[:-1]]

        # The extra last entry represents the empty path, the start state of every word.
        forward = np.zeros(len(depths) + 1)
        sources = np.where(
            self.widths[pieces] > depths[ends], -1, ends - self.widths[pieces]
        )
        log_weights = alpha * self.scores[pieces]
        for low, high in pairwise(
            lengths_to_offsets(np.bincount(depths[nodes])).tolist()
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            log_weights[edges] += forward[sources[edges]]
            log_sums = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets[low:high] - edge_offsets[low]
            )
            forward[nodes[low:high]] = log_sums
        first, last = np.zeros((2, len(depths)), np.int32)
        first[nodes], last[nodes] = edge_offsets[:-1], edge_offsets[1:] - 1
        return _Lattice(first, last, pieces, np.exp(log_weights - forward[ends]))


def _apply_seeded_udf(
    func: Callable, return_type: str, key: str, text: str, seed: int
) -> Column:
    """Apply ``func`` to the texts and their per-row seeds. A null seed marks a null text."""
    row_seed = F.xxhash64(F.lit(seed), batches.column(key).cast("string"))
    columns = batches.clean_text_column(text), F.when(
        batches.column(text).isNotNull(), row_seed
    )
    return batches.apply_text_udf(
        batches.broadcast_method(func), return_type, *columns, chunk_bytes=_CHUNK_BYTES
    )


def _sample_pieces(
    lattice: _Lattice, nodes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Sample one incoming piece per node from the uniform ``draws``, by inverse CDF sampling."""
    edges = lattice.first[nodes]
    last = lattice.last[nodes]
    active = np.flatnonzero(edges < last)
    while len(active):
        draws[active] -= lattice.chances[edges[active]]
        active = active[draws[active] >= 0]
        edges[active] += 1
        active = active[edges[active] < last[active]]
    return lattice.pieces[edges]


def _decode_pieces(id_lists: pa.Array, piece_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes)))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
    pieces = piece_bytes.take(valid_ids).fill_null(b"")
    grouped = pa.LargeListArray.from_arrays(offsets, pieces, mask=id_lists.is_null())
    texts = pc.binary_join(grouped, pa.scalar(b"", pa.large_binary()))
    without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
    return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts).cast(
        pa.binary()
    )
