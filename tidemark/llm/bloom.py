"""A log-frequency Bloom filter of n-gram counts (Talbot and Osborne, ACL 2007).

Each count is quantised to a level, ``floor(log2(count)) + 1``. The key is inserted once for each
level up to its own, and looked up by probing successive levels until a membership test fails.
Errors are one-sided: a level may be overestimated, with geometrically decreasing probability, but
never underestimated. All bits of one test lie in one 64-bit word (Putze, Sanders and Singler,
WEA 2007), and a key's next level uses the next word, so a lookup costs about one cache miss.

Keys are partitioned into buckets, and each bucket's task builds its own segment of the filter,
sized for its keys. A segment that would exceed its share of the byte budget stores only the higher
levels. The less frequent keys are not lost: they spill to a distributed *overflow* table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm import batches
from tidemark.llm.words import lengths_to_offsets, splitmix64
from tidemark.sources.scratch import materialize

COUNTS_SCHEMA = "bucket long, keys array<long>, counts array<long>"
MAX_LEVEL = 63

# These give a false positive rate of about 1/45 on the first test and 1/11 on each later one.
_FIRST_PROBES, _FURTHER_PROBES = 5, 3
_BITS_PER_PROBE = 1.8
_PATTERN_BITS = 12
# A key's levels are assigned round-robin to this many consecutive words.
_SPAN_WORDS = 8
_FETCH_BYTES = 8 << 20


def quantise_counts(counts: np.ndarray | int) -> np.ndarray:
    """Map counts to log-scale levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1].astype(np.int8)


def dequantise_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0.0, 0.75 * 2.0 ** np.arange(1, MAX_LEVEL + 1) - 0.5)[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A log-frequency Bloom filter with one segment per bucket.

    Bucket ``b`` occupies ``words[offsets[b]:offsets[b + 1]]`` and stores levels >= ``floors[b]``.
    Keys whose level is at least ``min_level`` but below that floor are in the overflow table.
    """

    words: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray
    min_level: int

    @property
    def overflows(self) -> bool:
        return bool((self.floors > self.min_level).any())

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up each key's level, or 0 if absent. Levels above ``max_levels`` are not probed."""
        buckets = assign_buckets(keys, len(self.floors))
        floors = self.floors[buckets]
        sizes = np.diff(self.offsets)[buckets]
        starts = self.offsets[buckets] + _first_word_index(keys, sizes)
        levels = np.zeros(len(keys), np.int8)
        active = np.flatnonzero((max_levels >= floors) & (sizes > 0))
        step = 0
        while len(active):
            words = self.words[step % _SPAN_WORDS :][starts[active]]
            mask = _probe_mask(keys[active], step)
            active = active[np.flatnonzero(words & mask == mask)]
            levels[active] = matched_levels = floors[active] + step
            active = active[np.flatnonzero(max_levels[active] > matched_levels)]
            step = step + 1
        return levels

    def overflow_ceilings(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's highest possible overflow level, or 0 if its bucket has no overflow."""
        floors = self.floors[assign_buckets(keys, len(self.floors))]
        return (floors - 1) * (floors > self.min_level)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition keys into buckets, so that sorted keys are also sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def group_by_bucket(
    keys: np.ndarray, buckets: int, **values: np.ndarray
) -> pa.RecordBatch:
    """Group ascending keys into one row per ``bucket``, with lists of ``keys`` and each value."""
    bucket_ids = assign_buckets(keys, buckets)
    group_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(group_starts, len(keys)).astype(np.int32)
    flat_columns = {"keys": keys.view(np.int64), **values}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, array)
        for name, array in flat_columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[group_starts], **list_columns})


def build_filter(
    partial_counts_df: DataFrame, buckets: int, min_count: int, max_bytes: int
) -> tuple[LogFrequencyFilter, DataFrame]:
    """Aggregate :data:`COUNTS_SCHEMA` rows into a filter of at most ``max_bytes``.

    Also returns the overflow table: one row per ``bucket``, with its ``keys`` and their ``levels``.
    """
    batches.distribute_library(partial_counts_df.sparkSession)

    def build_bucket_segment(bucket_table: pa.Table) -> pa.Table:
        return _build_segment(bucket_table, min_count, max_bytes // buckets)

    schema = "bucket long, floor long, size long, bits binary, keys array<long>, levels array<byte>"
    segments_df = materialize(
        partial_counts_df.groupBy("bucket").applyInArrow(build_bucket_segment, schema),
        "filter",
    )

    min_level = int(quantise_counts(min_count))
    layout = segments_df.select("bucket", "floor", "size").toArrow()
    floors = np.full(buckets, min_level, np.int8)
    sizes = np.zeros(buckets, np.int64)
    floors[layout["bucket"].to_numpy()] = layout["floor"].to_numpy()
    sizes[layout["bucket"].to_numpy()] = layout["size"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for bucket, segment_bytes in _fetch_segments(segments_df, words.nbytes):
        words[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
            segment_bytes, np.uint64
        )
    overflow_df = segments_df.select("bucket", "keys", "levels")
    return LogFrequencyFilter(words, offsets, floors, min_level), overflow_df


def _fetch_segments(
    segments_df: DataFrame, total_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Fetch segments a few at a time, so that the driver holds only one copy of the filter."""
    non_empty_df = segments_df.filter("size > 0").select("bucket", "bits")
    return non_empty_df.repartition(1 + total_bytes // _FETCH_BYTES).toLocalIterator()


def _build_segment(bucket_table: pa.Table, min_count: int, max_bytes: int) -> pa.Table:
    keys = pc.list_flatten(bucket_table["keys"]).to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.add.reduceat(
        pc.list_flatten(bucket_table["counts"]).to_numpy()[order], group_starts
    )
    keys = keys[group_starts][counts >= min_count]
    levels = quantise_counts(counts[counts >= min_count])

    num_at_or_above = np.bincount(levels, minlength=MAX_LEVEL + 2)[::-1].cumsum()[::-1]
    for floor in range(quantise_counts(min_count), MAX_LEVEL + 2):
        num_probes = (
            _FIRST_PROBES * num_at_or_above[floor]
            + _FURTHER_PROBES * num_at_or_above[floor + 1 :].sum()
        )
        num_words = (
            math.ceil(num_probes * _BITS_PER_PROBE / 64) + _SPAN_WORDS
            if num_probes
            else 0
        )
        if 8 * num_words <= max_bytes:
            break

    words = np.zeros(num_words, np.uint64)
    active = np.arange(len(keys))
    for step in range(levels.max(initial=0) - floor + 1):
        active = active[levels[active] >= floor + step]
        unsigned_keys = keys[active].view(np.uint64)
        word_indices = _first_word_index(unsigned_keys, num_words) + step % _SPAN_WORDS
        np.bitwise_or.at(words, word_indices, _probe_mask(unsigned_keys, step))
    is_overflow = levels < floor
    return pa.table(
        {
            "bucket": bucket_table["bucket"][:1],
            "floor": [floor],
            "size": [num_words],
            "bits": [words.tobytes()],
            "keys": batches.matrix_to_list_array(keys[is_overflow][None]),
            "levels": batches.matrix_to_list_array(levels[is_overflow][None]),
        }
    )


def _first_word_index(keys: np.ndarray, segment_sizes: np.ndarray | int) -> np.ndarray:
    """Return each key's first word index in its segment, which is padded so every span fits."""
    return (keys.view(np.int64) & 0xFFFFFFFF) * (segment_sizes - _SPAN_WORDS) >> 32


def _probe_mask(keys: np.ndarray, step: int) -> np.ndarray:
    """Return each key's bit mask for the level ``step`` above its segment's floor."""
    multiplier = splitmix64(np.array([step], np.uint64)) | np.uint64(1)
    mask_indices = (keys * multiplier >> np.uint64(64 - _PATTERN_BITS)).view(np.int64)
    return _build_mask_table(_FURTHER_PROBES if step else _FIRST_PROBES)[mask_indices]


@cache
def _build_mask_table(probes: int) -> np.ndarray:
    """Build a deterministic table of 64-bit masks, each with ``probes`` pseudo-random bits set."""
    hashes = splitmix64(np.arange(64 << _PATTERN_BITS, dtype=np.uint64)).reshape(-1, 64)
    return (np.uint64(1) << hashes.argsort(axis=1)[:, :probes].astype(np.uint64)).sum(
        axis=1
    )
