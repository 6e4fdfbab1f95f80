"""Text scoring with n-gram language models fitted on a whole corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
Words and n-grams are identified by 64-bit hashes. :class:`BloomLanguageModel` stores quantised
counts in broadcast filters; :class:`WordCounts` stores exact counts for an add-one baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.sql import to_aliased_columns, union_by_name
from tidemark.llm import batches, bloom
from tidemark.llm.words import Texts, lengths_to_offsets, splitmix64
from tidemark.sources.scratch import materialize

# The end token also serves as the history of a text's first word.
_END_TOKEN_KEY = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_BUCKET = 1 << 20
# Each bucket costs a filter 9 bytes. Beyond a trillion tokens, buckets grow in size instead.
_MAX_BUCKETS = 1 << 20
# A history with this count gets half of the full interpolation weight.
_COUNT_SMOOTHING = 20
_HEAD_VOCABULARY_SIZE = 1 << 20
_OVERFLOW_LEVELS_TYPE = "array<struct<key long, level byte>>"


class _Tokens:
    """A chunk's flattened tokens, ``keys[codes]``, with text boundaries at ``offsets``."""

    def __init__(self, texts: pa.Array):
        words = Texts.of(pc.ascii_lower(texts)).split()
        self.keys = np.append(words.hashes(), _END_TOKEN_KEY)
        self.codes = np.insert(words.codes, words.offsets[1:], len(self.keys) - 1)
        self.offsets = lengths_to_offsets(words.lengths + 1)

    def histories(self, values: np.ndarray, order: int) -> np.ndarray:
        """Return the previous token's value, or 0 where no n-gram of this order can end yet.

        A text's first token gets the value of an end token.
        """
        shifted = np.roll(values, 1)
        for position in range(order - 2):
            leading_indices = self.offsets[:-1] + position
            shifted[leading_indices[leading_indices < self.offsets[1:]]] = 0
        return shifted

    def rows(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, side="right") - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of the exact ``count`` per ``key``, over ``total`` tokens."""

    table: DataFrame
    total: int
    distinct: int

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text") -> WordCounts:
        """Count the tokens in all rows, including duplicates. Null texts are treated as empty."""
        texts_df = docs.select(batches.clean_text_column(text).alias("text"))
        partial_counts_df = batches.map_batches(
            texts_df, _count_words, "key long, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("key").agg(
                *to_aliased_columns(count="sum(count)")
            ),
            "words",
        )
        return cls(
            counts_df,
            *counts_df.selectExpr("coalesce(sum(count), 0)", "count(*)").first(),
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str],
        text: str = "text",
        head_size: int = _HEAD_VOCABULARY_SIZE,
    ) -> DataFrame:
        """Return each row's ``keep`` columns, ``n_tokens``, ``n_known`` and add-one ``base_score``.

        Up to ``head_size`` of the most frequent words are broadcast. The remaining words are joined
        from the table; they are rare, so the join has no hot keys.
        """
        passthrough = F.struct(*map(batches.column, keep)).alias("kept")
        return self.add_tails(docs.select(passthrough, self.head_sums(text, head_size)))

    def head_sums(
        self, text: str = "text", head_size: int = _HEAD_VOCABULARY_SIZE
    ) -> Column:
        """Return the ``head`` struct: the most frequent words' partial score and the tail keys."""
        head = self.table.filter(
            F.col("count") >= self._least_count(head_size)
        ).toArrow()
        head = head.sort_by("key")
        keys = head["key"].to_numpy()
        counts = head["count"].to_numpy()
        score_head = batches.broadcast_method(
            partial(_score_head_tokens, keys=keys, counts=counts)
        )
        return_type = "struct<n_tokens: long, logs: double, tail: array<long>>"
        return batches.apply_text_udf(
            score_head, return_type, batches.clean_text_column(text)
        ).alias("head")

    def add_tails(self, rows: DataFrame) -> DataFrame:
        """Join the tail word counts to produce the output of :meth:`score`.

        ``rows`` must have a ``kept`` struct and the ``head`` struct from :meth:`head_sums`.
        """
        rows = rows.select(
            "kept", "head.*", F.monotonically_increasing_id().alias("row")
        )
        rows = materialize(rows.withColumn("n_tail", F.size("tail")), "scores")

        tail_df = rows.select("row", F.explode("tail").alias("key")).join(
            self.table, "key"
        )
        tail_df = tail_df.groupBy("row").agg(
            *to_aliased_columns(found="count(*)", tail_logs="sum(log10(count + 1))")
        )
        log_normaliser = math.log10(self.total + self.distinct + 1)
        base_score = (
            F.expr("logs + nvl(tail_logs, 0)") - F.col("n_tokens") * log_normaliser
        )
        return rows.join(tail_df, "row", "left").select(
            "kept.*",
            "n_tokens",
            F.expr("n_tokens - n_tail + nvl(found, 0)").alias("n_known"),
            base_score.alias("base_score"),
        )

    def _least_count(self, size: int) -> float:
        """Return the lowest power-of-two count threshold that selects at most ``size`` words."""
        histogram = (
            self.table.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
        )
        cumulative_words = 0
        for bits, num_words in sorted(histogram, reverse=True):
            if (cumulative_words := cumulative_words + num_words) > size:
                return 2**bits
        return 1


@dataclass(frozen=True)
class BloomLanguageModel:
    """One broadcast log-frequency Bloom filter per n-gram order, plus any overflow rows."""

    filters: tuple[Broadcast, ...]
    overflow: DataFrame | None
    words: WordCounts

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        min_counts: Sequence[int] = (1, 1, 2),
        max_filter_bytes: int = 128 << 20,
    ) -> BloomLanguageModel:
        """Count the n-grams in all rows, with one order per entry of ``min_counts``.

        An n-gram is included if it occurs at least ``min_counts[n - 1]`` times. The default is a
        standard trigram model in which singleton trigrams back off to bigrams. The combined size
        of the filters' bit arrays never exceeds ``max_filter_bytes``.
        """
        if (
            not min_counts
            or list(min_counts) != sorted(min_counts)
            or min_counts[0] < 1
        ):
            raise ValueError("min_counts must be positive and must not fall")
        word_counts = WordCounts.of(docs, text)
        texts_df = docs.select(batches.clean_text_column(text).alias("text"))
        num_buckets = min(1 + word_counts.total // _TOKENS_PER_BUCKET, _MAX_BUCKETS)
        filters = []
        overflow_dfs = []
        remaining_bytes = max_filter_bytes
        for min_count in min_counts:
            if filters:
                source_df = texts_df
                count_fn = partial(
                    _count_ngrams, filters=[*filters], min_count=min_count
                )
            else:
                source_df = word_counts.table
                count_fn = _bucket_words
            count_fn = partial(count_fn, buckets=num_buckets)
            counts_df = batches.map_batches(source_df, count_fn, bloom.COUNTS_SCHEMA)
            bloom_filter, overflow_df = bloom.build_filter(
                counts_df, num_buckets, min_count, remaining_bytes
            )
            filters.append(batches.broadcast(bloom_filter))
            overflow_dfs += [overflow_df] if bloom_filter.overflows else []
            remaining_bytes -= bloom_filter.words.nbytes
        return cls(
            tuple(filters),
            union_by_name(overflow_dfs) if overflow_dfs else None,
            word_counts,
        )

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str],
        text: str = "text",
        weight: float = 0.5,
    ) -> DataFrame:
        """Return each row's ``keep`` columns and ``score``, the log10 probability of its text.

        Add-one unigram probabilities are interpolated with each higher order's relative frequency.
        The interpolation weight approaches ``weight`` as the history count grows. Null texts are
        treated as empty and contain only the end token. Duplicate rows are preserved, other columns
        are ignored, and a model fitted on an empty corpus scores every text as 0.
        """
        rows = docs.select(
            F.struct(*map(batches.column, keep)).alias("kept"),
            batches.clean_text_column(text).alias("text"),
        )
        normaliser = self.words.total + self.words.distinct + 1
        score_fn = partial(
            _score, filters=self.filters, normaliser=normaliser, weight=weight
        )
        if self.overflow is not None:
            return self._score_with_overflow(rows, score_fn).select("kept.*", "score")
        scores = batches.apply_text_udf(
            score_fn, "double", F.col("text"), F.lit(None).cast(_OVERFLOW_LEVELS_TYPE)
        )
        return rows.select("kept.*", scores.alias("score"))

    def score_with_baseline(
        self, docs: DataFrame, keep: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Return the columns of :meth:`score` and :meth:`WordCounts.score` in one scan of docs."""
        passthrough = F.struct(*map(batches.column, keep)).alias("own")
        rows = docs.select(
            passthrough, batches.column(text).alias("text"), self.words.head_sums(text)
        )
        rows = self.score(rows, keep=["own", "head"])
        return self.words.add_tails(
            rows.select(F.struct("own.*", "score").alias("kept"), "head")
        )

    def _score_with_overflow(
        self, rows: DataFrame, score: Callable[[pa.Array, pa.Array], pa.Array]
    ) -> DataFrame:
        """Score texts, looking up keys that are missing from the filters in the overflow table.

        Each chunk of texts sends one request row per bucket. Chunks are split by size and buckets
        by hash, so neither duplicate texts nor hot n-grams cause skew.
        """
        row_id = F.monotonically_increasing_id()
        chunk_id = batches.apply_text_udf(
            _repeat_first_id, "long", F.col("text"), F.col("row")
        )
        rows = rows.withColumn("row", row_id).select(
            "kept", "text", chunk_id.alias("chunk")
        )
        rows = materialize(rows, "chunks")

        build_requests = partial(_build_overflow_requests, filters=self.filters)
        texts_df = rows.select("chunk", "text")
        requests_df = batches.map_batches(
            texts_df, build_requests, "bucket long, keys array<long>, chunk long"
        )
        combined_df = self.overflow.unionByName(
            requests_df, allowMissingColumns=True
        ).repartition("bucket")
        combined_df = combined_df.sortWithinPartitions(
            "bucket", F.asc_nulls_first("chunk")
        )
        responses_df = batches.map_batches(
            combined_df,
            _resolve_overflow_requests,
            f"chunk long, found {_OVERFLOW_LEVELS_TYPE}",
        )

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            scores = score(
                chunk["text"].combine_chunks(), responses["found"].combine_chunks()
            )
            return pa.table({"kept": chunk["kept"], "score": scores})

        schema = StructType([rows.schema["kept"]]).add("score", "double")
        by_chunk = rows.groupBy("chunk").cogroup(responses_df.groupBy("chunk"))
        return by_chunk.applyInArrow(score_chunk, schema)


def _iter_ngram_levels(
    tokens: _Tokens,
    filters: Sequence[Broadcast],
    lookup_overflow: Callable[[np.ndarray], np.ndarray | int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the keys and levels of the n-grams ending at each token.

    ``lookup_overflow`` returns the levels of keys that may not have fit in a filter.
    """
    keys, levels = tokens.keys[tokens.codes], None
    for order, bloom_filter in enumerate(
        (broadcast_filter.value for broadcast_filter in filters), 1
    ):
        if order == 1:
            upper_bounds = np.full(len(keys), bloom.MAX_LEVEL, np.int8)
            levels = bloom_filter.levels(tokens.keys, upper_bounds[: len(tokens.keys)])[
                tokens.codes
            ]
        else:
            keys, upper_bounds = _extend_ngrams(tokens, order, keys, levels)
            levels = bloom_filter.levels(keys, upper_bounds)
        if bloom_filter.overflows:
            upper_bounds = np.minimum(
                upper_bounds, bloom_filter.overflow_ceilings(keys)
            )
            misses = np.flatnonzero(
                (levels == 0) & (upper_bounds >= bloom_filter.min_level)
            )
            levels[misses] = np.minimum(
                upper_bounds[misses], lookup_overflow(keys[misses])
            )
        yield keys, levels


def _extend_ngrams(
    tokens: _Tokens, order: int, keys: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive this order's keys and upper bounds on their levels from the previous order.

    An n-gram is never more frequent than its prefix or suffix (n-1)-gram. This bound saves filter
    probes and eliminates most false positives.
    """
    upper_bounds = np.minimum(levels, tokens.histories(levels, order))
    return (
        splitmix64(tokens.histories(keys, order)) ^ tokens.keys[tokens.codes],
        upper_bounds,
    )


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_text_chunks(rows):
        tokens = _Tokens(chunk["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch([tokens.keys.view(np.int64), counts], ["key", "count"])


def _bucket_words(
    rows: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        keys = batch["key"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(keys)
        yield bloom.group_by_bucket(
            keys[sort_indices], buckets, counts=batch["count"].to_numpy()[sort_indices]
        )


def _count_ngrams(
    rows: Iterator[pa.RecordBatch],
    filters: Sequence[Broadcast],
    min_count: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count n-grams of the next order, pruning those whose upper bound is below ``min_count``."""
    for chunk in batches.iter_text_chunks(rows):
        tokens = _Tokens(chunk["text"])
        *_, previous_ngrams = _iter_ngram_levels(
            tokens, filters, lambda keys: bloom.MAX_LEVEL
        )
        keys, upper_bounds = _extend_ngrams(tokens, len(filters) + 1, *previous_ngrams)
        keys, counts = np.unique(
            keys[upper_bounds >= bloom.quantise_counts(min_count)], return_counts=True
        )
        yield bloom.group_by_bucket(keys, buckets, counts=counts)


def _repeat_first_id(texts: pa.Array, ids: pa.Array) -> pa.Array:
    return ids.take(np.zeros(len(texts), np.int64))


def _build_overflow_requests(
    rows: Iterator[pa.RecordBatch], filters: Sequence[Broadcast]
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk_id in pc.unique(batch["chunk"]):
            keys = _find_overflow_keys(
                batch["text"].filter(pc.equal(batch["chunk"], chunk_id)), filters
            )
            requests = bloom.group_by_bucket(keys, len(filters[0].value.floors))
            yield requests.append_column("chunk", pa.repeat(chunk_id, len(requests)))


def _find_overflow_keys(texts: pa.Array, filters: Sequence[Broadcast]) -> np.ndarray:
    """Return the sorted, distinct keys whose levels must be looked up in the overflow table."""
    requested_keys = []

    def record_keys(keys: np.ndarray) -> int:
        requested_keys.append(keys)
        return bloom.MAX_LEVEL

    list(_iter_ngram_levels(_Tokens(texts), filters, record_keys))
    keys = np.sort(np.concatenate(requested_keys))
    return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])


def _resolve_overflow_requests(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each bucket's overflow rows, which sort first, then stream its lookup requests."""
    current_bucket = None
    for batch in rows:
        bucket_runs = np.unique(
            batch["bucket"].to_numpy(), return_index=True, return_counts=True
        )
        for bucket, start, num_rows in zip(*bucket_runs):
            if bucket != current_bucket:
                current_bucket = bucket
                keys = np.zeros(0, np.int64)
                levels = np.zeros(0, np.int8)
            bucket_rows = batch.slice(start, num_rows)
            if num_overflow_rows := bucket_rows["chunk"].null_count:
                keys = np.append(
                    keys, bucket_rows["keys"][:num_overflow_rows].flatten().to_numpy()
                )
                levels = np.append(
                    levels,
                    bucket_rows["levels"][:num_overflow_rows].flatten().to_numpy(),
                )
                sort_indices = np.argsort(keys, kind="stable")
                keys = keys[sort_indices]
                levels = levels[sort_indices]
            requests = bucket_rows.slice(num_overflow_rows)
            query_keys = requests["keys"].flatten().to_numpy()
            query_levels = _lookup_sorted(query_keys, keys, levels)
            hits = np.flatnonzero(query_levels)
            request_indices = pc.list_parent_indices(requests["keys"]).to_numpy()[hits]
            found = batches.build_struct_array(
                key=query_keys[hits], level=query_levels[hits]
            )
            found = batches.build_list_array(found, request_indices, len(requests))
            yield pa.record_batch({"chunk": requests["chunk"], "found": found})


def _score(
    texts: pa.Array,
    found: pa.Array,
    filters: Sequence[Broadcast],
    normaliser: int,
    weight: float,
) -> pa.Array:
    tokens, found = _Tokens(texts), found.flatten().sort(by="key")
    overflow_columns = [found.field(name).to_numpy() for name in ("key", "level")]
    ngram_levels = _iter_ngram_levels(
        tokens, filters, lambda keys: _lookup_sorted(keys, *overflow_columns)
    )
    counts = bloom.dequantise_levels(next(ngram_levels)[1])
    probabilities = np.minimum((counts + 1) / normaliser, 1.0)
    for order, (_, levels) in enumerate(ngram_levels, 2):
        history_counts = tokens.histories(counts, order)
        counts = bloom.dequantise_levels(levels)
        probabilities += (
            weight
            * (counts - history_counts * probabilities)
            / (history_counts + _COUNT_SMOOTHING)
        )
    return pa.array(tokens.total(np.log10(probabilities)))


def _score_head_tokens(
    texts: pa.Array, keys: np.ndarray, counts: np.ndarray
) -> pa.Array:
    tokens = _Tokens(texts)
    log_counts = np.log10(_lookup_sorted(tokens.keys, keys, counts) + 1)[tokens.codes]
    tail_indices = np.flatnonzero(log_counts == 0)
    tail_keys = tokens.keys[tokens.codes[tail_indices]].view(np.int64)
    return batches.build_struct_array(
        n_tokens=np.diff(tokens.offsets),
        logs=tokens.total(log_counts),
        tail=batches.build_list_array(tail_keys, tokens.rows(tail_indices), len(texts)),
    )


def _lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return each query key's value, or 0 if missing. ``keys`` must be signed and ascending."""
    if len(keys) == 0:
        return np.zeros(len(query_keys), values.dtype)
    query_keys = query_keys.view(np.int64)
    # Searching in ascending order improves CPU cache locality.
    sort_indices = np.argsort(query_keys)
    positions = np.empty(len(query_keys), np.int64)
    positions[sort_indices] = np.minimum(
        np.searchsorted(keys, query_keys[sort_indices]), len(keys) - 1
    )
    return values[positions] * (keys[positions] == query_keys)
