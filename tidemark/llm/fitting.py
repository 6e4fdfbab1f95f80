"""Shared classifier training helpers: label joins, bounded sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.sql import create_literal_df
from tidemark.llm.batches import column, clean_text_column
from tidemark.operators.joins import lookup_join
from tidemark.session import collect_bounded
from tidemark.sources.scratch import materialize

# Each (id, label) row takes about 30 bytes in a broadcast table.
MAX_BROADCAST_LABELS = 1_000_000
MAX_STRATA = 256
# The Bloom filter is broadcast as one row per 64-bit word; each id sets a few bits of one word.
MAX_SIEVE_WORDS = 1_000_000
_BLOOM_IDS_PER_WORD = 4
_BLOOM_BITS_PER_ID = 4


def clean_binary_labels(labels_df: DataFrame, label: str, key: str) -> DataFrame:
    """Return one ``label`` per ``id``, dropping nulls and non-binary labels; 1 wins conflicts."""
    valid_df = labels_df.select(
        column(key).cast("long"), column(label).cast("int")
    ).toDF("id", "label")
    valid_df = valid_df.filter("id IS NOT NULL AND label IN (0, 1)")
    return materialize(
        valid_df.groupBy("id").agg(F.max("label").alias("label")), "labels"
    )


def join_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    key: str,
    text_col: str,
    summary: Column | None = None,
) -> DataFrame:
    """Join documents to their labels, returning ``id``, ``text`` and ``label``.

    ``labels_df`` should be materialised, with one row per ``id``. If it is small enough, it is
    broadcast to avoid shuffling the texts. Otherwise a Bloom filter drops most unlabelled texts
    before the shuffle.
    If ``summary``, an expression over the ``text`` column, is given, a ``summary`` column replaces
    ``text`` and no text is shuffled, regardless of the number of labels.
    """
    texts_df = docs_df.select(
        column(key).cast("long").alias("id"), clean_text_column(text_col).alias("text")
    )
    output_col = F.col("text") if summary is None else summary.alias("summary")
    labels_df = labels_df.select("id", "label")
    if (count := labels_df.count()) <= MAX_BROADCAST_LABELS:
        return texts_df.join(F.broadcast(labels_df), "id").select(
            "id", output_col, "label"
        )
    return lookup_join(
        bloom_prefilter(texts_df, labels_df, count).select("id", output_col),
        labels_df,
        ["id"],
    )


def bloom_prefilter(df: DataFrame, members_df: DataFrame, count: int) -> DataFrame:
    """Keep the rows whose long ``id`` may be in ``members_df``, which has ``count`` rows.

    Broadcasts a blocked Bloom filter, so ``df`` is not shuffled. The false positive rate is about
    1 in 200, rising once the filter is capped at :data:`MAX_SIEVE_WORDS`. There are no false
    negatives.
    """
    num_words = min(count // _BLOOM_IDS_PER_WORD + 1, MAX_SIEVE_WORDS)
    *bit_hashes, word_hash = (
        f"shiftrightunsigned(xxhash64(id), {6 * n})"
        for n in range(_BLOOM_BITS_PER_ID + 1)
    )
    word_index = F.expr(f"{word_hash} % {num_words}")
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes)
    )
    bloom_df = members_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, draw: Column
) -> DataFrame:
    """Up to ``size`` distinct rows per non-null ``stratum``: those of lowest 64-bit hash ``draw``.

    The result does not depend on partitioning. A count per stratum sets a threshold on the hash
    first, so only about twice the sample is shuffled, however large the stratum.
    """
    stratum_counts = collect_bounded(df.groupBy(stratum_col).count(), MAX_STRATA)
    fractions_df = create_literal_df(
        df.sparkSession,
        [(value, min(1.0, 2 * size / count)) for value, count in stratum_counts],
        **{stratum_col: dict(df.dtypes)[stratum_col], "share": "double"},
    )
    sampled_df = df.withColumn("draw", F.shiftrightunsigned(draw, 11) / 2.0**53)
    sampled_df = (
        sampled_df.join(F.broadcast(fractions_df), stratum_col)
        .filter("draw < share")
        .drop("share")
    )
    row_number = F.row_number().over(Window.partitionBy(stratum_col).orderBy("draw"))
    return (
        sampled_df.distinct()
        .withColumn("place", row_number)
        .filter(f"place <= {size}")
        .drop("place")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_with_adam(
    gradient_func: Callable[..., Sequence[np.ndarray]],
    start: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Run full-batch Adam (Kingma and Ba, ICLR 2015) with linear learning rate decay to zero."""
    params = [np.array(param, float) for param in start]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, gradient_func(*params)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)
    return params
