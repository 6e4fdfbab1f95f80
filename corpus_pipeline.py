"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full materialized output of the
previous stage. Filter stages preserve all columns of ``docs``, and empty input produces empty
output. ``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import queries
from tidemark.session import session_builder
from tidemark.sources.scratch import materialize

# Minimum fraction of a document's words that must be in a single language for it to be kept.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose text is null, has no letters, or has no dominant language.

    A null ``lang`` only excludes a row from training. If no rows are labelled, every text that
    contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        queries.train_language_model(docs).predict()["score"] >= MIN_LANGUAGE_SHARE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, blank, or scores below the quality threshold.

    The score measures similarity to documents labelled as good. If there are none, every non-blank
    text is kept. Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(
        queries.train_quality_model(docs, sf_dir).score() >= queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Null and blank texts form a single cluster. Exact duplicate rows are also deduplicated.
    """
    return queries.NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. A null text yields only the end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("input", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for each piece's place in the sequences"
    )
    args = parser.parse_args(argv)
    run(spark or session_builder().getOrCreate(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
