"""Queries that apply each operator to a full table, as functions of ``(spark, folder)``.

The folder contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
Queries that train a model hold out a fixed fraction of the documents for evaluation.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import warc
from tidemark.llm.language import LanguageModel, fit_language_model
from tidemark.llm.mtree import MTreeIndex
from tidemark.llm.ngram_model import BloomLanguageModel
from tidemark.llm.packing import pack_pieces
from tidemark.llm.permutation_index import PermutationIndex
from tidemark.llm.piece_sampling import PieceSampler
from tidemark.llm.quality import QualityModel, fit_quality_model
from tidemark.llm.simhash import SimHash
from tidemark.llm.token_pieces import tokenize_into_pieces
from tidemark.llm.toxicity import fit_toxicity_model
from tidemark.sources.scratch import new_scratch_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2)
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a CRF, holding out a third of the documents."""
    docs_df = read_table(spark, folder, "documents")
    predictions_df = docs_df.select(
        "doc_id", train_language_model(docs_df).predict().alias("found")
    )
    return predictions_df.select(
        "doc_id",
        held_out(3, 1),
        F.col("found.language").alias("lang_pred"),
        "found.score",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of every 100th vector with a permutation index."""
    vectors_df = read_table(spark, folder, "embeddings")
    neighbours_df = PermutationIndex.build(vectors_df).nearest(
        vectors_df.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components_df = NEAR_DUPLICATE_SIMHASH.components(
        read_table(spark, folder, "documents")
    )
    return components_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, normalise with duplicates as revisit records, and read them back."""
    scratch_dir = new_scratch_folder(spark, "warc")
    archives = warc.write_monolithic_archives(
        read_table(spark, folder, "pages"), f"{scratch_dir}/monolithic"
    )
    report_df = warc.normalise(
        archives, f"{scratch_dir}/normalised", warc.find_revisits(archives)
    )
    if corrupt_archive := report_df.filter("damage IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.damage}")
    records_df = warc.read_records(warc.read_index(spark, f"{scratch_dir}/normalised"))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 20 inner products for every 20th vector, quantised in steps of 1/64."""
    vectors_df = read_table(spark, folder, "embeddings")
    neighbours_df = MTreeIndex.build(vectors_df, scale=64).top_k(
        vectors_df.filter("vec_id % 20 = 0"), k=20
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    sampler = PieceSampler.load(_get_tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    docs_df = read_table(spark, folder, "documents")
    encoded_df = docs_df.select(
        "doc_id", sampler.encode_and_verify("doc_id").alias("drawn")
    )
    n_pieces = F.array_size("drawn.ids").alias("n_pieces")
    return encoded_df.select("doc_id", "drawn.ids", n_pieces, "drawn.round_trip")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs_df = read_table(spark, folder, "documents")
    model = fit_toxicity_model(docs_df, _read_training_labels(spark, folder))
    return _classify_documents(docs_df, model.assess()["score"], MIN_TOXICITY)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using only the positive labels of the 80% training split."""
    docs_df = read_table(spark, folder, "documents")
    return _classify_documents(
        docs_df, train_quality_model(docs_df, folder).score(), MIN_QUALITY
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return document log10 probabilities from a Bloom-filter trigram model and exact baseline."""
    docs_df = read_table(spark, folder, "documents")
    model = BloomLanguageModel.fit(docs_df.filter(~held_out(7, 2)))
    scored_df = model.score_with_baseline(docs_df, keep=["doc_id"])
    train_tokens = F.lit(model.words.total).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizers)


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    return fit_language_model(docs_df.filter(~held_out(3, 1)))


def train_quality_model(docs_df: DataFrame, folder: str) -> QualityModel:
    trusted_df = _read_training_labels(docs_df.sparkSession, folder).filter(
        "quality = 1"
    )
    return fit_quality_model(docs_df, trusted_df)


def pack_documents(docs_df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the packing plan, with each piece's token ids replaced by their checksum."""
    tokenizer_path = _get_tokenizer_path(tokenizers, "word_bpe_49k.json")
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document hashes to ``fold`` of ``num_folds``; false for a null id."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def get_expected_sql(query_name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no exact SQL equivalent."""
    sql_file = files("tidemark.llm") / "sql" / f"{query_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out(5, 0))


def _classify_documents(
    docs_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select("doc_id", held_out(5, 0), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _get_tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
