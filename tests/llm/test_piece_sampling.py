import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.tables import values
from tidemark.llm.piece_sampling import PieceSampler

PIECE_LOG_PROBS = {
    "a": -1,
    "b": -2,
    "ab": -2.5,
    "ba": -1.5,
    "aba": -4,
    " ": -1,
    " a": -3,
    "é!": -2,
}
SMALL_VOCABULARY = dict(enumerate(PIECE_LOG_PROBS.items(), start=256))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def sampler(model_file):
    return PieceSampler.load(model_file)


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece_id, (piece, _) in SMALL_VOCABULARY.items():
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.7, 50.0])
def test_sampled_segmentations_match_expected_distribution(alpha):
    num_samples = 40_000
    samples = PieceSampler(SMALL_VOCABULARY, range(256)).sample(
        pa.array(["ababa aba"] * num_samples), pa.array(np.arange(num_samples)), alpha
    )
    observed_counts = Counter(map(tuple, samples.to_pylist()))
    weights = {
        segmentation: math.exp(
            alpha * sum(SMALL_VOCABULARY[piece_id][1] for piece_id in segmentation)
        )
        for segmentation in enumerate_segmentations(" ababa aba")
    }
    assert observed_counts.keys() <= weights.keys()
    for segmentation, weight in weights.items():
        expected_count = num_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[segmentation] - expected_count)
            <= 4.5 * math.sqrt(expected_count) + 1
        )


def test_out_of_vocabulary_characters_fall_back_to_bytes():
    samples = PieceSampler(SMALL_VOCABULARY, range(256)).sample(
        pa.array(["bé"]), pa.array([0]), 1.0
    )
    assert samples.to_pylist() == [[261, 257, *"é".encode()]]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" ▁ab\n"), max_size=8))
def test_sampling_is_lossless_and_independent_of_batch(sampler, texts):
    def sample_batch(batch):
        return sampler.sample(
            pa.array(batch, pa.string()), pa.repeat(7, len(batch)), 0.3
        )

    for text, ids in zip(texts, sample_batch(texts).to_pylist(), strict=True):
        text_bytes = b"".join(sampler.spellings[piece_id].as_py() for piece_id in ids)
        assert text_bytes[1:].decode() == text and sample_batch([text]).to_pylist() == [
            ids
        ]


def test_edge_case_and_long_texts_round_trip(spark, sampler, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "<s> <0x41> <unk>",
        generate_text(1, 60_000, "cc"),
        "ab" * 4_000,
    ]
    docs = create_documents_df(spark, enumerate(texts))
    encoded_df = docs.select("text", sampler.encode("doc_id").alias("ids"))
    rows = encoded_df.select("*", sampler.decode(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    reference_model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text, ids, decoded in rows:
        assert decoded == text
        assert (
            reference_model.decode(ids) == text
            if text
            else ids == (None if text is None else [])
        )


def test_encode_and_verify_matches_encode(spark, sampler):
    docs = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    rows = docs.select(
        sampler.encode("doc_id"), sampler.encode_and_verify("doc_id")
    ).collect()
    assert [verified for _, verified in rows] == [(ids, True) for ids, _ in rows]


def test_ids_depend_on_key_and_seed_but_not_on_partitioning(spark, sampler):
    rows = [(key, generate_text(0, 40)) for key in (1, 1, 2, None, None)]

    def encode_rows(partitions, seed):
        ids = sampler.encode("doc_id", seed=seed).alias("ids")
        return values(
            create_documents_df(spark, rows, partitions).select("doc_id", ids)
        )

    baseline = encode_rows(1, seed=0)
    assert (
        baseline == encode_rows(4, seed=0)
        and len({tuple(ids) for _, ids in baseline}) == 3
    )
    assert all(
        original != reseeded
        for original, reseeded in zip(baseline, encode_rows(1, seed=1))
    )


def test_decode_skips_control_and_unknown_ids(spark, sampler):
    ids = F.expr("array(1, NULL, -4, 99999, 3 + ascii('A'), 2)")
    assert spark.range(1).select(sampler.decode(ids)).first()[0] == "A"


def test_empty_input_returns_no_rows(spark, sampler):
    assert (
        create_documents_df(spark, [])
        .select(sampler.decode(sampler.encode("doc_id")))
        .collect()
        == []
    )
