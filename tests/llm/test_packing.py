import math
import os
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from tests.tables import sort_rows, values
from tidemark.llm.packing import best_fit_decreasing, pack_pieces, assemble_sequences
from tidemark.llm.token_pieces import CachingEncoder, tokenize_into_pieces

TEXT_FRAGMENTS = [
    *"aJΣİß.,!?' \n\x1c ̸̌1<|>",
    "'s",
    "'LL",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    encoder = CachingEncoder(
        Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )
    assert encoder.by_word == request.param.startswith("word")
    return encoder


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
    )
)
def test_caching_encoder_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            list(ids[start:end])
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packed_sequences_preserve_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), get_tokenizer_path(), 64, end_id=0
        ),
        64,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in values(assemble_sequences(packed_df))
    }
    placements = values(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece, sequences[sequence_id][offset : offset + size])
        for *piece, sequence_id, offset, size in placements
    ]
    assert (
        sort_rows(actual) == sort_rows(expected)
        and max(map(len, sequences.values())) == 64
    )


def pack_and_get_sequence_lengths(spark, sizes, capacity, **options):
    """Pack pieces of the given sizes and return the length of each sequence.

    Asserts that every piece is placed exactly once, with no gaps or overlaps.
    """
    pieces_df = table(spark, "length long", [(size,) for size in sizes])
    packed_df = pack_pieces(pieces_df, capacity, **options)
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    placements = values(packed_df, "sequence_id", "offset", "length")
    pieces_by_sequence = defaultdict(list)
    assert sort_rows(row[2:] for row in placements) == sort_rows(
        (size,) for size in sizes
    )
    for sequence_id, offset, size in placements:
        pieces_by_sequence[sequence_id].append((offset, size or 0))
    sequence_lengths = []
    for offsets, lengths in (zip(*pieces) for pieces in pieces_by_sequence.values()):
        *expected_offsets, sequence_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and sequence_length <= capacity
        sequence_lengths.append(sequence_length)
    return sequence_lengths


def test_tree_merge_combines_underfull_bins_across_groups(spark):
    assert pack_and_get_sequence_lengths(
        spark, [1] * 100, 100, group_size=12, fan_in=2
    ) == [100]


def test_tree_merge_of_small_groups_is_near_optimal(spark):
    rng = random.Random(0)
    sizes = [min(500, math.ceil(rng.lognormvariate(4, 1))) for _ in range(2_000)] + [
        77
    ] * 1_000
    assert (
        len(pack_and_get_sequence_lengths(spark, sizes, 500, group_size=300))
        <= 1.015 * sum(sizes) / 500
    )


def test_packing_terminates_when_no_pieces_fit_together(spark):
    assert pack_and_get_sequence_lengths(spark, [6] * 60, 10, group_size=10) == [6] * 60


def test_best_fit_picks_tightest_bin_and_earliest_on_ties():
    bins, offsets = best_fit_decreasing(np.array([12, 9, 9, 2, 12]), 20)
    assert (list(bins), list(offsets)) == ([0, 1, 1, 1, 4], [0, 0, 9, 18, 0])
    assert list(best_fit_decreasing(np.array([6, 6, 4]), 10)[0]) == [0, 1, 0]


def test_null_lengths_count_as_zero_and_out_of_range_lengths_raise(spark):
    assert pack_and_get_sequence_lengths(spark, [None, 0, 10], 10) == [10]
    with pytest.raises(ValueError, match="2 pieces do not fit"):
        pack_and_get_sequence_lengths(spark, [11, -1, 3], 10)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(), 64, end_id=0
    )
    assert values(assemble_sequences(pack_pieces(pieces_df, 64))) == []
