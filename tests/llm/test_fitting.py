from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, table
from tests.tables import values
from tidemark.llm import fitting


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_join_labels_matches_documents_with_and_without_broadcast(
    spark, most_broadcast
):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d"), (5, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (4, 1), (5, 7)]
    labels_df = fitting.clean_binary_labels(
        table(spark, "doc_id long, toxic int", label_rows), "toxic", "doc_id"
    )
    with mock.patch.object(fitting, "MAX_BROADCAST_LABELS", most_broadcast):
        labelled_df = fitting.join_labels(docs, labels_df, "doc_id", "text")
    assert values(labelled_df) == [(1, "a", 1), (1, "a", 1), (2, "", 0)]


@pytest.mark.parametrize(("most_words", "most_strangers"), [(1_000, 180), (1, 18_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, most_words, most_strangers
):
    df = spark.range(-10_000, 10_000)
    with mock.patch.object(fitting, "MAX_SIEVE_WORDS", most_words):
        filtered_df = fitting.bloom_prefilter(df, df.filter("id % 10 = 0"), 2_000)
    [(true_positives, false_positives)] = values(
        filtered_df, "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    )
    assert true_positives == 2_000 and false_positives <= most_strangers


def test_stratified_sample_is_capped_per_stratum_and_deduplicated(spark):
    df = spark.range(3_000).selectExpr(
        "id < 7 AS rare", "greatest(id, if(id < 7, 0, 999)) AS id"
    )
    sample_df = fitting.stratified_sample(df, "rare", 100, F.xxhash64("id"))
    counts_df = sample_df.groupBy("rare").agg(F.count("*"), F.count_distinct("id"))
    assert values(counts_df) == [(False, 100, 100), (True, 7, 7)]
