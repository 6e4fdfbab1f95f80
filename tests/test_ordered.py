"""Tests that compare sliced window functions with pure Python reference implementations."""

from collections import Counter
from itertools import groupby

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tests.support import get_query_plan
from tests.tables import frame, sort_rows, values
from tidemark.operators.numbering import (
    nulls_last,
    add_sequence_numbers,
    build_sequence_number_query,
)
from tidemark.operators.ordered import GroupOrder
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured
from tidemark.sources.schemas import Field, TableSchema

ROW_SCHEMA = TableSchema(
    Field("key", "string"), Field("place", "bigint"), Field("text", "string")
)
KEY_STRATEGY = st.sampled_from(["hot", "hot", "hot", "cold", None])
TEXT_STRATEGY = st.sampled_from([None, "", "it's", "\\", "${x}", "～", "🎲"])
fast_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def group_rows_by_key(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(KEY_STRATEGY, st.none() | st.integers(-5, 20), TEXT_STRATEGY),
        min_size=20,
        max_size=60,
    )
)
@example(
    [("hot", 1, "same")] * 40 + [("hot", 0, None), ("hot", 2, None), (None, None, None)]
)
@example([])
def test_sequence_numbers_are_consecutive_and_follow_sort_order(
    spark, tiny_slices, rows
):
    expected = [
        (*row, number)
        for group in group_rows_by_key(rows)
        for number, row in enumerate(
            sorted(group, key=lambda row: row[1] is None), start=1
        )
    ]
    numbered_df = add_sequence_numbers(
        frame(spark, ROW_SCHEMA, rows), ["key"], nulls_last("place")
    )
    assert values(numbered_df) == sort_rows(expected)


@pytest.mark.parametrize("copies", [1, 15])
def test_sequence_numbers_continue_from_offsets(spark, tiny_slices, copies):
    rows = [("hot", position, "x") for position in range(20)] + [
        ("hot", None, None)
    ] * copies
    rows += [("new", 1, "x")]
    offsets_df = spark.sql(
        "VALUES ('hot', 100L), ('gone', 7L) AS starts(key, sequence_number)"
    )
    numbered_df = add_sequence_numbers(
        frame(spark, ROW_SCHEMA, rows), ["key"], ["place"], after=offsets_df
    )
    hot_rows, new_rows = group_rows_by_key(rows)
    expected = [(*row, number) for number, row in enumerate(hot_rows, start=101)] + [
        (*new_rows[0], 1)
    ]
    assert values(numbered_df) == expected


@fast_hypothesis_settings
@given(
    st.dictionaries(
        st.tuples(KEY_STRATEGY, st.integers(0, 99)),
        st.none() | TEXT_STRATEGY,
        min_size=25,
    )
)
def test_lag_lead_and_forward_fill_cross_slice_boundaries(spark, tiny_slices, texts):
    rows = [(*sort_key, text) for sort_key, text in texts.items()]
    expected = []
    for group in group_rows_by_key(rows):
        positions = [None, *(row[1] for row in group), None]
        last_text = None
        for index, (key, position, text) in enumerate(group):
            last_text = last_text if text is None else text
            expected.append(
                (key, position, last_text, positions[index], positions[index + 2])
            )

    input_df = frame(spark, ROW_SCHEMA, rows)
    order = GroupOrder.plan(input_df, ["key"], ["place"])
    assert order.is_oversized
    result_df = order.fill_forward(input_df, ["text"])
    result_df = order.following(
        order.previous(result_df, "place", "before"), "place", "after"
    )
    assert values(result_df, "key", "place", "text", "before", "after") == sort_rows(
        expected
    )


@pytest.mark.parametrize("copies", [1, 12])
def test_sequence_number_query_stays_correct_after_source_data_changes(
    spark, tiny_slices, copies
):
    initial_rows = [("hot", position, None) for position in range(0, 60, 2)] * copies
    frame(spark, ROW_SCHEMA, initial_rows).createOrReplaceTempView("growing")
    source_sql = "SELECT key, place FROM growing"
    query = build_sequence_number_query(
        spark.sql(source_sql), source_sql, ["key"], ["place"], ["place DIV 7"]
    )
    updated_sql = "SELECT if(id < 90, 'hot', 'cold') AS key, least(id - 10, 70) AS place FROM range(100)"
    spark.sql(updated_sql).createOrReplaceTempView("growing")
    numbered_rows = values(spark.sql(query))
    assert [number for _, _, number in numbered_rows] == [*range(1, 11), *range(1, 91)]


def test_group_that_grows_after_view_creation_is_numbered_across_tasks(spark):
    source_sql = "SELECT key, place FROM growing"
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    large_df = spark.range(40_000).selectExpr("id DIV 40000 AS key", "id AS place")
    with configured(spark, no_coalesce_conf | {MIN_SLICE_ROWS_SETTING: 1_000}):
        large_df.limit(5).createOrReplaceTempView("growing")
        query = build_sequence_number_query(
            spark.sql(source_sql), source_sql, ["key"], ["place"], ["place DIV 1000"]
        )
        large_df.createOrReplaceTempView("growing")
        numbered_rows = values(
            spark.sql(query), "sequence_number - place", "spark_partition_id()"
        )
    assert {offset for offset, _ in numbered_rows} == {1} and len(
        numbered_rows
    ) == 40_000
    assert max(Counter(numbered_rows).values()) < 0.6 * 40_000


def test_skewed_group_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, X'00ff', binary(string(id % 5000))) AS key",
        "TIMESTAMP '2022-11-06 05:30:00.123456Z' AS loaded",
        "id",
    )
    with configured(spark, {MIN_SLICE_ROWS_SETTING: 2_000}):
        order = GroupOrder.plan(df, ["key"], ["loaded", "id"])
    numbered_df = order.running_total(df, "1L", into="number")
    assert (
        numbered_df.groupBy("key", "_slice").count().selectExpr("max(count)").first()[0]
        < 5_000
    )
    assert numbered_df.filter("key = X'00ff' AND number != id / 3 + 1").isEmpty()
    assert "from_json" not in get_query_plan(
        numbered_df
    ), "the cuts must be parsed once, not per row"


def test_duplicate_rows_are_numbered_across_tasks(spark):
    df = spark.range(40_000).selectExpr("'hot' AS key", "1 AS place")
    with configured(spark, {MIN_SLICE_ROWS_SETTING: 1_000}):
        numbered_df = add_sequence_numbers(df, ["key"], ["place"])
    numbers, partition_ids = zip(
        *values(numbered_df, "sequence_number", "spark_partition_id()")
    )
    assert list(numbers) == list(range(1, 40_001))
    assert max(Counter(partition_ids).values()) < 20_000


def test_small_groups_are_numbered_with_a_single_shuffle(spark):
    df = spark.range(200_000).selectExpr("id % 1000 AS key", "id")
    plan = get_query_plan(add_sequence_numbers(df, ["key"], ["id"]), "simple")
    assert plan.count("Exchange") == 1
