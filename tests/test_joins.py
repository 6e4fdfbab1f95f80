import re
from collections import Counter
from itertools import product

import pytest

from tests.support import get_query_plan
from tests.tables import SMALL_LOG, day, frame, sort_rows, values, write_input_tables
from tidemark.operators.joins import (
    lookup_join,
    many_to_many_join,
    build_many_to_many_join_query,
    salted_join,
)
from tidemark.plans.publish import Marts
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured
from tidemark.sources.inputs import DAILY_TABLES, LOG_TABLES, Inputs
from tidemark.sources.schemas import Field, TableSchema

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_many_to_many_salting_does_not_lose_or_duplicate_rows(spark, tiny_slices):
    counts_by_key = {
        "a": (9, 2, 1),
        "b": (1, 8, 2),
        "c": (2, 2, 7),
        "d": (1, 1, 1),
        "e": (9, 9, 0),
    }
    counts_by_key[None] = (3, 3, 3)
    rows_by_side = [
        [
            (key, number % 4)
            for key, counts in counts_by_key.items()
            for number in range(counts[side])
        ]
        for side in range(3)
    ]
    dfs = [
        frame(
            spark,
            TableSchema(Field("key", "string"), Field(f"value{side}", "int")),
            rows,
        )
        for side, rows in enumerate(rows_by_side)
    ]
    expected = [
        (x[0], x[1], y[1], z[1])
        for x, y, z in product(*rows_by_side)
        if x[0] and x[0] == y[0] == z[0]
    ]
    joined_df = many_to_many_join(dfs, ["key"])
    sorts_before_salting = re.findall(
        r"monotonically_increasing_id.*\n.* Sort ", get_query_plan(joined_df, "simple")
    )
    assert (
        len(sorts_before_salting) == 3
    ), "each side must be dealt in an order that a retry repeats"
    assert values(joined_df) == sort_rows(expected)


@pytest.mark.parametrize("form", ["distinct rows", "equal rows", "view"])
def test_high_fanout_key_is_distributed_across_tasks(spark, form):
    # All rows share one join key, computed from id so that Spark cannot constant-fold it.
    line_expr = "id DIV 60" if form == "equal rows" else "id"
    queries = [
        f"SELECT id DIV 60 key, {line_expr} line{i} FROM range(0, 60, 1, 1)"
        for i in range(3)
    ]
    with configured(spark, NO_BROADCAST_CONF | {MIN_SLICE_ROWS_SETTING: 1_000}):
        if form == "view":
            joined_df = spark.sql(
                build_many_to_many_join_query(spark, queries, ["key"])
            )
        else:
            joined_df = many_to_many_join(
                [spark.sql(query) for query in queries], ["key"]
            )
        rows_per_task = Counter(values(joined_df, "spark_partition_id()"))
    assert rows_per_task.total() == 60**3
    assert max(rows_per_task.values()) < 0.6 * 60**3


def test_duplicate_rows_added_after_publishing_are_joined_across_tasks(
    spark, warehouse, tmp_path
):
    inputs = Inputs(spark, write_input_tables(tmp_path))
    log_row = SMALL_LOG[0]
    pit_row = {
        "log_file_name": log_row[0],
        "load_ltz": log_row[2],
        "snapshotdate": day("01-15"),
    }
    with configured(spark, NO_BROADCAST_CONF | {MIN_SLICE_ROWS_SETTING: 1_000}):
        marts = Marts.over_inputs(warehouse, inputs)
        marts.publish(*(warehouse.link(inputs, name) for name in DAILY_TABLES))
        write_input_tables(
            tmp_path,
            **dict.fromkeys(LOG_TABLES, [log_row] * 60),
            pit_daily=[pit_row] * 60,
        )
        for mart_df in (marts.view("mart_pit"), marts.logs_as_of(day("01-15"))):
            rows_per_task = Counter(values(mart_df, "spark_partition_id()"))
            assert (
                rows_per_task.total() == 60**3
                and max(rows_per_task.values()) < 0.6 * 60**3
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    key_expr = "get(array(1, 2, NULL, id), int(id % 4)) AS key"
    facts_df = spark.range(90, numPartitions=5).selectExpr(key_expr)
    lookup_df = spark.range(2, 30).selectExpr("id AS key", "-id AS value")
    salted_df = salted_join(facts_df, lookup_df, ["key"], how)
    assert "_lane" in get_query_plan(salted_df)
    assert values(salted_df) == values(facts_df.join(lookup_df, "key", how))


def test_duplicate_fact_rows_are_joined_across_tasks(spark):
    facts_df = spark.range(40_000, numPartitions=32).selectExpr("id DIV 40000 AS key")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(
        spark, NO_BROADCAST_CONF | no_coalesce_conf | {MIN_SLICE_ROWS_SETTING: 1_000}
    ):
        joined_df = salted_join(facts_df, spark.range(9).toDF("key"), ["key"])
        assert (
            max(Counter(values(joined_df, "spark_partition_id()")).values())
            < 0.6 * 40_000
        )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="several types"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_aqe_splits_skewed_join_with_aggregated_lookup(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(60_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    small_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | small_partitions_conf):
        joined_df = lookup_join(facts_df, lookup_df, ["key"], "left")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)
