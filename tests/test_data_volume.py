"""Tests that writing, serving and counting snapshots avoid unnecessary shuffles and I/O."""

import re
from datetime import timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import list_partition_files, get_query_plan, written_plans
from tests.tables import day, values
from tidemark.operators import layout, summaries
from tidemark.operators.calendar import Schedule
from tidemark.operators.joins import build_many_to_many_join_query
from tidemark.plans import vault
from tidemark.session import configured


def test_log_sorted_by_load_time_is_adopted_without_shuffle(spark, warehouse):
    log_table = warehouse.batches("game_logs")
    days_df = spark.range(90, numPartitions=spark.sparkContext.defaultParallelism)
    with written_plans() as plans:
        vault.adopt_log(
            log_table, days_df.selectExpr("timestamp_seconds(86400 * id) AS load_ltz")
        )
    assert len(plans) == 1 and "Exchange" not in plans[0]
    expected_counts = [
        ("loaded_1970-01-01", 31),
        ("loaded_1970-02-01", 28),
        ("loaded_1970-03-01", 31),
    ]
    assert values(log_table.read().groupBy("batch_id").count()) == expected_counts


def test_repartition_by_date_skips_shuffle_when_one_core_is_idle(spark):
    df = spark.range(
        900, numPartitions=max(spark.sparkContext.defaultParallelism - 1, 1)
    )
    dated_df = df.selectExpr("date_from_unix_date(int(id DIV 100)) AS snapshotdate")
    assert "Exchange" not in get_query_plan(layout.repartition_by_date(dated_df))


def test_tables_default_to_zstd_unless_session_sets_codec(spark, warehouse, small_log):
    def append_and_get_codecs():
        table = warehouse.batches("game_logs")
        paths = (
            urlparse(uri).path
            for uri in list_partition_files(table, table.append(small_log))
        )
        return {
            pq.read_metadata(path).row_group(0).column(0).compression for path in paths
        }

    assert append_and_get_codecs() == {"ZSTD"}
    with configured(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert append_and_get_codecs() == {"SNAPPY"}


def test_view_avoids_fingerprint_shuffle_and_supports_aqe_skew_join(spark):
    side_queries = [
        f"SELECT id DIV 2 AS key, id AS line{i} FROM range(0, 2000, 1, 2)"
        for i in range(2)
    ]
    pointers_query = (
        "SELECT if(id % 10 > 0, 0, id % 1000) AS key, id FROM range(0, 30000, 1, 8)"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_join_settings):
        joined_df = spark.sql(
            build_many_to_many_join_query(spark, side_queries, ["key"], pointers_query)
        )
        assert len(joined_df.collect()) == 4 * 30_000
    final_plan = get_query_plan(joined_df, "simple").partition("== Initial Plan ==")[0]
    assert "skew=true" in final_plan
    assert not re.search(
        r"hashpartitioning\(_fingerprint#\w+, key#\w+, \d+\)", get_query_plan(joined_df)
    )


def test_view_computes_skewed_keys_once(spark, tiny_slices):
    key_expr = "get(array(0, 0, NULL, id), int(id % 4)) AS key"
    side_queries = [
        f"SELECT {key_expr}, id AS line{i} FROM range(0, 20, 1, 2)" for i in range(2)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = spark.sql(
            build_many_to_many_join_query(spark, side_queries, ["key"])
        )
        assert len(joined_df.collect()) == 10 * 10 + 5
    final_plan = get_query_plan(joined_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("+- BroadcastExchange") == 1


@pytest.mark.parametrize(
    "scheduled", [range(0), range(64), range(150), range(5, 6_000, 7)]
)
def test_sizes_by_date_match_group_by_counts(spark, scheduled):
    df = spark.range(5_000).selectExpr(
        "if(id % 11 = 0, NULL, binary(string(id % 23))) AS dv_hashkey_hub_account",
        "if(id % 13 = 0, NULL, date_add(DATE '2022-01-01', int(id % 150))) AS snapshotdate",
    )
    tables = {"all": df, "keyless": df.filter("dv_hashkey_hub_account IS NULL")}
    schedule = Schedule(day("01-01") + timedelta(offset) for offset in scheduled)
    grouped = summaries.union_with_label(tables, "name").groupBy("name", "snapshotdate")
    expected = values(grouped.agg(*summaries.get_measures(summaries.SIZE_MEASURES)))
    assert values(summaries.compute_sizes_by_date(tables, "name", schedule)) == expected
