"""Tests that streaming jobs match batch results across micro-batch splits, restarts and retries."""

from collections import Counter, defaultdict
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Catalog
from tests.support import stopped_at
from tests.tables import (
    SMALL_LOG,
    create_arrow_table,
    sort_rows,
    md5,
    generate_edge_case_tables,
    values,
)
from tidemark.operators.marts import build_pit_mart
from tidemark.plans import loads
from tidemark.plans.loads import PIT
from tidemark.plans.publish import Marts
from tidemark.queries import streams
from tidemark.queries.common import CALENDAR, RUN_DATE, get_expected_sql
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured, get_shuffle_partitions
from tidemark.sources.inputs import (
    LOG_TABLES,
    SATELLITE_TABLES,
    SCHEMAS,
    build_log_satellites,
    build_keyed_satellites,
)
from tidemark.sources.schemas import LOG, PAYLOAD
from tidemark.streaming import jobs
from tidemark.streaming.feeds import replay_tables, read_parquet_stream
from tidemark.streaming.sinks import StreamJob, UpsertTable, create_stream_writer

TABLES = generate_edge_case_tables(seed=1)
NUM_DELIVERIES = 3

JOBS = {
    "stream_pit_append": lambda warehouse, read_stream: jobs.append_pointers(
        warehouse, read_stream(), RUN_DATE
    ),
    "stream_current_state": lambda warehouse, read_stream: jobs.track_current_state(
        warehouse, read_stream(), PAYLOAD.names
    ),
    "stream_load_monitor": lambda warehouse, read_stream: jobs.monitor_loads(
        warehouse, read_stream()
    ),
    "stream_mart": lambda warehouse, read_stream: jobs.maintain_live_mart(
        warehouse, *build_log_satellites(*map(read_stream, LOG_TABLES))
    ),
    "stream_pit_as_of": lambda warehouse, read_stream: jobs.track_active_versions(
        warehouse,
        build_keyed_satellites(*map(read_stream, SATELLITE_TABLES)),
        CALENDAR.weekly,
    ),
}
WRITTEN_BY_BATCH = {
    "stream_current_state": "current_state_changes",
    "stream_load_monitor": "load_monitor_changes",
    "stream_mart": "mart_live",
    "stream_pit_as_of": "active_versions_changes",
}


class LandingZone:
    """Landing directories that receive the edge-case tables incrementally, one Parquet file per part."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, *parts):
        for table_name in (*LOG_TABLES, *SATELLITE_TABLES):
            (self.folder / table_name).mkdir(parents=True, exist_ok=True)
            for part in parts:
                arrow_table = create_arrow_table(
                    SCHEMAS[table_name], TABLES[table_name][part::NUM_DELIVERIES]
                )
                pq.write_table(
                    arrow_table, self.folder / table_name / f"{part}.parquet"
                )

    def feed(self, table_name="game_logs"):
        return read_parquet_stream(
            self.spark,
            str(self.folder / table_name),
            SCHEMAS[table_name],
            files_per_batch=1,
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def test_streamed_pointers_are_appended_exactly_once_and_visible_downstream(
    warehouse, landing, odd
):
    def run_stream():
        return jobs.append_pointers(warehouse, landing.feed(), RUN_DATE).drain()

    landing.deliver(0)
    run_stream()
    loads.derive_subsets(warehouse, PIT, CALENDAR)
    landing.deliver(1, 2)
    fail_before_checkpoint = mock.patch.object(
        Catalog, "refreshTable", side_effect=RuntimeError
    )
    with fail_before_checkpoint, pytest.raises(StreamingQueryException):
        run_stream()
    expected = PIT.snapshot(odd.read("game_logs"), RUN_DATE)
    assert values(run_stream()) == values(expected)

    loads.derive_subsets(warehouse, PIT, CALENDAR)
    assert values(PIT.table(warehouse, "current").read()) == values(expected)
    published_marts = Marts.over_inputs(warehouse, odd)
    published_marts.publish_as_of_function(warehouse.link(odd, "pit_daily"))
    assert (
        published_marts.logs_as_of(RUN_DATE).count()
        == build_pit_mart(expected, odd.logs()).count()
        > 0
    )


def test_skewed_join_key_is_spread_across_multiple_tasks(spark, warehouse, tmp_path):
    pq.write_table(
        create_arrow_table(LOG, SMALL_LOG[:1] * 200), tmp_path / "lines.parquet"
    )
    log_streams = [read_parquet_stream(spark, str(tmp_path), LOG) for _ in LOG_TABLES]
    with configured(spark, {MIN_SLICE_ROWS_SETTING: 1_000}):
        mart = jobs.maintain_live_mart(
            warehouse, *build_log_satellites(*log_streams)
        ).drain()
    counts_by_file = Counter(values(mart, "input_file_name()"))
    assert (
        counts_by_file.total() == 200**2 and max(counts_by_file.values()) < 0.6 * 200**2
    )


def expected_ordinals_by_batch(batches):
    versions_by_key = defaultdict(list)
    for batch in batches:
        versions = {
            (
                row["log_file_name"],
                row["load_ltz"].replace(microsecond=0),
                row["log_file_row_id"],
            )
            for row in batch
            if None
            not in (row["log_file_name"], row["load_ltz"], row["log_file_row_id"])
        }
        for business_key, *version in sorted(versions):
            if version not in versions_by_key[business_key]:
                versions_by_key[business_key].append(version)
    return sort_rows(
        (md5(business_key), ordinal, business_key, row_id, load_ts)
        for business_key, versions in versions_by_key.items()
        for ordinal, (load_ts, row_id) in enumerate(versions, start=1)
    )


@pytest.mark.parametrize(
    "table", ["numbered_versions", "numbered_versions_counters_changes"]
)
def test_ordinals_are_stable_and_dense_after_crash(
    warehouse, landing, tiny_slices, table
):
    def run_stream():
        return values(jobs.assign_ordinals(warehouse, landing.feed()).drain())

    batches = [
        TABLES["game_logs"][part::NUM_DELIVERIES] for part in range(NUM_DELIVERIES)
    ]
    landing.deliver(0)
    assert run_stream() == expected_ordinals_by_batch(batches[:1])
    landing.deliver(1)
    with stopped_at(table, after_writing=True, in_stream=True):
        run_stream()
    landing.deliver(2)
    assert run_stream() == expected_ordinals_by_batch(batches)

    pointer_columns = ("log_file_name", "log_file_row_id", "load_ltz")
    incomplete_count = sum(
        None in map(row.get, pointer_columns) for row in TABLES["game_logs"]
    )
    quarantine_df = warehouse.spark.read.parquet(
        warehouse.path("numbered_versions_quarantine")
    )
    assert quarantine_df.count() == incomplete_count


def test_replayed_log_gets_one_dense_ordinal_per_version(spark, odd_folder):
    rows = values(streams.stream_sequence_assign(spark, odd_folder))
    expected = expected_ordinals_by_batch([TABLES["game_logs"]])
    assert [row[:3] for row in rows] == [
        (hash_key.hex(), *row[:2]) for hash_key, *row in expected
    ]
    assert sort_rows(row[2:] for row in rows) == sort_rows(
        (business_key, row_id, load_ts.replace(tzinfo=None))
        for _, _, business_key, row_id, load_ts in expected
    )


def test_replay_streams_whole_table_in_multiple_batches(warehouse, odd):
    spark = warehouse.spark
    batch_sizes = []
    partition_counts = set()
    original_partitions = get_shuffle_partitions(spark)

    def record_batch_stats(batch_df, _):
        batch_sizes.append(batch_df.count())
        partition_counts.add(get_shuffle_partitions(batch_df.sparkSession))

    replay = replay_tables(odd, "game_logs", batches=4)
    writer = create_stream_writer(*replay.streams, warehouse, "sizes").foreachBatch(
        record_batch_stats
    )
    StreamJob(spark, [writer], read=list).drain(replay.state_partitions)
    assert len(batch_sizes) == 4 and sum(batch_sizes) == len(TABLES["game_logs"])
    assert (
        partition_counts == {1} and get_shuffle_partitions(spark) == original_partitions
    )


def test_follow_stops_all_queries_when_one_fails(spark, warehouse, landing):
    landing.deliver(0)
    with stopped_at("load_monitor_changes", in_stream=True):
        jobs.monitor_loads(warehouse, landing.feed()).follow("1 second")
    assert not spark.streams.active


def test_upserts_survive_compaction_and_retries(spark, warehouse):
    table = UpsertTable(
        warehouse, "totals", ["id"], "id bigint, total bigint", compact_after=2
    )
    for batch_id in (0, 1, 2, 2, 3, 3, 4):
        updates_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id", f"{batch_id}L AS total"
        )
        table.upsert(updates_df, batch_id)
        assert len(table.changes.partitions()) <= 3
    assert values(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
