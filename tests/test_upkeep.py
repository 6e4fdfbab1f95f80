"""Tests that refreshes and repairs rewrite only affected partitions and are idempotent and resumable."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import list_partition_files, get_query_plan, stopped_at
from tests.tables import SMALL_LOG, utc_timestamp, day, frame, sort_rows, md5, values
from tidemark.operators import asof, layout
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.periods import RetentionPolicy
from tidemark.plans import journal, loads, maintenance, recovery, repairs, rolling
from tidemark.plans.loads import SNOPIT
from tidemark.session import configured
from tidemark.sources import schemas
from tidemark.sources.warehouse import Warehouse

SATURDAY = day("01-15")
SUNDAY = day("01-16")
EARLY = day("01-02")


@pytest.fixture
def daily(warehouse, small_log):
    """Return a daily SNOPIT table with Saturday loaded once and Sunday loaded twice."""
    for run_date in (SATURDAY, SUNDAY, SUNDAY):
        loads.append_snapshot(warehouse, SNOPIT, small_log, run_date)
    return SNOPIT.table(warehouse)


def count_rows_by_snapshot(table):
    return dict(values(table.read().groupBy("snapshotdate").count()))


def test_refresh_builds_missing_rebuilds_requested_and_keeps_other_snapshots(
    warehouse, small_log, daily
):
    loads.append_snapshot(warehouse, SNOPIT, small_log, EARLY)
    saturday_files = list_partition_files(daily, SATURDAY)
    scheduled = [day("01-14"), SATURDAY]
    requested = [SUNDAY, EARLY]

    def refresh():
        return maintenance.refresh_snapshots(
            warehouse, SNOPIT, small_log, scheduled, requested
        )

    assert refresh() == {day("01-14")}
    assert count_rows_by_snapshot(daily) == {day("01-14"): 3, SATURDAY: 7, SUNDAY: 6}
    first_run_rows = values(daily.read())
    assert refresh() == set()
    assert (
        values(daily.read()) == first_run_rows
        and list_partition_files(daily, SATURDAY) == saturday_files
    )
    runs = journal.read_runs(warehouse)
    expected_runs = [
        (day("01-14"), "ok"),
        *[(EARLY, "rebuilt"), (SUNDAY, "rebuilt")] * 2,
    ]
    assert values(runs, "snapshotdate", "run_status") == sort_rows(expected_runs)
    assert recovery.find_damaged_snapshots(runs, [daily.name]) == []
    audit = maintenance.audit_refreshes(warehouse, {daily.name: daily.read()}, runs)
    assert values(audit.filter("is_last_refresh"), "snapshotdate") == [
        (EARLY,),
        (SUNDAY,),
    ]


def test_six_month_backfill_uses_one_scan_and_one_window(odd):
    snapshots_df = SNOPIT.past_snapshots(
        odd.read("game_logs"), Calendar(day("01-01"), 181).daily
    )
    plan = get_query_plan(snapshots_df, "simple")
    assert plan.count("FileScan") == plan.count("Window [") == 1


def test_each_backfilled_snapshot_is_superset_of_previous(warehouse, odd, tiny_slices):
    dates = Calendar(day("06-20"), 12).daily
    maintenance.refresh_snapshots(warehouse, SNOPIT, odd.read("game_logs"), dates)
    rows = values(SNOPIT.table(warehouse).read())
    snapshots = [
        {row[:-1] for row in rows if row[-1] == snapshot_date}
        for snapshot_date in dates
    ]
    assert all(earlier <= later for earlier, later in pairwise(snapshots))
    assert set() < snapshots[0] < snapshots[-1]


@pytest.mark.parametrize("after_writing", [False, True])
def test_interrupted_recovery_is_resumable_and_idempotent(
    spark, warehouse, small_log, daily, after_writing
):
    attempts = [(SATURDAY, "ok"), (SUNDAY, "ok"), (SUNDAY, "ok"), (EARLY, "running")]
    runs = frame(
        spark,
        schemas.RUNS,
        [
            (i, daily.name, d, utc_timestamp("01-01"), None, status)
            for i, (d, status) in enumerate(attempts)
        ],
    )
    saturday_files = list_partition_files(daily, SATURDAY)
    with stopped_at(daily.name, after_writing):
        recovery.recover_snapshots(warehouse, [SNOPIT], small_log, runs)

    expected = [
        (daily.name, EARLY, 1, 0, 0, 0, None),
        (daily.name, SUNDAY, 2, 14, 6, 2, 3),
    ]
    assert (
        values(recovery.recover_snapshots(warehouse, [SNOPIT], small_log, runs))
        == expected
    )
    recovered_files = list_partition_files(daily, SUNDAY)
    assert (
        values(recovery.recover_snapshots(warehouse, [SNOPIT], small_log, runs))
        == expected
    )
    assert (
        list_partition_files(daily, SATURDAY),
        list_partition_files(daily, SUNDAY),
    ) == (saturday_files, recovered_files)


def test_retention_drops_expired_partitions_and_is_idempotent(daily):
    policy = RetentionPolicy(daily_days=3, weekly_days=30)
    sunday_files = list_partition_files(daily, SUNDAY)
    weekly_row = (daily.name, SUNDAY, "weekly", 14, 14)
    first_report = maintenance.apply_retention(daily, policy, day("01-31"))
    assert values(first_report) == [(daily.name, SATURDAY, "expired", 7, 0), weekly_row]
    assert values(maintenance.apply_retention(daily, policy, day("01-31"))) == [
        weekly_row
    ]
    assert list_partition_files(daily, SUNDAY) == sunday_files


def test_retired_folders_match_unreferenced_folders(spark, tmp_path, small_log):
    warehouse = Warehouse(spark, str(tmp_path))
    for run_date in (SATURDAY, SUNDAY, SUNDAY):
        loads.append_snapshot(warehouse, SNOPIT, small_log, run_date)
    maintenance.apply_retention(
        SNOPIT.table(warehouse), RetentionPolicy(3, 30), day("01-31")
    )
    retired_folders = values(
        maintenance.list_retired_folders(warehouse).filter("bytes > 0"), "folder"
    )
    live_folders = {
        Path(urlparse(uri).path).parent
        for uri in list_partition_files(SNOPIT.table(warehouse), SUNDAY)
    }
    unreferenced_folders = {
        file.parent for file in tmp_path.rglob("*.parquet")
    } - live_folders
    assert {
        Path(urlparse(uri).path) for (uri,) in retired_folders
    } == unreferenced_folders and len(unreferenced_folders) == 2


def test_audit_trail_keeps_earlier_entries(warehouse, daily):
    for _ in range(2):
        runs = journal.read_runs(warehouse)
        assert (
            maintenance.audit_refreshes(
                warehouse, {daily.name: daily.read()}, runs
            ).count()
            == 2
        )
    audit_trail = warehouse.batches("refresh_audit").rows()
    assert values(audit_trail, "count(*)", "count(DISTINCT audited_at)") == [(4, 2)]


def test_clustered_write_sorts_files_and_preserves_rows(warehouse, odd):
    [table] = loads.adopt(warehouse, odd.by_name("snopit_daily"))
    maintenance.write_clustered(table, table.read())
    assert values(table.read()) == values(odd.read("snopit_daily"))
    for (uri,) in set(values(table.read(), "input_file_name()")):
        file_columns = pq.ParquetFile(urlparse(uri).path).read().to_pydict()
        sort_keys = list(
            zip(
                file_columns["dv_hashkey_hub_account"],
                file_columns["sequence_number"],
                strict=True,
            )
        )
        assert sort_keys == sort_rows(sort_keys)


def test_repartition_by_date_shuffles_only_when_dates_are_scattered(spark):
    df = spark.range(
        64_000, numPartitions=max(64, spark.sparkContext.defaultParallelism)
    )
    contiguous_plan, scattered_plan = (
        get_query_plan(
            layout.repartition_by_date(
                df.selectExpr(f"date_from_unix_date(int({day_expr})) snapshotdate")
            )
        )
        for day_expr in ("id DIV 640", "id % 100")
    )
    assert "Exchange" not in contiguous_plan and "Exchange" in scattered_plan


def test_clustering_spreads_hot_key_across_partitions(spark):
    df = spark.range(4_000).selectExpr(
        "DATE '2022-01-01' AS snapshotdate", "'hot' AS key", "id"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            len(
                set(
                    values(
                        layout.cluster_by_date_and_keys(df, ["key"]),
                        "spark_partition_id()",
                    )
                )
            )
            == 4
        )


@pytest.mark.parametrize(
    "repair", [repairs.deduplicate, repairs.resequence, repairs.rekey]
)
def test_repair_rewrites_only_damaged_partition_and_is_idempotent(spark, daily, repair):
    mismatched_key = {
        "dv_hashkey_hub_account": md5("A.JSON"),
        "log_file_name": "a.json",
    }
    invalid_row = mismatched_key | {"sequence_number": 9, "snapshotdate": SUNDAY}
    daily.append(frame(spark, schemas.SNOPIT, [invalid_row]), SUNDAY)
    saturday_files = list_partition_files(daily, SATURDAY)
    damaged_files = list_partition_files(daily, SUNDAY)

    repair(daily)
    repaired_files = list_partition_files(daily, SUNDAY)
    agg_exprs = (
        "count(*)",
        "max(sequence_number)",
        "count(DISTINCT dv_hashkey_hub_account)",
    )
    assert (
        values(daily.read([SUNDAY]), *agg_exprs)
        == {
            repairs.deduplicate: [(8, 9, 4)],
            repairs.resequence: [(15, 6, 4)],
            repairs.rekey: [(15, 9, 3)],
        }[repair]
    )
    repair(daily)
    assert (
        list_partition_files(daily, SATURDAY) == saturday_files
        and list_partition_files(daily, SUNDAY) == repaired_files != damaged_files
    )


def test_table_without_ordinals_cannot_be_resequenced(warehouse):
    with pytest.raises(ValueError, match="no ordinals"):
        repairs.resequence(loads.reset_daily_table(warehouse, loads.PIT))


def test_incremental_snapshots_match_full_rebuild(warehouse, odd):
    log = odd.read("game_logs")
    table = warehouse.snapshots("active")
    dates = [day("05-31"), day("06-01"), day("06-01"), day("06-29"), day("06-30")]
    for snapshot_date in dates:
        rolling.roll_forward(table, log, snapshot_date)
    expected = asof.active_pointers(log, Schedule(dates))
    assert values(table.read(), *expected.columns) == values(expected)


def test_roll_forward_reads_only_new_loads(spark, warehouse, small_log):
    table = warehouse.snapshots("active")
    rolling.build(table, small_log, Schedule([day("01-14")]))
    rolling.roll_forward(table, frame(spark, schemas.LOG, SMALL_LOG[3:4]), SATURDAY)
    changes = values(
        rolling.classify_pointer_changes(table, SATURDAY),
        "log_file_name",
        "pointer_change",
    )
    assert changes == [("a.json", "carried"), ("b.json", "new")]


def test_late_arrival_repair_rewrites_only_affected_partitions(
    spark, warehouse, small_log
):
    dates = Calendar.between(day("01-13"), SUNDAY).daily
    table = warehouse.snapshots("active")
    late_df = frame(
        spark,
        schemas.LOG,
        [
            ("a.json", 7, utc_timestamp("01-15")),
            ("b.json", None, utc_timestamp("01-13")),
        ],
    )
    rolling.build(table, small_log, dates)
    unaffected_files = list_partition_files(table, SUNDAY)
    with stopped_at(table.name):
        rolling.repair_late_arrivals(table, late_df, dates)

    changes = rolling.repair_late_arrivals(table, late_df, dates)
    assert values(
        changes, "day(snapshotdate)", "log_file_name", "old_row_id", "repair_action"
    ) == [
        (13, "b.json", None, "inserted"),
        (14, "b.json", None, "inserted"),
        (15, "a.json", 2, "updated"),
    ]
    expected = asof.active_pointers(small_log.union(late_df), dates)
    assert values(table.read(), *expected.columns) == values(expected)
    assert list_partition_files(table, SUNDAY) == unaffected_files
    assert rolling.repair_late_arrivals(table, late_df, dates).isEmpty()
