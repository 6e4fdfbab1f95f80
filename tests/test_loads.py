"""Tests for daily loads, the full build and publishing: reruns, crash recovery and side effects."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import list_partition_files, get_query_plan, stopped_at
from tests.tables import (
    SMALL_LOG,
    utc_timestamp,
    day,
    frame,
    values,
    write_input_tables,
)
from tidemark.operators import marts
from tidemark.operators.calendar import Calendar
from tidemark.plans import journal, loads, maintenance
from tidemark.plans.build import Build
from tidemark.plans.loads import PIT, SLIM_PIT, SNOPIT
from tidemark.plans.publish import Marts
from tidemark.plans.quarantine import get_quarantine_table
from tidemark.queries.common import CALENDAR
from tidemark.sources.files import Folder
from tidemark.sources.inputs import DAILY_TABLES, LOG_TABLES, Inputs
from tidemark.sources.schemas import LOG

SUNDAY, MONTH_END = day("01-16"), day("01-31")
OVERLONG_NAME_ROW = ("x" * 101, 1, utc_timestamp("01-01"), None, "login")
OVERLONG_PAYLOAD_ROW = ("d.json", 1, utc_timestamp("01-01"), None, "e" * 26)


@pytest.fixture
def log(spark):
    return frame(spark, LOG, [*SMALL_LOG, OVERLONG_NAME_ROW, OVERLONG_PAYLOAD_ROW])


@pytest.fixture
def build(spark, warehouse, tmp_path):
    folder = write_input_tables(
        tmp_path, game_logs=[*SMALL_LOG, OVERLONG_NAME_ROW], game_logs_copy=SMALL_LOG
    )
    return Build(warehouse, Inputs(spark, folder), CALENDAR, SUNDAY)


def test_load_reports_summary_quarantines_invalid_rows_and_records_run(warehouse, log):
    report = loads.run_daily_load(warehouse, SNOPIT, log, CALENDAR, SUNDAY)
    assert tuple(report.summary) == (8, 4, 1, 3, SUNDAY, SUNDAY)
    assert [entity.record_count for entity in report.top_entities] == [3, 2, 1, 1, 1]
    quarantined_df = get_quarantine_table(warehouse, "snopit_daily").rows()
    assert values(quarantined_df) == [(*OVERLONG_NAME_ROW, None, None, "does_not_fit")]
    runs = values(
        journal.read_runs(warehouse), "target_table", "snapshotdate", "run_status"
    )
    assert runs == [("snopit_daily", SUNDAY, "ok")]


def test_later_loads_preserve_existing_partitions_and_refresh_subsets(warehouse, log):
    daily_table = PIT.table(warehouse)
    weekly_table = PIT.table(warehouse, "weekly")
    loads.run_daily_load(warehouse, PIT, log, CALENDAR, SUNDAY)
    daily_files = list_partition_files(daily_table, SUNDAY)
    weekly_files = list_partition_files(weekly_table, SUNDAY)
    for _ in range(2):
        loads.run_daily_load(warehouse, PIT, log, CALENDAR, MONTH_END)
    assert list_partition_files(daily_table, SUNDAY) == daily_files
    assert list_partition_files(weekly_table, SUNDAY) == weekly_files
    assert len(Folder(warehouse.spark, weekly_table.location).matching("b*")) == 1
    assert {
        grain: values(
            PIT.table(warehouse, grain).read().groupBy("snapshotdate").count()
        )
        for grain in PIT.grains
    } == {
        "weekly": [(SUNDAY, 8)],
        "monthly": [(MONTH_END, 16)],
        "current": [(MONTH_END, 16)],
    }


def test_rebuilt_sunday_snapshot_propagates_to_weekly_table(warehouse, log):
    loads.run_daily_load(warehouse, PIT, log, CALENDAR, SUNDAY)
    maintenance.refresh_snapshots(warehouse, PIT, log, [], requested=[SUNDAY])
    loads.derive_subsets(warehouse, PIT, CALENDAR)
    assert PIT.table(warehouse, "weekly").read().count() == 7


def test_subsets_use_stored_calendar(warehouse, log, caplog):
    loads.store_calendar(warehouse, Calendar.between(day("07-01"), day("07-31")))
    for run_date in (day("07-31"), day("08-01")):
        assert "lies outside" not in caplog.text
        loads.run_daily_load(warehouse, SLIM_PIT, log, CALENDAR, run_date)
    assert SLIM_PIT.table(warehouse, "weekly").partitions() == {day("07-31")}
    assert "2022-08-01 lies outside" in caplog.text


def test_appended_files_are_sorted_by_hash_key(warehouse, odd):
    loads.append_snapshot(warehouse, PIT, odd.read("game_logs"), SUNDAY)
    for uri in list_partition_files(PIT.table(warehouse), SUNDAY):
        keys = (
            pq.ParquetFile(urlparse(uri).path).read().column(0).drop_null().to_pylist()
        )
        assert keys == sorted(keys)


def test_run_date_defaults_to_today(warehouse, log):
    start_date = loads.utc_today()
    report = loads.run_daily_load(warehouse, SLIM_PIT, log, CALENDAR)
    assert (
        start_date <= report.run_date == report.summary.latest_date <= loads.utc_today()
    )


def test_failed_and_killed_loads_leave_a_journal_entry_but_no_rows(warehouse, log):
    loads.reset_daily_table(warehouse, PIT)
    failing_df = log.repartition(3).filter("assert_true(log_file_row_id < 3) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        loads.run_daily_load(warehouse, PIT, failing_df, CALENDAR, SUNDAY)
    with stopped_at("pit_daily"):
        loads.run_daily_load(warehouse, PIT, log, CALENDAR, SUNDAY)
    assert PIT.table(warehouse).read().isEmpty()
    runs = values(journal.read_runs(warehouse), "run_status", "finished_at IS NULL")
    assert runs == [("failed", False), ("running", True)]


def test_rebuild_overwrites_previous_rebuild(warehouse, log):
    loads.rebuild_family(warehouse, SLIM_PIT, log, CALENDAR, day("01-09"))
    daily_table = loads.rebuild_family(warehouse, SLIM_PIT, log, CALENDAR, SUNDAY)
    assert values(daily_table.read().groupBy("snapshotdate").count()) == [(SUNDAY, 8)]
    assert values(SLIM_PIT.table(warehouse, "weekly").read()) == values(
        daily_table.read()
    )
    assert get_quarantine_table(warehouse, daily_table.name).rows().count() == 1


def test_interrupted_build_resumes_without_duplicate_loads(warehouse, build):
    with stopped_at("snopit_daily"):
        build.run()
    loaded_files = list_partition_files(PIT.table(warehouse), SUNDAY)
    build.run(resume=True)
    assert (
        loaded_files
        and list_partition_files(PIT.table(warehouse), SUNDAY) == loaded_files
    )
    assert get_quarantine_table(warehouse, "snopit_daily").rows().count() == 1

    sizes = values(build.object_sizes())
    assert {("mart_pit", 11, 2), ("mart_snopit", 6, 3), ("pit_monthly", 0, 0)} <= set(
        sizes
    )
    assert warehouse.spark.table(f"{warehouse.schema}_marts.mart_pit").count() == 11
    check_names = ("pit_history", "snopit_history", "duplicates", "gaps")
    assert [
        warehouse.batches(f"check_{name}").rows().count() for name in check_names
    ] == [2, 2, 1, 0]
    build.run()
    assert values(build.object_sizes()) == sizes


def test_build_runs_only_selected_stages(warehouse, build):
    build.run(["tables", "calendar"])
    assert warehouse.batches("as_of_date").rows().count() == 181
    assert SNOPIT.table(warehouse).read().columns == SNOPIT.schema.names
    assert not SNOPIT.table(warehouse).partitions()
    with pytest.raises(ValueError, match="unknown stages"):
        build.run(["everything"])


def test_published_marts_include_new_rows_and_prune_date_partitions(
    spark, warehouse, small_log
):
    log_table = warehouse.batches("game_logs")
    log_table.append(small_log)
    table_names = [
        loads.reset_daily_table(warehouse, family).qualified_name
        for family in (PIT, SNOPIT)
    ]
    published = Marts(warehouse, log_table.qualified_name, log_table.qualified_name)
    published.publish(*table_names)
    assert [df.count() for df in published.objects(SUNDAY).values()] == [0, 0, 0]

    log_table.append(frame(spark, LOG, [OVERLONG_PAYLOAD_ROW]))
    for family, run_date in [(PIT, SUNDAY), (PIT, MONTH_END), (SNOPIT, SUNDAY)]:
        loads.append_snapshot(warehouse, family, log_table.rows(), run_date)
    assert [df.count() for df in published.objects(SUNDAY).values()] == [24, 7, 12]
    previews = published.show(PIT.table(warehouse).read(), SUNDAY)
    assert [len(rows) for rows in previews.values()] == [10, 7, 10]
    assert published.logs_as_of(day("01-15")).isEmpty()
    assert re.search(
        f"PartitionFilters: .*{SUNDAY}", get_query_plan(published.logs_as_of(SUNDAY))
    )
    assert spark.catalog.currentDatabase() == "default"


def test_files_appended_to_linked_inputs_are_visible_in_sql(spark, warehouse, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    log_df = frame(spark, LOG, SMALL_LOG[:1])
    tables = dict.fromkeys(LOG_TABLES, log_df)
    tables |= {
        f"{family.name}_daily": family.snapshot(log_df, SUNDAY)
        for family in (PIT, SNOPIT)
    }
    for name, df in tables.items():
        df.write.parquet(inputs.path(name))
    published = Marts.over_inputs(warehouse, inputs)
    published.publish(*(warehouse.link(inputs, name) for name in DAILY_TABLES))
    assert [df.count() for df in published.objects(SUNDAY).values()] == [1, 1, 1]
    for name, df in tables.items():
        df.write.mode("append").parquet(inputs.path(name))
    assert [df.count() for df in published.objects(SUNDAY).values()] == [8, 2, 8]


def test_published_views_match_dataframe_marts(warehouse, odd, tiny_slices):
    published = Marts.over_inputs(warehouse, odd)
    published.publish(*(warehouse.link(odd, name) for name in DAILY_TABLES))
    pit_df, snopit_df = odd.daily_tables().values()
    assert values(published.view("mart_snopit")) == values(
        marts.build_snopit_mart(snopit_df, odd.logs())
    )
    assert values(published.view("mart_pit")) == values(
        marts.build_pit_mart(pit_df, odd.logs())
    )
    month_end_df = marts.build_mart_as_of(
        pit_df, odd.logs(), MONTH_END, MONTH_END
    ).drop("snapshotdate")
    assert values(published.logs_as_of(MONTH_END)) == values(month_end_df) != []
