"""Tests for ingesting deliveries in the daily cycle and restating historical snapshots."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    list_partition_files,
    step_budgets,
    collect_job_metrics,
)
from tests.tables import (
    SMALL_LOG,
    utc_timestamp,
    day,
    frame,
    md5,
    values,
    write_input_tables,
)
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.deliveries import find_outdated_dates
from tidemark.plans import cycle, journal, loads, vault
from tidemark.plans.loads import PIT, SNOPIT
from tidemark.plans.restatement import restate_snapshots
from tidemark.queries.common import CALENDAR
from tidemark.session import configured, run_concurrently
from tidemark.sources.inputs import LOG_TABLES, Inputs
from tidemark.sources.schemas import LOG, PAYLOAD
from tidemark.sources.warehouse import Warehouse, make_scratch_warehouse_factory

FRIDAY = day("01-14")
SATURDAY = day("01-15")
SUNDAY = day("01-16")
RUN_DATE = day("07-31")
YEAR_CALENDAR = Calendar(day("01-01"), 365)
# A late-arriving row, a correction, a stale update and a row with a null row ID.
DELIVERY_ROWS = [
    ("a.json", 4, utc_timestamp("01-15 12:00:00")),
    ("b.json", 2, utc_timestamp("02-01")),
    ("a.json", 3, utc_timestamp("01-01")),
    ("d.json", None, utc_timestamp("01-01")),
]


def count_rows_by_snapshot(home, table):
    return dict(values(home.snapshots(table).read().groupBy("snapshotdate").count()))


def collect_crash_recovery_results(spark, setup, run_job, read_state, crash_points):
    """Crash a job at each (table, step), rerun it in a new session and return ``read_state``'s results."""

    def crash_and_rerun(table, steps):
        open_warehouse = make_scratch_warehouse_factory(spark)
        setup(warehouse := open_warehouse())
        budgets[f"{warehouse.schema}.{table}"] = steps
        with pytest.raises(SimulatedCrash):
            run_job(warehouse)
        run_job(warehouse := open_warehouse())
        return read_state(warehouse)

    with step_budgets() as budgets, ThreadPoolExecutor(max_workers=6) as pool:
        return dict(zip(crash_points, pool.map(crash_and_rerun, *zip(*crash_points))))


def store_logs(home):
    loads.store_calendar(home, YEAR_CALENDAR)
    for name in LOG_TABLES:
        home.batches(name).append(frame(home.spark, LOG, SMALL_LOG))


def take_delivery(home, rows=DELIVERY_ROWS):
    cycle.run_cycle(home, frame(home.spark, LOG, rows), RUN_DATE)


def test_existing_marts_include_new_delivery_after_reopening_warehouse(spark, tmp_path):
    folder = write_input_tables(tmp_path, game_logs=SMALL_LOG, game_logs_copy=SMALL_LOG)
    open_warehouse = make_scratch_warehouse_factory(spark)
    cycle.initialize_warehouse(open_warehouse(), Inputs(spark, folder), YEAR_CALENDAR)
    for _ in range(2):
        take_delivery(
            open_warehouse(), [*DELIVERY_ROWS, ("x" * 101, 1, utc_timestamp("07-01"))]
        )

    warehouse = open_warehouse()
    row_counts = dict(
        values(
            cycle.compute_snapshot_sizes(warehouse, RUN_DATE),
            "object_name",
            "record_count",
        )
    )
    mart_counts = {
        name: row_counts.pop(name) for name in ("mart_pit", "logs_as_of", "mart_snopit")
    }
    assert mart_counts == {"mart_pit": 15, "logs_as_of": 15, "mart_snopit": 10}
    assert list(row_counts.values()) == [11] * 7
    assert values(
        warehouse.batches("pit_daily_quarantine").rows(), "length(log_file_name)"
    ) == [(101,)]
    assert values(journal.read_runs(warehouse), "run_status") == [("ok",), ("ok",)]
    for path in list_partition_files(SNOPIT.table(warehouse), RUN_DATE):
        sort_keys = pq.ParquetFile(path).read(SNOPIT.schema.names[:2]).drop_null()
        assert sort_keys == sort_keys.sort_by(
            [(name, "ascending") for name in sort_keys.column_names]
        )


def test_cycle_validates_rows_and_reads_calendar_once_for_both_tables(spark, warehouse):
    store_logs(warehouse)
    log_df = spark.range(10_000).selectExpr("string(id) AS log_file_name")
    warehouse.batches("game_logs").append(LOG.conform(log_df))
    invalid_rows = [("x" * 101, None, None)] * 2
    metrics = collect_job_metrics(
        spark, partial(take_delivery, warehouse, [*invalid_rows, (None, None, None)])
    )
    # Nine scans: one to quarantine rows, one to plan the numbering and one for each of the seven tables.
    assert 0 <= metrics["rows_read"] - 9 * 10_000 < 2 * YEAR_CALENDAR.days
    for table in ("pit_daily", "snopit_daily"):
        quarantined_df = warehouse.batches(f"{table}_quarantine").rows()
        assert (
            values(quarantined_df, *LOG.names[:3], "reason")
            == [(*invalid_rows[0], "does_not_fit")] * 2
        )
        assert count_rows_by_snapshot(warehouse, table) == {
            RUN_DATE: len(SMALL_LOG) + 10_001
        }


def test_cycle_rerun_after_crash_does_not_lose_or_duplicate_rows(spark):
    def read_state(home):
        log_counts = [home.batches(name).rows().count() for name in LOG_TABLES]
        snapshot_counts = [
            count_rows_by_snapshot(home, name)
            for name in ("pit_daily", "snopit_daily", "pit_monthly")
        ]
        return (
            log_counts,
            snapshot_counts,
            journal.read_runs(home).filter("run_status = 'ok'").count(),
        )

    crash_points = [
        ("game_logs_copy", 2),
        ("daily_cycles", 2),
        ("snopit_daily", 0),
        ("snopit_daily", 2),
    ]
    crash_points += [("snapshot_runs", 7), ("pit_monthly", 0)]
    results = collect_crash_recovery_results(
        spark, store_logs, take_delivery, read_state, crash_points
    )
    assert results == dict.fromkeys(crash_points, ([11, 11], [{RUN_DATE: 11}] * 3, 2))


def test_cycle_rejects_uninitialized_warehouse(warehouse):
    with pytest.raises(ValueError, match="calendar and both logs"):
        take_delivery(warehouse)


def test_concurrent_loads_are_all_recorded_in_journal(spark, warehouse):
    def load(table):
        with journal.attempt(warehouse, table, RUN_DATE):
            pass

    run_concurrently(spark, *(partial(load, f"table_{number}") for number in range(6)))
    assert values(journal.read_runs(warehouse), "run_status") == [("ok",)] * 6


def store_history(home):
    log_df = frame(home.spark, LOG, SMALL_LOG)
    vault.adopt_log(home.batches("game_logs"), log_df)
    null_date_df = frame(home.spark, SNOPIT.schema, [(md5("b.json"), 1, "b.json", 2)])
    snapshots_df = SNOPIT.past_snapshots(log_df, Schedule([FRIDAY, SATURDAY, SUNDAY]))
    SNOPIT.table(home).overwrite(snapshots_df.union(null_date_df))
    loads.derive_subsets(home, SNOPIT, CALENDAR)


def carry_through(home, rows=DELIVERY_ROWS):
    return restate_snapshots(
        home.batches("game_logs"), [SNOPIT], frame(home.spark, LOG, rows), CALENDAR
    )


def test_restatement_rebuilds_only_outdated_snapshots_and_is_idempotent(warehouse):
    store_history(warehouse)
    daily_table = SNOPIT.table(warehouse)
    unaffected_files = [
        list_partition_files(daily_table, FRIDAY),
        list_partition_files(daily_table, None),
    ]
    assert values(carry_through(warehouse)) == [
        ("snopit_daily", SATURDAY, 4, 5, 2, 3, 1),
        ("snopit_daily", SUNDAY, 6, 6, 2, 4, 1),
    ]
    assert [
        list_partition_files(daily_table, FRIDAY),
        list_partition_files(daily_table, None),
    ] == unaffected_files
    for grain in SNOPIT.grains:
        entity_df = (
            SNOPIT.table(warehouse, grain).read().filter("log_file_name = 'a.json'")
        )
        assert dict(values(entity_df, "sequence_number", "log_file_row_id")) == {
            1: 1,
            2: 2,
            3: 4,
            4: 3,
        }

    rebuilt_files = list_partition_files(daily_table, SUNDAY)
    assert values(carry_through(warehouse)) == []
    assert list_partition_files(daily_table, SUNDAY) == rebuilt_files
    quarantined_df = warehouse.batches("game_logs_merge_quarantine").rows()
    assert values(quarantined_df, "log_file_name") == [("d.json",)]


def test_restatement_includes_previously_merged_delivery(spark, warehouse):
    store_history(warehouse)
    vault.merge_delivery(
        warehouse.batches("game_logs"), frame(spark, LOG, DELIVERY_ROWS), PAYLOAD.names
    )
    report = carry_through(warehouse, [("e.json", 1, utc_timestamp("03-01"))])
    assert values(report, "snapshotdate", "refresh_count") == [
        (SATURDAY, 1),
        (SUNDAY, 1),
    ]


def test_snapshots_missing_a_late_row_are_scanned_once_and_not_shuffled(
    spark, warehouse
):
    store_history(warehouse)
    snapshots_df = spark.range(20_000).selectExpr(
        "'z.json' AS log_file_name",
        "id AS log_file_row_id",
        f"date_add(DATE '{SATURDAY}', int(id % 2)) AS snapshotdate",
    )
    SNOPIT.table(warehouse).overwrite(SNOPIT.schema.conform(snapshots_df))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        metrics = collect_job_metrics(spark, partial(carry_through, warehouse))
    assert 20_000 <= metrics["rows_read"] < 21_000 and metrics["rows_shuffled"] < 1_000
    restatements_df = warehouse.batches("game_logs_restatements").rows()
    assert values(restatements_df, "snapshotdate", "rows_before") == [
        (SATURDAY, 10_000),
        (SUNDAY, 10_000),
    ]


@pytest.mark.parametrize(
    ("delivery", "rebuilt"),
    [
        ([], []),
        ([("z.json", 1, utc_timestamp("01-15 08:00:00.5"))], []),
        (
            [
                ("z.json", 1, utc_timestamp("01-15 08:00:00")),
                ("z.json", 2, utc_timestamp("01-16")),
            ],
            [SUNDAY],
        ),
        ([("z.json", 2, utc_timestamp("01-15 23:59:59.9"))] * 2, [SATURDAY, SUNDAY]),
        ([("z.json", 1, utc_timestamp("01-16"))], [FRIDAY, SATURDAY, SUNDAY]),
        ([("y.json", 1, utc_timestamp("02-01"))], [FRIDAY, SATURDAY, SUNDAY]),
        (
            [
                ("x" * 101, 1, utc_timestamp("01-01")),
                (None, 2, utc_timestamp("01-01")),
                ("z.json", 2, None),
            ],
            [],
        ),
    ],
)
def test_restatement_handles_duplicate_and_null_snapshot_rows(
    warehouse, delivery, rebuilt
):
    spark = warehouse.spark
    vault.adopt_log(warehouse.batches("game_logs"), frame(spark, LOG, SMALL_LOG))
    existing_rows = [("z.json", 1, utc_timestamp("01-15 08:00:00"))] * 2 + [
        ("y.json", 1, None),
        (None, None, None),
    ]
    dates = (FRIDAY, SATURDAY, SUNDAY, None)
    snapshot_rows = [
        dict(zip(LOG.names, row), snapshotdate=date)
        for row in existing_rows
        for date in dates
    ]
    SNOPIT.table(warehouse).overwrite(frame(spark, SNOPIT.schema, snapshot_rows))
    report = carry_through(warehouse, delivery)
    assert values(report, "snapshotdate", "rows_before") == [
        (date, 4) for date in rebuilt
    ]


def test_restatement_rerun_after_crash_leaves_no_outdated_snapshots(spark):
    def read_state(home):
        weekly_df = SNOPIT.table(home, "weekly").read()
        runs = values(journal.read_runs(home), "snapshotdate", "run_status")
        return (
            count_rows_by_snapshot(home, "snopit_daily"),
            values(weekly_df, "max(sequence_number)"),
            runs,
        )

    crash_points = [
        ("game_logs", 3),
        ("game_logs_restatements", 1),
        ("snopit_daily", 3),
    ]
    crash_points += [
        ("snapshot_runs", 0),
        ("snopit_weekly", 0),
        ("game_logs_restated", 0),
    ]
    results = collect_crash_recovery_results(
        spark, store_history, carry_through, read_state, crash_points
    )
    expected_counts = {None: 1, FRIDAY: 3, SATURDAY: 5, SUNDAY: 6}
    expected_runs = [(SATURDAY, "rebuilt"), (SUNDAY, "rebuilt")]
    assert results == dict.fromkeys(
        crash_points, (expected_counts, [(4,)], expected_runs)
    )


@pytest.mark.parametrize(
    ("stored", "fits", "outdated"),
    [
        ([], "true", [SUNDAY]),
        ([], "false", []),
        ([utc_timestamp("01-15 08:00:00")] * 2, "true", []),
        ([utc_timestamp("01-15 08:00:00"), None], "true", [FRIDAY, SUNDAY]),
        ([utc_timestamp("01-10")], "false", [FRIDAY, SUNDAY]),
    ],
)
def test_snapshot_is_outdated_if_row_is_missing_or_has_wrong_load_time(
    spark, stored, fits, outdated
):
    dates = Schedule([FRIDAY, SUNDAY])
    row_key = {"log_file_name": "a.json", "log_file_row_id": 1}
    snapshot_rows = [
        row_key | {"load_ltz": load_time, "snapshotdate": date}
        for load_time in stored
        for date in dates
    ]
    log_df = frame(
        spark, LOG, [row_key | {"load_ltz": utc_timestamp("01-15 08:00:00.5")}]
    )
    assert (
        find_outdated_dates(
            frame(spark, PIT.schema, snapshot_rows), dates, log_df, fits
        )
        == outdated
    )
