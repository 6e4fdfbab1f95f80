"""End-to-end CLI tests that invoke commands as a daily scheduler would."""

import itertools

import pytest

from tests.tables import SMALL_LOG, utc_timestamp, day, values, write_input_tables
from tidemark.cli import main
from tidemark.sources.warehouse import Warehouse

catalog_names = (f"cli_{number}" for number in itertools.count())


@pytest.fixture
def folder(tmp_path):
    return write_input_tables(
        tmp_path / "input",
        game_logs=SMALL_LOG,
        game_logs_copy=SMALL_LOG,
        log_inbox=[("late.json", 1, utc_timestamp("01-10"))],
        log_lines=[("landed.json", 1, utc_timestamp("01-17"), "{}")],
    )


@pytest.fixture
def run(spark, tmp_path, folder):
    """Return a CLI runner that uses a fresh catalog schema per command to simulate a new process."""

    def run_command(*args):
        warehouse_dir = str(tmp_path / "tables")
        schema = next(catalog_names)
        main(
            [
                *args,
                "--input",
                folder,
                "--warehouse",
                warehouse_dir,
                "--schema",
                schema,
            ],
            spark,
        )
        return Warehouse(spark, warehouse_dir, schema)

    return run_command


def count_rows_by_snapshot(warehouse, table_name):
    return dict(
        values(warehouse.snapshots(table_name).read().groupBy("snapshotdate").count())
    )


def test_warehouse_lifecycle_end_to_end(run, capsys):
    run("build", "--date", "2022-01-15", "--stages", "tables", "load", "subsets")
    run("ingest", "--delivery", "monday")
    run("merge")
    run("load", "--date", "2022-01-17", "--families", "pit")
    after_duplicate_load = run("load", "--date", "2022-01-17", "--families", "pit")
    assert count_rows_by_snapshot(after_duplicate_load, "pit_daily") == {
        day("01-15"): 7,
        day("01-17"): 18,
    }
    assert count_rows_by_snapshot(run("recover"), "pit_current") == {day("01-17"): 8}

    run("refresh", "--date", "2022-01-17", "--families", "pit")
    after_retention = run("retain", "pit", "--date", "2022-01-17", "--daily-days", "1")
    assert count_rows_by_snapshot(after_retention, "pit_daily") == {
        day("01-16"): 7,
        day("01-17"): 8,
    }

    capsys.readouterr()
    run("publish", "--sql", "SELECT count(*) FROM logs_as_of(DATE '2022-01-16')")
    assert "|11 " in capsys.readouterr().out
    run("sql", "SELECT count(*) FROM logs_as_of(DATE '2022-01-16')")
    assert "|11 " in capsys.readouterr().out


def test_later_loads_reuse_calendar_from_build(run):
    stages = ["--stages", "calendar", "tables", "load", "subsets"]
    run("build", "--calendar-days", "3653", "--date", "2022-07-31", *stages)
    warehouse = run("load", "--date", "2022-08-01", "--families", "pit")
    assert (
        count_rows_by_snapshot(warehouse, "pit_weekly")
        == count_rows_by_snapshot(warehouse, "pit_monthly")
        == {day("07-31"): 7}
    )


def test_marts_read_warehouse_managed_logs_after_adoption(run, capsys):
    run("build", "--date", "2022-01-15", "--stages", "tables", "load", "marts")
    run("cycle", "--date", "2022-01-16")
    capsys.readouterr()
    run("sql", "SELECT count(*) FROM logs_as_of(DATE '2022-01-16')")
    assert "|12 " in capsys.readouterr().out


def test_restate_adds_late_arriving_row_to_existing_snapshot(run):
    run("load", "--date", "2022-01-15", "--families", "pit")
    assert count_rows_by_snapshot(run("restate"), "pit_current") == {day("01-15"): 5}


def test_true_pit_is_rolled_forward_and_corrected(run):
    run("roll", "--date", "2022-01-14")
    warehouse = run("roll", "--date", "2022-01-15")
    assert count_rows_by_snapshot(warehouse, "pit_active") == {
        day("01-14"): 1,
        day("01-15"): 2,
    }
    assert count_rows_by_snapshot(run("correct"), "pit_active") == {
        day("01-14"): 2,
        day("01-15"): 3,
    }


def test_adopted_tables_are_repaired_audited_and_verified(
    spark, tmp_path, odd_folder, odd
):
    def run_command(*args):
        main(
            [*args, "--input", odd_folder, "--warehouse", str(tmp_path / "tables")],
            spark,
        )

    run_command("adopt")
    run_command("repair", "pit", "copies")
    run_command("key")
    run_command("compact")
    written_tables = {table_dir.name for table_dir in (tmp_path / "tables").iterdir()}
    assert {
        "hub_account",
        "sat_log",
        "sat_login_compact",
        "sat_network_compact",
    } <= written_tables
    run_command("audit", "--output", str(tmp_path / "audit"))
    run_command("verify", "--output", str(tmp_path / "report"))
    audit_df, report_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("audit", "report")
    )
    expected_attempts = (
        odd.read("snapshot_runs").filter("target_table != 'other'").count()
    )
    assert values(audit_df, "sum(attempt_count)") == [(expected_attempts,)]
    assert values(report_df, "pit_record_count") == [
        (odd.read("pit_daily").distinct().count(),)
    ]


def test_stream_resumes_from_checkpoint(spark, tmp_path, small_log):
    path_args = ["--input", str(tmp_path), "--warehouse", str(tmp_path / "tables")]
    for run_number in (1, 2):
        small_log.write.mode("append").parquet(str(tmp_path / "game_logs.parquet"))
        output_path = str(tmp_path / f"state{run_number}")
        main(["stream", "state", *path_args, "--output", output_path], spark)
        assert values(spark.read.parquet(output_path), "record_count") == [
            (2 * run_number,),
            (3 * run_number,),
        ]


def test_query_accepts_parameters_and_writes_result(spark, tmp_path, folder):
    output_path = str(tmp_path / "result")
    initial_schema_count = len(spark.catalog.listDatabases())
    options = ["--input", folder, "--day", "2022-02-02", "--output", output_path]
    main(["query", "pit_slim_build", *options], spark)
    assert (
        values(spark.read.parquet(output_path), "snapshotdate") == [(day("02-02"),)] * 7
    )
    assert len(spark.catalog.listDatabases()) == initial_schema_count


def test_invalid_choice_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["repair", "pit", "everything", "--input", "in", "--warehouse", "out"])
    assert "invalid choice" in capsys.readouterr().err
