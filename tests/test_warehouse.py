from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from tests.support import SimulatedCrash, list_partition_files
from tests.tables import utc_timestamp, day, frame, values
from tidemark.functions.sql import create_literal_df
from tidemark.session import collect_bounded, run_concurrently
from tidemark.sources.schemas import SLIM_SNOPIT, Field, TableSchema
from tidemark.sources.scratch import new_scratch_folder
from tidemark.sources.warehouse import Warehouse, releasing_scratch

SNAPSHOT_SCHEMA = TableSchema(Field("amount", "int"), Field("snapshotdate", "date"))
FIRST, SECOND = day("01-01"), day("01-02")


def check_files_exist(uris):
    return {Path(urlparse(uri).path).exists() for uri in uris}


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.snapshots("amounts")
    table.replace(frame(spark, SNAPSHOT_SCHEMA, [(1, FIRST), (2, SECOND), (3, None)]))
    return table


def test_overwrite_leaves_other_partitions_untouched(table):
    unaffected_files = list_partition_files(table, SECOND)
    table.overwrite(
        table.read([FIRST, None]).selectExpr("snapshotdate", "-amount AS amount")
    )
    assert values(table.read()) == [(-3, None), (-1, FIRST), (2, SECOND)]
    assert list_partition_files(table, SECOND) == unaffected_files


def test_replace_drops_partitions_missing_from_new_data(table):
    table.replace(table.read([SECOND]))
    assert table.partitions() == {SECOND}
    table.replace(table.read([]))
    assert table.read().isEmpty()


def test_write_failure_in_last_task_leaves_table_unchanged(spark, table):
    initial_rows = values(table.read())
    failing_df = spark.range(100, numPartitions=20).selectExpr(
        "int(if(id = 99, raise_error('lost'), id)) AS amount",
        "DATE '2022-01-01' AS snapshotdate",
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, FIRST)
    assert values(table.read()) == initial_rows
    table.append(frame(spark, SNAPSHOT_SCHEMA, [(9, FIRST)]), FIRST)
    assert values(table.read()) == [*initial_rows, (9, FIRST)]


def test_overwrite_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="has columns"):
        table.overwrite(table.read().withColumnRenamed("amount", "price"))


def test_write_fails_on_null_in_required_column(spark, warehouse):
    df = frame(spark, SLIM_SNOPIT, [{"snapshotdate": FIRST}])
    with pytest.raises(Exception, match="sequence_number must not be null"):
        warehouse.snapshots("numbered").replace(SLIM_SNOPIT.enforce(df))


def test_append_with_existing_batch_id_overwrites_batch(spark, warehouse):
    table = warehouse.batches("numbers")
    table.append(spark.range(1))
    for batch_size in (5, 3, 0):
        table.append(spark.range(batch_size), "delivery-1")
        assert table.rows().count() == 1 + batch_size
    with pytest.raises(ValueError, match="batch id"):
        table.append(spark.range(1), "../elsewhere")


def test_scratch_warehouse_deletes_files_of_dropped_partitions(table):
    files = list_partition_files(table, None)
    table.drop([None, day("12-31")])
    assert table.partitions() == {FIRST, SECOND}
    assert check_files_exist(files) == {False}


def test_persistent_warehouse_keeps_all_files_and_reopens_in_new_catalog(
    spark, tmp_path
):
    warehouse_dir = tmp_path / "tables [a]"
    table = Warehouse(spark, str(warehouse_dir)).snapshots("amounts")
    table.replace(frame(spark, SNAPSHOT_SCHEMA, [(1, FIRST), (2, SECOND), (3, None)]))
    original_files = set(warehouse_dir.rglob("*.parquet"))
    table.replace(frame(spark, SNAPSHOT_SCHEMA, [(5, SECOND), (6, None)]))
    assert original_files < set(warehouse_dir.rglob("*.parquet"))
    assert {marker.parent for marker in warehouse_dir.rglob("_RETIRED")} == {
        file.parent for file in original_files
    }

    reopened = Warehouse(spark, str(warehouse_dir), "second_catalog").snapshots(
        "amounts"
    )
    assert values(reopened.read()) == values(table.read()) == [(5, SECOND), (6, None)]
    reopened.append(frame(spark, SNAPSHOT_SCHEMA, [(4, FIRST)]), FIRST)
    reopened_again = Warehouse(spark, str(warehouse_dir), "third_catalog").snapshots(
        "amounts"
    )
    assert values(reopened_again.read(), "amount") == [(4,), (5,), (6,)]


@pytest.mark.parametrize(("step", "amounts"), [("_note", [1, 2]), ("_alter", [-2, -1])])
def test_commit_is_atomic_when_process_crashes(spark, tmp_path, step, amounts):
    table = Warehouse(spark, str(tmp_path)).snapshots("amounts")
    table.replace(frame(spark, SNAPSHOT_SCHEMA, [(1, FIRST), (2, SECOND)]))
    with mock.patch.object(table, step, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.replace(table.read().selectExpr("-amount AS amount", "snapshotdate"))
    reopened = Warehouse(spark, str(tmp_path), f"after{step}").snapshots("amounts")
    assert [amount for amount, _ in values(reopened.read())] == amounts


def test_releasing_scratch_preserves_inputs_and_other_warehouses(
    spark, table, odd, tmp_path
):
    with releasing_scratch(spark):
        scratch_warehouse = Warehouse(spark)
        persistent_warehouse = Warehouse(spark, str(tmp_path))
        scratch_warehouse.link(odd, "game_logs")
    assert not spark.catalog.databaseExists(scratch_warehouse.schema)
    assert spark.catalog.databaseExists(persistent_warehouse.schema)
    assert table.read().count() == 3 and not odd.read("game_logs").isEmpty()


def test_scratch_folder_uses_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_folder(session, "edges").startswith(
        "hdfs:///shared/tidemark-edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_cluster_session({}), "edges")


def test_literals_round_trip_through_sql(spark):
    row = (
        "it's ${x} \\ 🎲",
        b"\x00\xff",
        FIRST,
        utc_timestamp("11-06 05:30:00.000001"),
        -(2**63),
        0.1,
        None,
    )
    data_types = (
        "string",
        "binary",
        "date",
        "timestamp",
        "bigint",
        "double",
        "boolean",
    )
    assert values(
        create_literal_df(
            spark, [row], **{f"a_{data_type}": data_type for data_type in data_types}
        )
    ) == [row]


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), limit=5)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
