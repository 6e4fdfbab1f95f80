"""Crash recovery tests: a crash at any commit step loses no rows, and a rerun matches a clean run."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SimulatedCrash, step_budgets
from tests.tables import SMALL_LOG, utc_timestamp, day, frame, values
from tidemark.plans import loads, maintenance, vault
from tidemark.plans.loads import SLIM_SNOPIT
from tidemark.queries.common import CALENDAR
from tidemark.sources.schemas import LOG, PAYLOAD
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming.sinks import UpsertTable

SATURDAY, SUNDAY = day("01-15"), day("01-16")


class MergeScenario:
    table = "game_logs"

    def prepare(self, warehouse):
        vault.adopt_log(
            warehouse.batches(self.table), frame(warehouse.spark, LOG, SMALL_LOG)
        )

    def run(self, warehouse):
        delivery = frame(
            warehouse.spark,
            LOG,
            [(f"{name}.json", 1, utc_timestamp("02-01")) for name in "acd"],
        )
        vault.merge_delivery(warehouse.batches(self.table), delivery, PAYLOAD.names)

    def read(self, warehouse):
        return warehouse.batches(self.table).rows()


class SecondLoadScenario:
    table = "snopit_slim_daily"

    def prepare(self, warehouse):
        log = frame(warehouse.spark, LOG, SMALL_LOG)
        warehouse.snapshots(self.table).overwrite(SLIM_SNOPIT.snapshot(log, SUNDAY))

    def run(self, warehouse):
        loads.run_daily_load(
            warehouse,
            SLIM_SNOPIT,
            frame(warehouse.spark, LOG, SMALL_LOG),
            CALENDAR,
            SUNDAY,
        )

    def read(self, warehouse):
        return warehouse.snapshots(self.table).read()


class RefreshScenario(SecondLoadScenario):
    def run(self, warehouse):
        log = frame(warehouse.spark, LOG, SMALL_LOG)
        maintenance.refresh_snapshots(
            warehouse, SLIM_SNOPIT, log, [SATURDAY], requested=[SUNDAY]
        )


class CompactionScenario:
    table = "totals_changes"

    def upsert(self, warehouse, *batch_ids):
        totals = UpsertTable(
            warehouse, "totals", ["id"], "id bigint, total bigint", compact_after=2
        )
        for batch_id in batch_ids:
            totals.upsert(
                warehouse.spark.sql(f"SELECT {batch_id}L AS id, 1L AS total"), batch_id
            )
        return totals

    def prepare(self, warehouse):
        self.upsert(warehouse, 0, 1)

    def run(self, warehouse):
        self.upsert(warehouse, 2)

    def read(self, warehouse):
        return self.upsert(warehouse).read()


@pytest.mark.parametrize("lasting", [False, True], ids=["scratch", "lasting"])
@pytest.mark.parametrize(
    "kind", [MergeScenario, SecondLoadScenario, RefreshScenario, CompactionScenario]
)
def test_job_recovers_from_crash_at_any_commit_step(spark, tmp_path, kind, lasting):
    scenario = kind()

    def read_rows(warehouse):
        return Counter(values(scenario.read(warehouse)))

    def prepare_warehouse(max_steps):
        warehouse = Warehouse(
            spark, str(tmp_path / str(max_steps)) if lasting else None
        )
        scenario.prepare(warehouse)
        budgets[f"{warehouse.schema}.{scenario.table}"] = max_steps
        return warehouse

    def crash_and_rerun(max_steps):
        warehouse = prepare_warehouse(max_steps)
        with pytest.raises(SimulatedCrash):
            scenario.run(warehouse)
        del budgets[f"{warehouse.schema}.{scenario.table}"]
        if lasting:
            warehouse = Warehouse(
                spark, warehouse.location, f"{warehouse.schema}_reopened"
            )
        assert (
            initial_rows & expected_rows
            <= read_rows(warehouse)
            <= initial_rows | expected_rows
        ), max_steps
        scenario.run(warehouse)
        assert read_rows(warehouse) == expected_rows, max_steps

    with step_budgets() as budgets, ThreadPoolExecutor(max_workers=6) as pool:
        baseline_warehouse = prepare_warehouse(100)
        initial_rows = read_rows(baseline_warehouse)
        scenario.run(baseline_warehouse)
        expected_rows = read_rows(baseline_warehouse)
        num_steps = 100 - budgets.popitem()[1]
        assert len(list(pool.map(crash_and_rerun, range(num_steps)))) >= 5
