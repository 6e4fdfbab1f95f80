"""Test helpers for fault injection and for inspecting query plans, job metrics and data files."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidemark.sources.warehouse import PartitionedTable


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in ``except Exception`` handlers."""


@contextmanager
def stopped_at(
    table: str, after_writing: bool = False, in_stream: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before, or after, the job's first write to ``table``."""
    overwrite = PartitionedTable.overwrite
    # A streaming query only detects Exception subclasses in its callback; SimulatedCrash would hang it.
    raised_type, expected_type = (
        (RuntimeError, StreamingQueryException)
        if in_stream
        else (SimulatedCrash, SimulatedCrash)
    )

    def failing_overwrite(self, *args, **kwargs):
        if self.name != table or after_writing:
            overwrite(self, *args, **kwargs)
        if self.name == table:
            raise raised_type(f"stopped at {table}")

    with (
        mock.patch.object(PartitionedTable, "overwrite", failing_overwrite),
        pytest.raises(expected_type, match=f"stopped at {table}"),
    ):
        yield


@contextmanager
def step_budgets() -> Iterator[dict[str, int]]:
    """Yield a dict of how many ``_alter`` and ``_note`` calls each listed table may make before a crash."""
    budgets: dict[str, int] = {}

    def enforce_budget(method):
        def wrapper(self, *args):
            if budgets.get(self.qualified_name) == 0:
                raise SimulatedCrash
            if self.qualified_name in budgets:
                budgets[self.qualified_name] -= 1
            return method(self, *args)

        return wrapper

    patched_methods = {
        name: enforce_budget(getattr(PartitionedTable, name))
        for name in ("_alter", "_note")
    }
    with mock.patch.multiple(PartitionedTable, **patched_methods):
        yield budgets


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write, from any thread, while the context is active."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().sparkPlan().toString())
        return original_write(self, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> Counter[str]:
    """Run ``job`` and return its ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    metrics = Counter()
    for stage_id in {stage_id for info in jobs for stage_id in info.stageIds}:
        # Skipped stages may already have been evicted from Spark's status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics["rows_read"] += stage.inputRecords()
            metrics["rows_shuffled"] += stage.shuffleWriteRecords()
            metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
    return metrics


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output without capturing stdout, which is shared between threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def list_partition_files(table: PartitionedTable, partition: object) -> set[str]:
    """Return the data file URIs of a partition. File names change on every write."""
    return {
        row[0]
        for row in table.read([partition]).selectExpr("input_file_name()").collect()
    }
