"""Session settings and small helpers for running Spark actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

# Enough for one row per day for 270 years.
MAX_COLLECTED_ROWS = 100_000

MIN_SLICE_ROWS_SETTING = "spark.tidemark.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768
# About 500,000 rows per task by default. Sorting that many pointer rows takes roughly 50 MB.
_SLICES_PER_TASK = 16

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE use a shuffled hash join, avoiding the sorts, when one side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def session_builder(app_name: str = "tidemark") -> SparkSession.Builder:
    """Return a builder with the recommended settings, which affect performance but not results."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows, keeping the rows per task bounded."""
    num_slices = max(math.ceil(row_count / get_min_slice_rows(spark)), 1)
    parallelism = spark.sparkContext.defaultParallelism
    return max(min(num_slices, parallelism), math.ceil(num_slices / _SLICES_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no write is left in progress.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect a small result, such as a list of dates; raise if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {df.columns}")
    return rows
