"""Partition snapshots before writing to limit the file count and balance tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import fingerprint
from tidemark.session import get_shuffle_partitions

# Accept up to this multiple of the necessary file count to avoid a shuffle.
_TOLERATED_FILE_FACTOR = 8
# Write tasks per core; a higher value would only produce more files.
_TASK_WAVES = 4


def repartition_by_date(scan_df: DataFrame, column: str = "snapshotdate") -> DataFrame:
    """Repartition stored rows so that a write by date does not create a file per task and date.

    ``column`` holds the date or its period. Incrementally loaded tables are already clustered by
    date and skip the shuffle. Other tables, and scans too small to use half the cluster, are
    rebalanced by date into evenly sized partitions.
    """
    # Spark packs whole files into tasks, so even a large scan often has fewer tasks than cores.
    if (
        2 * scan_df.rdd.getNumPartitions()
        >= scan_df.sparkSession.sparkContext.defaultParallelism
    ):
        output_files_df = scan_df.selectExpr(
            "spark_partition_id() AS task", column
        ).distinct()
        required_files = f"count(DISTINCT task) + count(DISTINCT {column})"
        if output_files_df.selectExpr(
            f"count(*) <= {_TOLERATED_FILE_FACTOR} * ({required_files})"
        ).first()[0]:
            return scan_df
    return scan_df.hint("rebalance", column)


def repartition_by_date_and_key(df: DataFrame, date_count: int, key: str) -> DataFrame:
    """Spread ``date_count`` similarly sized dates across all tasks; ``key`` is unique per date.

    Unlike :func:`repartition_by_date`, this never makes a single task write hundreds of small
    files sequentially.
    """
    spark = df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark),
        _TASK_WAVES * spark.sparkContext.defaultParallelism,
    )
    files_per_date = math.ceil(num_partitions / max(date_count, 1))
    bucket = F.expr(f"pmod({fingerprint(key)}, {files_per_date})")
    return df.repartition(num_partitions, "snapshotdate", bucket)


def cluster_by_date_and_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by snapshot date and ``keys`` across files so that key lookups can skip row groups.

    Range partitioning includes a salt, so a skewed key is split across several files.
    """
    salt_expr = f"{fingerprint(*df.columns, 'spark_partition_id()')} AS _spread"
    return (
        df.selectExpr("*", salt_expr)
        .repartitionByRange("snapshotdate", *keys, "_spread")
        .drop("_spread")
        .sortWithinPartitions("snapshotdate", *keys)
    )
