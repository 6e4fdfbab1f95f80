"""Streaming sources that read a landing directory or replay a stored table."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import get_shuffle_partitions, run_concurrently
from tidemark.sources.inputs import SCHEMAS, Inputs
from tidemark.sources.schemas import TableSchema
from tidemark.sources.scratch import new_scratch_folder

MAX_FILES_PER_BATCH = 10_000
# Below this many rows per partition, state file overhead outweighs the processing cost.
_STATE_ROWS_PER_PARTITION = 16_384


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class Replay:
    """Streams replayed from stored tables, with a state partition count suited to their size."""

    streams: tuple[DataFrame, ...]
    state_partitions: int


def replay_tables(inputs: Inputs, *tables: str, batches: int = 3) -> Replay:
    """Replay each table as a stream of about ``batches`` micro-batches, or more if it is large."""
    spark = inputs.spark
    replays = run_concurrently(
        spark, *(partial(_replay_table, inputs, table, batches) for table in tables)
    )
    streams, row_counts = zip(*replays, strict=True)
    target_partitions = 1 + sum(row_counts) // _STATE_ROWS_PER_PARTITION
    return Replay(streams, min(target_partitions, get_shuffle_partitions(spark)))


def _replay_table(inputs: Inputs, table: str, batches: int) -> tuple[DataFrame, int]:
    """Return a table's stream and row count, copying it into smaller files if it has too few."""
    spark = inputs.spark
    schema = SCHEMAS[table]
    folder = inputs.path(table)
    df = inputs.read(table)
    row_count = df.count()
    if len(df.inputFiles()) < max(batches, 2):
        folder = new_scratch_folder(spark, "landing")
        df.write.option("maxRecordsPerFile", math.ceil(row_count / batches)).parquet(
            folder
        )
        df = spark.read.schema(schema.ddl).parquet(folder)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / batches), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, folder, schema, files_per_batch), row_count
