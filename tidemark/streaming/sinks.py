"""Idempotent streaming sinks: retrying a micro-batch produces the same table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.sql import to_aliased_columns
from tidemark.session import configured
from tidemark.sources.warehouse import BatchTable, Warehouse, get_schema_ddl

# State without a watermark grows unbounded and would exhaust the heap, so use RocksDB unless the
# session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that maintain one table, with a ``read`` callable that returns it.

    Checkpoints are stored in the warehouse, so rerunning a job on the same warehouse resumes it.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def drain(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the table.

        Streaming shuffles are not adaptive. The first run sets ``state_partitions`` permanently;
        it defaults to the session's number of shuffle partitions.
        """
        return self._run(state_partitions, availableNow=True)

    def follow(self, interval: str, state_partitions: int | None = None) -> DataFrame:
        """Process new data every ``interval`` until a query fails or all queries are stopped."""
        return self._run(state_partitions, processingTime=interval)

    def _settings(self, state_partitions: int | None) -> dict[str, object]:
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        return settings

    def _run(self, state_partitions: int | None, **trigger_options) -> DataFrame:
        with ExitStack() as exit_stack:
            active_queries = []
            # Each query copies the session configuration when it starts.
            with _query_start_lock, configured(
                self.spark, self._settings(state_partitions)
            ):
                for writer in self.writers:
                    active_queries.append(writer.trigger(**trigger_options).start())
                    exit_stack.callback(active_queries[-1].stop)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        return self.read()


def create_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to ``checkpoints/<name>`` in the warehouse."""
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{name}")
    )


def create_append_job(
    stream_df: DataFrame, warehouse: Warehouse, name: str
) -> StreamJob:
    """Build a job that appends each row exactly once using Spark's file sink and its commit log."""
    path = warehouse.path(name)
    writer = (
        create_stream_writer(stream_df, warehouse, name)
        .format("parquet")
        .option("path", path)
    )
    return StreamJob(
        warehouse.spark,
        [writer],
        lambda: warehouse.spark.read.schema(stream_df.schema).parquet(path),
    )


def format_batch_id(batch_id: int) -> str:
    return f"s{batch_id:012d}"


def before(table: BatchTable, batch_id: int) -> DataFrame:
    """Read ``table``, excluding any rows written by a previous attempt of this batch."""
    return (
        table.read()
        .filter(f"batch_id != '{format_batch_id(batch_id)}'")
        .drop("batch_id")
    )


class UpsertTable:
    """A table with one row per key, for non-decreasing values such as counts and latest versions.

    Each batch writes only its changed rows to ``<name>_changes``, and the view ``<name>`` returns
    the maximum of each value column per key. Compaction is tiered: every ``compact_after``
    partitions in a tier are merged into one partition in the next tier, so each row is rewritten
    only a logarithmic number of times.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        ddl: str,
        compact_after: int = 16,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self.view = f"{warehouse.schema}.{name}"
        self.changes = warehouse.batches(f"{name}_changes")
        self.changes.create_if_missing(ddl)
        self.greatest = {
            column: f"max({column})"
            for column in self.changes.rows().columns
            if column not in keys
        }
        aggregates_sql = ", ".join(
            f"{agg_expr} AS {column}" for column, agg_expr in self.greatest.items()
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} AS SELECT {', '.join(keys)}, {aggregates_sql}"
            f" FROM {self.changes.qualified_name} GROUP BY {', '.join(keys)}"
        )

    def read(self) -> DataFrame:
        return self.changes.spark.table(self.view)

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys`` as they were before this batch was written."""
        distinct_keys_df = keys.select(self.keys).distinct()
        return self._folded(
            before(self.changes, batch_id).join(
                distinct_keys_df, self.keys, "left_semi"
            )
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self.changes.settle()
        current_partition = format_batch_id(batch_id)
        tier_prefix, compacted_partition = current_partition[0], f"f{current_partition}"
        while True:
            tier_partitions = {
                name
                for name in self.changes.partitions() - {current_partition}
                if name.startswith(tier_prefix)
            }
            if len(tier_partitions) < self.compact_after:
                break
            compacted_df = self._folded(self.changes.rows(tier_partitions))
            self.changes.overwrite(
                compacted_df.selectExpr("*", f"'{compacted_partition}' AS batch_id"),
                tier_partitions,
            )
            tier_prefix, compacted_partition = (
                f"f{tier_prefix}",
                f"f{compacted_partition}",
            )
        self.changes.append(df, current_partition)

    def _folded(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self.keys).agg(*to_aliased_columns(**self.greatest))


def create_upsert_job(
    aggregated_df: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that writes a streaming aggregate's changed rows to an :class:`UpsertTable`."""
    table = UpsertTable(warehouse, name, keys, get_schema_ddl(aggregated_df))
    writer = (
        create_stream_writer(aggregated_df, warehouse, name)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return StreamJob(warehouse.spark, [writer], table.read)
