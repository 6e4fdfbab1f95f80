"""Partitioned Parquet tables in Spark's catalog.

Data files are immutable. Each write goes to a new directory,
``<table>/<write id>/<column>=<value>``, and partition locations are updated only afterwards. As a
result, a failed write is never visible, a job can read the table it writes to, and partitions
outside the write are untouched.

A commit takes several catalog operations, so it is first recorded in a write-ahead marker file.
If a job fails mid-commit, each partition has either all its old or all its new rows, and the next
job completes the commit.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from posixpath import basename, dirname

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import is_in, quote_identifier
from tidemark.sources.files import Folder
from tidemark.sources.inputs import SCHEMAS, Inputs
from tidemark.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFINITION_FILE = "_definition.sql"
_COMPLETE_MARKER = "_COMPLETE"
_RETIRED_MARKER = "_RETIRED"
_PENDING_MARKER = "_PENDING"
_EXTENDED_MARKER = "_EXTENDED"
# Replaces the schema name in stored DDL, since a warehouse may be reopened under another name.
_WAREHOUSE_SCHEMA_PLACEHOLDER = "__warehouse__"

_scratch_schemas: list[str] = []


class Warehouse:
    """A catalog schema and the directory that stores its tables.

    Without a ``location`` it is a scratch warehouse: a new directory under ``spark.checkpoint.dir``
    with managed tables, whose dropped partitions Spark deletes immediately.

    With a ``location`` it is persistent. Its tables, views and functions are re-registered if they
    are missing from the catalog. A dropped or replaced partition keeps its files, and its
    directory is marked ``_RETIRED`` for the storage owner to purge.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schema: str | None = None,
    ):
        if schema and not location:
            raise ValueError(
                "only a warehouse with a location can be given a schema name"
            )
        self.spark = spark
        self.lasting = bool(location)
        self.location = Folder(
            spark, location or new_scratch_folder(spark, "tables")
        ).uri
        self.schema = (
            schema or f"tidemark_{uuid.uuid5(uuid.NAMESPACE_URL, self.location).hex}"
        )
        self.creating = threading.Lock()
        self._create_schema(self.schema, self.location)
        if self.lasting:
            self._attach()

    def mart_schema(self) -> str:
        """Return the schema for published views and functions, creating it if needed."""
        self._create_schema(f"{self.schema}_marts", self.path("marts"))
        return f"{self.schema}_marts"

    def _create_schema(self, name: str, location: str) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
        )
        if not self.lasting:
            _scratch_schemas.append(name)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def snapshots(self, name: str) -> SnapshotTable:
        """Return the named table, partitioned by snapshot date. It need not exist yet."""
        return SnapshotTable(self, name)

    def batches(self, name: str) -> BatchTable:
        """Return the named table, partitioned by batch id."""
        return BatchTable(self, name)

    def over(self, folder: str) -> Inputs:
        """Return the inputs in ``folder``, with same-named warehouse tables taking precedence."""
        return _OverlayInputs(self.spark, folder, self)

    def link(self, inputs: Inputs, name: str) -> str:
        """Return a catalog name for use in views: the warehouse table, or a view of the input."""
        if self.spark.catalog.tableExists(f"{self.schema}.{name}"):
            return f"{self.schema}.{name}"
        # A table would cache its file listing; a view over the path lists files on every query.
        location = Folder(self.spark, inputs.path(name)).uri
        return self._define_link(name, f"parquet.{quote_identifier(location)}")

    def relink(self, name: str) -> None:
        """Redirect views published over an input table to the corresponding warehouse table."""
        if self.spark.catalog.tableExists(f"{self.schema}.linked_{name}"):
            self._define_link(name, f"{self.schema}.{name}")

    def _define_link(self, name: str, source: str) -> str:
        view = f"{self.schema}.linked_{name}"
        columns = (
            f"CAST({f.name} AS {f.type}) AS {f.name}" for f in SCHEMAS[name].fields
        )
        query = f"SELECT {', '.join(columns)}, _metadata FROM {source}"
        self.define(f"linked_{name}", f"CREATE OR REPLACE VIEW {view} AS {query}")
        return view

    def define(self, name: str, statement: str) -> None:
        """Run a CREATE statement. Persistent warehouses replay it on reopen, in ``name`` order."""
        self.spark.sql(statement)
        if self.lasting:
            schema_pattern = rf"(?<![\w/.-]){re.escape(self.schema)}(?=_marts\b|\.)"
            self._definitions.write_note(
                f"{name}.sql",
                re.sub(schema_pattern, _WAREHOUSE_SCHEMA_PLACEHOLDER, statement),
            )

    def tables(self) -> list[PartitionedTable]:
        names = Folder(self.spark, self.location).holding(f"*/{_DEFINITION_FILE}")
        return [PartitionedTable(self, name) for name in sorted(names)]

    @cached_property
    def _definitions(self) -> Folder:
        return Folder(self.spark, self.path("_definitions"))

    def _attach(self) -> None:
        for table in self.tables():
            if not table.exists():
                table.attach()
        ddl_files = sorted(self._definitions.matching("*.sql"))
        if not ddl_files or self.spark.catalog.databaseExists(f"{self.schema}_marts"):
            return
        self.mart_schema()
        for ddl_file in ddl_files:
            try:
                self.spark.sql(
                    self._definitions.read_note(ddl_file).replace(
                        _WAREHOUSE_SCHEMA_PLACEHOLDER, self.schema
                    )
                )
            except AnalysisException as error:
                logger.warning(
                    "%s no longer resolves and must be published again: %s",
                    ddl_file,
                    error,
                )


@dataclass(frozen=True)
class _OverlayInputs(Inputs):
    warehouse: Warehouse

    def read(self, table: str) -> DataFrame:
        override = PartitionedTable(self.warehouse, table)
        return (
            override.read().select(SCHEMAS[table].names)
            if override.exists()
            else super().read(table)
        )


def make_scratch_warehouse_factory(spark: SparkSession) -> Callable[[], Warehouse]:
    """Return a factory that opens a single scratch directory as a persistent warehouse.

    Each call to the factory uses a new catalog schema, which simulates a new session.
    """
    location = new_scratch_folder(spark, "tables")

    def open_warehouse() -> Warehouse:
        schema = f"tidemark_{uuid.uuid4().hex}"
        _scratch_schemas.extend([schema, f"{schema}_marts"])
        return Warehouse(spark, location, schema)

    return open_warehouse


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, drop the scratch warehouses created in the block to keep the catalog clean."""
    initial_count = len(_scratch_schemas)
    try:
        yield
    finally:
        while len(_scratch_schemas) > initial_count:
            spark.sql(f"DROP SCHEMA IF EXISTS {_scratch_schemas.pop()} CASCADE")


class PartitionedTable:
    """A warehouse table with one partition column, created on first write."""

    partition_column: str

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.qualified_name = f"{warehouse.schema}.{name}"
        self.location = warehouse.path(name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.qualified_name)
        if partitions is None:
            return df
        return df.filter(is_in(self.partition_column, partitions))

    def partitions(self) -> set:
        """Return the values of the non-empty partitions from the catalog, without a scan."""
        raw_values = {partition.partition("=")[2] for partition in self._stored()}
        return {
            None if value == _NULL_PARTITION else self._parse(value)
            for value in raw_values
        }

    def overwrite(
        self, df: DataFrame, covering: Iterable = (), write_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``covering``."""
        self._ensure(get_schema_ddl(df))
        self.settle()
        if dict(self.read().dtypes) != dict(df.dtypes):
            raise ValueError(
                f"{self.name} has columns {get_schema_ddl(self.read())}, not {get_schema_ddl(df)}"
            )
        write_id = write_id or new_batch_id()
        _create_writer(df).partitionBy(self.partition_column).parquet(
            f"{self.location}/{write_id}"
        )
        self._commit(write_id, covering)

    def drop(self, partitions: Iterable) -> None:
        """Drop the given partitions, ignoring any that don't exist."""
        self.settle()
        self._drop(self._stored().intersection(map(self._partition, partitions)))

    def settle(self) -> None:
        """Complete an interrupted commit, if there is one. Only writers may call this."""
        # A truncated marker means the commit failed before making any catalog change.
        if (pending_commit := self._home.read_note(_PENDING_MARKER)).endswith("\n"):
            self._switch(*json.loads(pending_commit), self._stored())
            self._note(_PENDING_MARKER)

    def attach(self) -> None:
        """Register a persistent table, pointing each partition at its latest complete write."""
        self._enter(self._home.read_note(_DEFINITION_FILE))
        self._add(self._live().values())

    def write_ids(self, partitions: Collection) -> dict[object, str]:
        """Return the latest write id of each given partition that exists. Ids sort by time."""
        partitions = partitions and self.partitions().intersection(partitions)
        live_paths = self._live() if partitions else {}
        return {
            value: self._home.read_note(f"{path}/{_EXTENDED_MARKER}") or dirname(path)
            for value in partitions
            if (path := live_paths.get(self._partition(value)))
        }

    def retired(self) -> dict[str, int]:
        """Return the directories that the table no longer references, with their sizes in bytes."""
        paths = self._home.holding(f"*/*/{_RETIRED_MARKER}")
        return {f"{self.location}/{path}": self._home.size(path) for path in paths}

    def _commit(self, write_id: str, covering: Iterable) -> None:
        commit_record = [write_id, sorted(map(self._partition, covering))]
        existing = self._stored()
        # An empty table gets all its partitions in one catalog operation, so it needs no marker.
        if existing:
            self._note(_PENDING_MARKER, json.dumps(commit_record) + "\n")
        self._switch(*commit_record, existing)
        if existing:
            self._note(_PENDING_MARKER)

    def _switch(
        self, write_id: str, covering: Iterable[str], existing: set[str]
    ) -> None:
        """Point partitions at a write's directories, then retire the old ones. Idempotent."""
        self._note(f"{write_id}/{_COMPLETE_MARKER}")
        new_paths = {
            basename(path): path for path in self._home.matching(f"{write_id}/*=*")
        }
        self._add(
            path for partition, path in new_paths.items() if partition not in existing
        )
        for partition in existing & new_paths.keys():
            self._alter(
                f"{_build_partition_clause(partition)} SET {self._place(new_paths[partition])}"
            )
        self._drop(existing.intersection(covering) - new_paths.keys())
        for partition in existing & new_paths.keys():
            self._retire(partition, keeping=new_paths[partition])

    def _live(self) -> dict[str, str]:
        """Resolve each partition's current directory from the file system, not the catalog."""
        complete_writes = self._home.holding(f"*/{_COMPLETE_MARKER}")
        live_paths = self._home.matching("*/*=*") - self._home.holding(
            f"*/*/{_RETIRED_MARKER}"
        )
        return {
            basename(path): path
            for path in sorted(live_paths)
            if dirname(path) in complete_writes
        }

    @cached_property
    def _home(self) -> Folder:
        return Folder(self.spark, self.location)

    def _ensure(self, ddl: str) -> None:
        with self.warehouse.creating:
            if not self.exists():
                definition = (
                    f"({ddl}) USING parquet PARTITIONED BY ({self.partition_column})"
                )
                if self.warehouse.lasting:
                    self._note(_DEFINITION_FILE, definition)
                self._enter(definition)

    def _enter(self, definition: str) -> None:
        location_clause = (
            f"LOCATION {_quote_literal(self.location)}"
            if self.warehouse.lasting
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified_name} {definition} {location_clause}"
        )

    def _partition(self, value: object) -> str:
        """Return the ``column=value`` partition name used in the catalog and in paths."""
        return f"{self.partition_column}={_NULL_PARTITION if value is None else value}"

    def _stored(self) -> set[str]:
        if not self.exists():
            return set()
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}").collect()
        return {row.partition for row in rows}

    def _add(self, paths: Iterable[str]) -> None:
        if clauses := [
            f"{_build_partition_clause(basename(path))} {self._place(path)}"
            for path in paths
        ]:
            self._alter(f"ADD {' '.join(clauses)}")

    def _drop(self, partitions: set[str]) -> None:
        for partition in partitions:
            self._retire(partition)
        if partitions:
            self._alter(f"DROP {', '.join(map(_build_partition_clause, partitions))}")

    def _retire(self, partition: str, keeping: str | None = None) -> None:
        retired_paths = self._home.holding(f"*/{partition}/{_RETIRED_MARKER}")
        for path in self._home.matching(f"*/{partition}") - retired_paths - {keeping}:
            self._note(f"{path}/{_RETIRED_MARKER}")

    def _note(self, relative_path: str, text: str = "") -> None:
        self._home.write_note(relative_path, text)

    def _place(self, path: str) -> str:
        return f"LOCATION {_quote_literal(f'{self.location}/{path}')}"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified_name} {clause}")

    @staticmethod
    def _parse(raw_value: str) -> object:
        return raw_value


class SnapshotTable(PartitionedTable):
    """A table partitioned by snapshot date. Rows with a null date go to partition ``None``."""

    partition_column = "snapshotdate"
    _parse = staticmethod(date.fromisoformat)

    def create_if_missing(self, ddl: str) -> None:
        self._ensure(ddl)

    def create_or_replace(self, ddl: str) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self.settle()
        self.drop(self.partitions())
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified_name}")
        self._ensure(ddl)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.settle()
        self.overwrite(df, self.partitions())

    def append(
        self, snapshot_df: DataFrame, day: date, write_id: str | None = None
    ) -> None:
        """Atomically append rows dated ``day`` by rewriting that partition."""
        self.settle()
        if day in self.partitions():
            snapshot_df = self.read([day]).unionByName(snapshot_df)
        self.overwrite(_sort_by_key(snapshot_df), write_id=write_id)

    def extend(self, snapshot_df: DataFrame, day: date, delivery_id: str) -> None:
        """Append rows dated ``day`` one file at a time, without rewriting the partition.

        The rows are staged once per ``delivery_id`` and the files are then moved into the
        partition, so retrying a delivery completes it without creating duplicates.
        """
        self._ensure(get_schema_ddl(snapshot_df))
        self.settle()
        staging_root = f"_deliveries/{delivery_id}"
        staged_dir = min(
            self._home.holding(f"{staging_root}/*/{_COMPLETE_MARKER}"), default=None
        )
        if staged_dir is None:
            staged_dir = f"{staging_root}/{new_batch_id()}"
            sorted_df = _sort_by_key(snapshot_df).drop(self.partition_column)
            _create_writer(sorted_df).parquet(f"{self.location}/{staged_dir}")
            self._note(f"{staged_dir}/{_COMPLETE_MARKER}")

        if day in self.partitions():
            target_dir = self._live()[self._partition(day)]
        else:
            target_dir = f"{new_batch_id()}/{self._partition(day)}"
            self._note(f"{target_dir}/{_EXTENDED_MARKER}")
            self._commit(dirname(target_dir), covering=())
        for path in self._home.matching(f"{staged_dir}/part-*"):
            self._home.move(path, f"{target_dir}/{basename(path)}")
        self._note(f"{target_dir}/{_EXTENDED_MARKER}", new_batch_id())
        self.spark.catalog.refreshTable(self.qualified_name)


class BatchTable(PartitionedTable):
    """A table partitioned by batch id. Rewriting a batch replaces it, so retries are idempotent."""

    partition_column = "batch_id"

    def create_if_missing(self, ddl: str) -> None:
        self._ensure(f"{ddl}, batch_id string")

    def rows(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Like :meth:`read`, without the ``batch_id`` column."""
        return self.read(batch_ids).drop("batch_id")

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Write ``df`` as one batch and return its id, generating one if none is given."""
        batch_id = batch_id or new_batch_id()
        self.overwrite(_add_batch_id(df, batch_id), covering=[batch_id])
        return batch_id

    def append_once(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch unless ``batch_id`` already exists in the table."""
        self.settle()
        if batch_id not in self.partitions():
            self.append(df, batch_id)

    def replace(self, df: DataFrame, batch_id: str = "base") -> None:
        """Overwrite the entire table with ``df``."""
        self.settle()
        self.overwrite(_add_batch_id(df, batch_id), self.partitions())


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def new_batch_id() -> str:
    """Generate a unique id that sorts by time."""
    return f"b{datetime.now(UTC):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def compute_content_id(df: DataFrame) -> str:
    """Compute a deterministic batch id from the row count and an order-independent checksum."""
    checksum_expr = f"coalesce(sum(CAST({fingerprint(*df.columns)} AS DECIMAL(38))), 0)"
    row_count, checksum = df.selectExpr("count(*)", checksum_expr).first()
    return f"rows_{row_count}_{checksum}"


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Use the session's codec if set, else Zstandard, which compresses keys better than Snappy."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def _sort_by_key(snapshot_df: DataFrame) -> DataFrame:
    """Sort each file by the leading hash key and any sequence number for row group skipping."""
    sequence_columns = [
        name for name in snapshot_df.columns if name == "sequence_number"
    ]
    return snapshot_df.sortWithinPartitions(
        "snapshotdate", snapshot_df.columns[0], *sequence_columns
    )


def _add_batch_id(df: DataFrame, batch_id: str) -> DataFrame:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", batch_id):
        raise ValueError(f"a batch id has only letters, digits, - and _: {batch_id!r}")
    return df.selectExpr("*", f"'{batch_id}' AS batch_id")


def _build_partition_clause(partition: str) -> str:
    column, _, value = partition.partition("=")
    return f"PARTITION ({column} = {'NULL' if value == _NULL_PARTITION else _quote_literal(value)})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
