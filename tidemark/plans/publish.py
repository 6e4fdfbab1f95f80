"""Publish the marts for SQL users as views and a table function over live tables."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import is_in, literal
from tidemark.functions.times import truncate_to_second
from tidemark.operators.joins import build_many_to_many_join_query
from tidemark.operators.numbering import build_sequence_number_query
from tidemark.operators.snapshots import get_load_order
from tidemark.session import get_min_slice_rows, run_concurrently
from tidemark.sources.inputs import LOG_TABLES, LOGIN_PAYLOAD, NETWORK_PAYLOAD, Inputs
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_HASH_KEY = "dv_hashkey_hub_account"
_ENTITY_COLUMNS_SQL = f"{_HASH_KEY}, log_file_name"
_PAYLOAD_COLUMNS_SQL = ", ".join([*NETWORK_PAYLOAD, *LOGIN_PAYLOAD])
_OUTPUT_COLUMNS_SQL = f"log_file_row_id, {_PAYLOAD_COLUMNS_SQL}"
_current_schema_lock = threading.Lock()


class Marts:
    """Manages the ``<warehouse>_marts`` schema and its objects, creating the schema if missing.

    ``log`` and ``copy`` are the catalog names of the two log tables. The objects are not
    materialized, so new rows are visible without republishing, and skewed keys (large files and
    load seconds) are detected at query time. A persistent warehouse restores the objects when it
    is reopened.
    """

    def __init__(self, warehouse: Warehouse, log: str, copy: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.schema = warehouse.mart_schema()
        self.log, self.copy = log, copy

    @classmethod
    def over_inputs(cls, warehouse: Warehouse, inputs: Inputs) -> Marts:
        """Create marts over the two log tables in an input folder, reading them in place."""
        return cls(warehouse, *(warehouse.link(inputs, log) for log in LOG_TABLES))

    def publish(self, pit_table: str, snopit_table: str) -> None:
        """Create or replace both views and the table function over the named daily tables."""
        run_concurrently(
            self.spark,
            lambda: self._publish_view("mart_pit", self._pit_query(pit_table)),
            lambda: self._publish_view("mart_snopit", self._snopit_query(snopit_table)),
            lambda: self.publish_as_of_function(pit_table),
        )

    def publish_as_of_function(self, pit_table: str) -> None:
        """Create or replace ``logs_as_of(date)``, which prunes the scan to one snapshot."""
        statement = f"""
            CREATE OR REPLACE FUNCTION {self.schema}.logs_as_of(wanted DATE) RETURNS TABLE
            COMMENT 'The rows of the PIT mart whose snapshot date is exactly the given one'
            RETURN SELECT snapshotdate AS as_of, {_ENTITY_COLUMNS_SQL}, {_OUTPUT_COLUMNS_SQL}
                   FROM ({self._pit_query(pit_table)}) WHERE snapshotdate = wanted
        """
        self.warehouse.define("mart_logs_as_of", statement)

    def view(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.schema}.{name}")

    def sql(self, statement: str) -> DataFrame:
        return run_mart_sql(self.spark, self.schema, statement)

    def logs_as_of(self, day: date) -> DataFrame:
        return self.sql(f"SELECT * FROM logs_as_of({literal(day)})")

    def objects(self, day: date) -> dict[str, DataFrame]:
        """Return a DataFrame per published object, calling the table function with ``day``."""
        views = {name: self.view(name) for name in ("mart_pit", "mart_snopit")}
        return views | {"logs_as_of": self.logs_as_of(day)}

    def show(
        self, pit_df: DataFrame, day: date, num_rows: int = 10
    ) -> dict[str, list[Row]]:
        """Smoke-test each published object by logging and returning sample rows.

        A plain limit would still shuffle all tables, so first filter on a few small entities from
        the head of ``pit_df``. Fall back to an unfiltered read only if they have too few rows.
        """
        entity_counts = Counter(
            pit_df.select(_HASH_KEY, "log_file_name").dropna().take(100 * num_rows)
        )
        small_entities = [
            entity for entity, _ in entity_counts.most_common()[-2 * num_rows :]
        ]
        name_filter = is_in("log_file_name", (name for _, name in small_entities))
        filter_overrides = {
            "mart_snopit": is_in(_HASH_KEY, (key for key, _ in small_entities))
        }

        def sample_mart(name: str, mart_df: DataFrame) -> list[Row]:
            rows = mart_df.filter(filter_overrides.get(name, name_filter)).take(
                num_rows
            )
            if len(rows) < num_rows:
                rows = mart_df.take(num_rows)
            logger.info(
                "%s.%s:\n%s", self.schema, name, "\n".join(map(str, rows)) or "no rows"
            )
            return rows

        mart_dfs = self.objects(day)
        samples = run_concurrently(
            self.spark, *(partial(sample_mart, *item) for item in mart_dfs.items())
        )
        return dict(zip(mart_dfs, samples, strict=True))

    def _publish_view(self, name: str, query: str) -> None:
        self.warehouse.define(
            name, f"CREATE OR REPLACE VIEW {self.schema}.{name} AS {query}"
        )

    def _pit_query(self, pit_table: str) -> str:
        join_keys_sql = f"log_file_name, {truncate_to_second('load_ltz')} AS load_ltz"
        # Include the file row index so that even identical rows can be distributed across tasks.
        log_query, copy_query = (
            f"SELECT {join_keys_sql}, {', '.join(columns)}, file_row AS {cte_name}_row FROM {cte_name}"
            for cte_name, columns in [
                ("log", ("log_file_row_id", *NETWORK_PAYLOAD)),
                ("copy", LOGIN_PAYLOAD),
            ]
        )
        pointers_query = (
            f"SELECT {join_keys_sql}, snapshotdate, {_HASH_KEY} FROM {pit_table}"
        )
        join_query = build_many_to_many_join_query(
            self.spark,
            [log_query, copy_query],
            ["log_file_name", "load_ltz"],
            pointers_query,
        )
        return f"{self._logs()} SELECT snapshotdate, {_ENTITY_COLUMNS_SQL}, load_ltz, {_OUTPUT_COLUMNS_SQL} FROM ({join_query})"

    def _logs(self) -> str:
        """Define both logs as CTEs so that every reference in a query reads the same files."""
        select_sql = "SELECT *, _metadata.row_index AS file_row FROM"
        return (
            f"WITH log AS ({select_sql} {self.log}), copy AS ({select_sql} {self.copy})"
        )

    def _snopit_query(self, snopit_table: str) -> str:
        return f"""
            {self._logs()}
            SELECT snapshotdate, {_ENTITY_COLUMNS_SQL}, sequence_number, {_OUTPUT_COLUMNS_SQL}
            FROM (SELECT snapshotdate, {_ENTITY_COLUMNS_SQL}, sequence_number FROM {snopit_table})
            JOIN (
                SELECT {hash_key("log_file_name")} AS {_HASH_KEY}, sequence_number,
                       in_log.log_file_row_id, {_PAYLOAD_COLUMNS_SQL}
                FROM ({self._numbered("log", NETWORK_PAYLOAD)}) AS in_log
                JOIN ({self._numbered("copy", LOGIN_PAYLOAD)}) AS in_copy
                USING (log_file_name, sequence_number)
            ) USING ({_HASH_KEY}, sequence_number)
        """

    def _numbered(self, cte_name: str, payload_columns: tuple[str, ...]) -> str:
        versions_query = f"""
            SELECT log_file_name, {truncate_to_second("load_ltz")} AS load_ltz, log_file_row_id,
                   {", ".join(payload_columns)}
            FROM {cte_name} WHERE log_file_name IS NOT NULL
        """
        *time_order, row_id = load_order = get_load_order()
        slice_by = [*time_order, f"{row_id} DIV {get_min_slice_rows(self.spark)}"]
        versions_df = self.spark.sql(f"{self._logs()} {versions_query}")
        return build_sequence_number_query(
            versions_df,
            versions_query,
            ["log_file_name"],
            [*load_order, *payload_columns],
            slice_by,
        )


def run_mart_sql(spark: SparkSession, schema: str, statement: str) -> DataFrame:
    """Run SQL with ``schema`` as the current schema; Spark resolves table functions only there."""
    with _current_schema_lock:
        previous_schema = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(schema)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_schema)
