"""Data Vault loads for the log, its satellites and the hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import union_by_name
from tidemark.plans import vault
from tidemark.plans.quarantine import get_quarantine_table
from tidemark.queries.common import format_for_display
from tidemark.sources.inputs import LOG_TABLES, LOGIN_PAYLOAD, SATELLITE_TABLES, Inputs
from tidemark.sources.schemas import LOG, PAYLOAD
from tidemark.sources.warehouse import Warehouse


def log_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw JSON lines into the log table; return both loaded and quarantined lines."""
    log_table = Warehouse(spark).batches("game_logs")
    vault.ingest_lines(log_table, Inputs(spark, folder).read("log_lines"))
    loaded_df = log_table.rows().selectExpr("*", "'loaded' AS line_status")
    rejected_df = get_quarantine_table(log_table.warehouse, log_table.name).rows()
    lines_df = union_by_name(
        [loaded_df, rejected_df.withColumnRenamed("reason", "line_status")]
    )
    return format_for_display(lines_df, *LOG.names, "line_status")


def log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the inbox into the log; return the log with each row's merge action."""
    inputs = Inputs(spark, folder)
    log_table = Warehouse(spark).batches("game_logs")
    vault.adopt_log(log_table, inputs.read("game_logs"))
    return format_for_display(
        vault.merge_delivery(log_table, inputs.read("log_inbox"), PAYLOAD.names)
    )


def hub_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the accounts from both logs and both satellites into the hub, and return it."""
    hub = Warehouse(spark).batches("hub_account")
    vault.load_hub(hub, Inputs(spark, folder).by_name(*LOG_TABLES, *SATELLITE_TABLES))
    source_count_expr = "bigint(size(sources)) AS source_count"
    return format_for_display(
        hub.rows().selectExpr("* EXCEPT (sources)", source_count_expr)
    )


def satellite_keyed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into a satellite with hash keys and sequence numbers, and return it."""
    satellite = Warehouse(spark).batches("sat_log")
    vault.load_keyed_satellite(
        satellite, Inputs(spark, folder).read("game_logs"), PAYLOAD.names
    )
    return format_for_display(
        satellite.rows(), "dv_hashkey_hub_account", "sequence_number", *LOG.names
    )


def satellite_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append the inbox's new versions to the login satellite, and return them."""
    inputs = Inputs(spark, folder)
    satellite = Warehouse(spark).batches("sat_login")
    satellite.replace(inputs.read("sat_login"))
    return format_for_display(
        vault.append_new_versions(satellite, inputs.read("log_inbox"), LOGIN_PAYLOAD)
    )


def satellite_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the login satellite by removing unchanged versions, and return it."""
    compacted_table = Warehouse(spark).batches("sat_login")
    vault.compact_satellite(compacted_table, Inputs(spark, folder).login())
    return format_for_display(compacted_table.rows())
