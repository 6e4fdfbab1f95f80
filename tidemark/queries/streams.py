"""Streaming jobs that replay entire tables as input. Each returns its final output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries.common import CALENDAR, RUN_DATE, format_for_display
from tidemark.sources.inputs import (
    LOG_TABLES,
    SATELLITE_TABLES,
    Inputs,
    build_log_satellites,
    build_keyed_satellites,
)
from tidemark.sources.schemas import PAYLOAD
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import jobs
from tidemark.streaming.feeds import replay_tables


def stream_pit_append(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Incrementally load the PIT snapshot for ``day`` as log rows arrive."""
    feed = replay_tables(Inputs(spark, folder), "game_logs")
    job = jobs.append_pointers(Warehouse(spark), *feed.streams, day)
    return format_for_display(job.drain(feed.state_partitions).drop(*PAYLOAD.names))


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest log row and a running row count for each account."""
    feed = replay_tables(Inputs(spark, folder), "game_logs")
    job = jobs.track_current_state(Warehouse(spark), *feed.streams, PAYLOAD.names)
    return format_for_display(job.drain(feed.state_partitions))


def stream_pit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a Sunday PIT over both satellites, correcting past weeks for backdated versions."""
    feed = replay_tables(Inputs(spark, folder), *SATELLITE_TABLES)
    job = jobs.track_active_versions(
        Warehouse(spark), build_keyed_satellites(*feed.streams), CALENDAR.weekly
    )
    return format_for_display(job.drain(feed.state_partitions))


def stream_sequence_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered versions and assign each new version a permanent ordinal."""
    feed = replay_tables(Inputs(spark, folder), "game_logs")
    job = jobs.assign_ordinals(Warehouse(spark), *feed.streams)
    return format_for_display(job.drain(feed.state_partitions))


def stream_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Join each log row to its matching row in the log copy as both streams arrive."""
    feed = replay_tables(Inputs(spark, folder), *LOG_TABLES)
    job = jobs.maintain_live_mart(
        Warehouse(spark), *build_log_satellites(*feed.streams)
    )
    return format_for_display(job.drain(feed.state_partitions))


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly counts of all rows, rows missing a key, oversized rows and late rows."""
    feed = replay_tables(Inputs(spark, folder), "game_logs")
    job = jobs.monitor_loads(Warehouse(spark), *feed.streams)
    return format_for_display(job.drain(feed.state_partitions))
