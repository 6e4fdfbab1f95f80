"""Point-in-time queries: PITs of active versions, as-of lookups and timelines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import ntz_to_utc_timestamp
from tidemark.operators import asof, marts, timelines
from tidemark.operators.calendar import Schedule
from tidemark.plans import serving
from tidemark.queries.common import CALENDAR, format_for_display
from tidemark.sources.inputs import Inputs
from tidemark.sources.warehouse import Warehouse

_STATE_COLUMNS = ("ip_address", "user_event", "user_login")


def pit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return a pointer to the active log row for each calendar day and account."""
    return format_for_display(
        asof.active_pointers(Inputs(spark, folder).read("game_logs"), CALENDAR.daily)
    )


def snopit_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordinal of the active row in each log per calendar day and account."""
    return format_for_display(
        asof.active_ordinals(Inputs(spark, folder).logs(), CALENDAR.daily)
    )


def pit_multi_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load time of the active version in each satellite per calendar day and entity."""
    satellites = Inputs(spark, folder).satellites()
    return format_for_display(
        asof.satellite_pointers(satellites, CALENDAR.daily, load_times=True)
    )


def link_pit(spark: SparkSession, folder: str) -> DataFrame:
    """Return a pointer to the latest log row for each month end and (file, login) pair."""
    hub_key_columns = {
        "log_file_name": "dv_hashkey_hub_account",
        "user_login": "dv_hashkey_hub_login",
    }
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(
        asof.active_links(log_df, hub_key_columns, CALENDAR.monthly)
    )


def as_of_direct(
    spark: SparkSession, folder: str, day: date = date(2022, 6, 15)
) -> DataFrame:
    """Return each entity's state as of ``day``, read directly from the satellites."""
    states_df = asof.get_states_as_of(
        Inputs(spark, folder).satellites(), Schedule([day])
    )
    return format_for_display(states_df.withColumnRenamed("snapshotdate", "as_of"))


def mart_pit_multi_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end states by joining a stored table of load-time pointers to the satellites."""
    satellites = Inputs(spark, folder).satellites()
    table = Warehouse(spark).snapshots("pit_states")
    serving.store_pointers(table, satellites, CALENDAR.monthly, ordinals=False)
    return format_for_display(marts.build_mart_by_load_times(table.read(), satellites))


def mart_snopit_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Return Sunday states from a stored table of ordinals, without recomputing row numbers."""
    satellites = Inputs(spark, folder).satellites()
    table = Warehouse(spark).snapshots("snopit_states")
    serving.store_pointers(table, satellites, CALENDAR.weekly, ordinals=True)
    return format_for_display(marts.build_mart_by_ordinals(table.read(), satellites))


def pit_performance_benchmark(
    spark: SparkSession, folder: str, repeats: int = 1
) -> DataFrame:
    """Benchmark the same as-of queries run directly, through a PIT and through a SNOPIT."""
    scenarios = {
        "one_date": Schedule([CALENDAR.end]),
        "all_month_ends": CALENDAR.monthly,
    }
    satellites = Inputs(spark, folder).satellites()
    return serving.benchmark_access_paths(
        Warehouse(spark), satellites, scenarios, repeats
    )


def as_of_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the entity's IP address, event and login as of each request's timestamp."""
    inputs = Inputs(spark, folder)
    satellites = inputs.satellites(*_STATE_COLUMNS)
    joined_df = timelines.as_of_join(
        inputs.read("as_of_requests"), "as_of_ltz", satellites
    )
    columns = asof.version_columns(satellites, load_times=True)
    return format_for_display(joined_df.selectExpr("request_id", *columns))


def log_enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each log row with its account's recorded IP address as of the event time."""
    inputs = Inputs(spark, folder)
    log_columns = ("log_file_name", "log_file_row_id", "datetime_iso8601", "ip_address")
    enriched_df = timelines.as_of_join(
        inputs.read("game_logs").selectExpr(*log_columns),
        ntz_to_utc_timestamp("datetime_iso8601"),
        [inputs.network().showing("ip_address")],
    )
    return enriched_df.selectExpr(
        *log_columns,
        "network.sequence_number AS network_sequence",
        "network.ip_address AS recorded_ip_address",
        "ip_address = network.ip_address AS same_address",
    )


def version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each version in the network satellite."""
    return format_for_display(
        timelines.build_version_intervals(Inputs(spark, folder).network())
    )


def merged_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which each entity's IP address, event and login were unchanged."""
    return format_for_display(
        timelines.merged_timeline(Inputs(spark, folder).satellites(*_STATE_COLUMNS))
    )
