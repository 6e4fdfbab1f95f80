"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.model import Satellite
from tidemark.sources import schemas

SCHEMAS = {
    "game_logs": schemas.LOG,
    "game_logs_copy": schemas.LOG,
    "log_inbox": schemas.LOG,
    "log_lines": schemas.LANDED_LINES,
    "pit_daily": schemas.PIT,
    "snopit_daily": schemas.SNOPIT,
    "sat_network": schemas.NETWORK_SATELLITE,
    "sat_login": schemas.LOGIN_SATELLITE,
    "as_of_requests": schemas.REQUESTS,
    "snapshot_runs": schemas.RUNS,
    "fiscal_periods": schemas.FISCAL_PERIODS,
}

DAILY_TABLES = ("pit_daily", "snopit_daily")
LOG_TABLES = ("game_logs", "game_logs_copy")
SATELLITE_TABLES = ("sat_network", "sat_login")
NETWORK_PAYLOAD = ("datetime_iso8601", "ip_address")
LOGIN_PAYLOAD = ("user_event", "user_login")


def build_log_satellites(log_df: DataFrame, copy_df: DataFrame) -> list[Satellite]:
    """Build satellites for marts: network payload from the log, login payload from its copy."""
    return [
        Satellite("log", log_df, NETWORK_PAYLOAD),
        Satellite("copy", copy_df, LOGIN_PAYLOAD),
    ]


def build_keyed_satellites(
    network_df: DataFrame, login_df: DataFrame
) -> list[Satellite]:
    """Build the network and login satellites, which store hash keys and sequence numbers."""
    return [
        Satellite("network", network_df, NETWORK_PAYLOAD),
        Satellite("login", login_df, LOGIN_PAYLOAD),
    ]


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input tables under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, avoiding schema inference from file footers."""
        return self.spark.read.schema(SCHEMAS[table].ddl).parquet(self.path(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    def by_name(self, *tables: str) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in tables}

    def daily_tables(self) -> dict[str, DataFrame]:
        return self.by_name(*DAILY_TABLES)

    def logs(self) -> list[Satellite]:
        """Return the log and its copy as satellites without hash keys or sequence numbers."""
        return build_log_satellites(*map(self.read, LOG_TABLES))

    def network(self) -> Satellite:
        return Satellite("network", self.read("sat_network"), NETWORK_PAYLOAD)

    def login(self) -> Satellite:
        return Satellite("login", self.read("sat_login"), LOGIN_PAYLOAD)

    def satellites(self, *columns: str) -> list[Satellite]:
        """Return both keyed satellites, with their payload restricted to ``columns`` if given."""
        satellites = [self.network(), self.login()]
        return (
            [satellite.showing(*columns) for satellite in satellites]
            if columns
            else satellites
        )
