"""Command-line interface: ``python -m tidemark <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.periods import RetentionPolicy
from tidemark.plans import (
    journal,
    loads,
    maintenance,
    recovery,
    repairs,
    rolling,
    vault,
)
from tidemark.plans.build import STAGES, Build
from tidemark.plans.cycle import run_cycle
from tidemark.plans.publish import Marts, run_mart_sql
from tidemark.plans.restatement import restate_snapshots
from tidemark.plans.verification import build_verification_report
from tidemark.queries.catalog import QUERIES
from tidemark.queries.common import CALENDAR, format_for_display
from tidemark.session import session_builder
from tidemark.sources import inputs as tables
from tidemark.sources.schemas import PAYLOAD
from tidemark.sources.warehouse import BatchTable, Warehouse, releasing_scratch
from tidemark.streaming import jobs
from tidemark.streaming.feeds import read_parquet_stream

FAMILIES = {"pit": loads.PIT, "snopit": loads.SNOPIT}
ACTIVE_PIT = "pit_active"


@dataclass(frozen=True)
class Commands:
    """Jobs for a persistent warehouse. Each public method is a command and may return a report."""

    warehouse: Warehouse
    inputs: tables.Inputs
    calendar: Calendar
    day: date

    def build(self, stages: Sequence[str] = STAGES, resume: bool = False) -> None:
        """Build the calendar, snapshot tables and marts from scratch, and verify them."""
        Build(self.warehouse, self.inputs, self.calendar, self.day).run(stages, resume)

    def adopt(self) -> None:
        """Import the input folder's daily tables and run journal into the warehouse."""
        for table in loads.adopt(self.warehouse, self.inputs.daily_tables()):
            self.warehouse.relink(table.name)
        self._own(journal.JOURNAL_TABLE)

    def load(self, families: Sequence[str] = tuple(FAMILIES)) -> None:
        """Append the run date's snapshots and refresh the weekly, monthly and current tables."""
        for name in families:
            loads.run_daily_load(
                self.warehouse, FAMILIES[name], self._log(), self.calendar, self.day
            )

    def cycle(self) -> None:
        """Append the inbox to both logs and load the run date; reruns only finish pending work."""
        if loads.read_calendar(self.warehouse) is None:
            loads.store_calendar(self.warehouse, self.calendar)
        for name in tables.LOG_TABLES:
            self._own(name)
        run_cycle(self.warehouse, self.inputs.read("log_inbox"), self.day)

    def restate(self) -> DataFrame:
        """Upsert the inbox into the log and rebuild every snapshot that merges have made stale."""
        families = [
            family
            for family in FAMILIES.values()
            if family.table(self.warehouse).exists()
        ]
        if not families:
            raise ValueError(
                "the warehouse holds no daily table; build or adopt one first"
            )
        inbox_df = self.inputs.read("log_inbox")
        return restate_snapshots(
            self._own("game_logs"), families, inbox_df, self.calendar
        )

    def refresh(
        self,
        families: Sequence[str] = tuple(FAMILIES),
        grains: Sequence[str] = ("weekly", "monthly"),
        rebuild: Sequence[date] = (),
    ) -> None:
        """Backfill missing calendar snapshots up to the run date, and rebuild selected ones."""
        due_dates = [
            day
            for grain in grains
            for day in self.calendar.grains[grain]
            if day <= self.day
        ]
        for name in families:
            maintenance.refresh_snapshots(
                self.warehouse, FAMILIES[name], self._log(), due_dates, rebuild
            )
        self._renew_subsets(families)

    def recover(self) -> DataFrame:
        """Rebuild snapshots that the run journal shows to be partially written or duplicated."""
        runs = journal.read_runs(self.warehouse)
        report = recovery.recover_snapshots(
            self.warehouse, list(FAMILIES.values()), self._log(), runs
        )
        self._renew_subsets(tuple(FAMILIES))
        return report

    def retain(
        self, family: str, daily_days: int = 30, weekly_days: int = 120
    ) -> DataFrame:
        """Apply the retention policy to a daily table, retiring its expired snapshots."""
        policy = RetentionPolicy(daily_days, weekly_days)
        return maintenance.apply_retention(
            FAMILIES[family].table(self.warehouse), policy, self.day
        )

    def retired(self) -> DataFrame:
        """List the folders of expired and replaced rows, which are safe to purge."""
        return maintenance.list_retired_folders(self.warehouse)

    def repair(self, family: str, defect: str) -> None:
        """Repair a daily table's duplicate rows, hash keys, ordinals or file layout."""
        daily_table = FAMILIES[family].table(self.warehouse)
        _REPAIRS[defect](daily_table)
        self._renew_subsets([family])

    def roll(self) -> None:
        """Roll the true PIT forward to the run date from its previous snapshot and newer loads."""
        rolling.roll_forward(
            self.warehouse.snapshots(ACTIVE_PIT), self._log(), self.day
        )

    def correct(self) -> DataFrame:
        """Correct the true PIT for late-arriving records in the inbox."""
        table = self.warehouse.snapshots(ACTIVE_PIT)
        inbox_df = self.inputs.read("log_inbox")
        return rolling.repair_late_arrivals(
            table, inbox_df, Schedule(table.partitions())
        )

    def ingest(self, delivery: str | None = None) -> None:
        """Parse the landed JSON lines into the log; idempotent if the delivery is named."""
        vault.ingest_lines(
            self._own("game_logs"), self.inputs.read("log_lines"), delivery
        )

    def merge(self) -> DataFrame:
        """Upsert the inbox into the log and append its new versions to the login satellite."""
        inbox_df = self.inputs.read("log_inbox")
        vault.append_new_versions(
            self._own("sat_login"), inbox_df, tables.LOGIN_PAYLOAD
        )
        merged_df = vault.merge_delivery(
            self._own("game_logs"), inbox_df, PAYLOAD.names
        )
        return merged_df.groupBy("merge_action").count()

    def key(self) -> None:
        """Update the hub and write the log with hash keys and ordinals."""
        sources = self.inputs.by_name(*tables.LOG_TABLES, *tables.SATELLITE_TABLES)
        vault.load_hub(self.warehouse.batches("hub_account"), sources)
        vault.load_keyed_satellite(
            self.warehouse.batches("sat_log"), self._log(), PAYLOAD.names
        )

    def compact(self) -> None:
        """Write both keyed satellites to sat_<name>_compact, dropping unchanged versions."""
        for satellite in self.inputs.satellites():
            target = self.warehouse.batches(f"sat_{satellite.name}_compact")
            vault.compact_satellite(target, satellite)

    def verify(self) -> DataFrame:
        """Summarise both daily tables and the marts, and list duplicates and gaps."""
        date_dimension = self.calendar.dimension(self.warehouse.spark)
        pit, snopit = self.inputs.daily_tables().values()
        return build_verification_report(
            self.warehouse, date_dimension, pit, snopit, self.inputs.logs()
        )

    def audit(self) -> DataFrame:
        """Record what each snapshot contains and when it was last refreshed."""
        runs = journal.read_runs(self.warehouse)
        return maintenance.audit_refreshes(
            self.warehouse, self.inputs.daily_tables(), runs
        )

    def publish(self, sql: str | None = None) -> DataFrame | None:
        """Publish the marts and the as-of function, then preview each or run a SQL statement."""
        marts = Marts.over_inputs(self.warehouse, self.inputs)
        pit, snopit = (
            self.warehouse.link(self.inputs, name) for name in tables.DAILY_TABLES
        )
        marts.publish(pit, snopit)
        if sql:
            return marts.sql(sql)
        marts.show(self.inputs.read("pit_daily"), self.day)
        return None

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the most recently published marts."""
        return run_mart_sql(
            self.warehouse.spark, self.warehouse.mart_schema(), statement
        )

    def stream(
        self, job: str, files_per_batch: int = 1000, every: str | None = None
    ) -> DataFrame:
        """Process new input files once, or continuously at an interval such as '1 minute'."""
        warehouse = self.warehouse
        spark = self.warehouse.spark

        def read_stream(name: str = "game_logs") -> DataFrame:
            return read_parquet_stream(
                spark, self.inputs.path(name), tables.SCHEMAS[name], files_per_batch
            )

        match job:
            case "pointers":
                stream_job = jobs.append_pointers(warehouse, read_stream(), self.day)
            case "state":
                stream_job = jobs.track_current_state(
                    warehouse, read_stream(), PAYLOAD.names
                )
            case "ordinals":
                stream_job = jobs.assign_ordinals(warehouse, read_stream())
            case "monitor":
                stream_job = jobs.monitor_loads(warehouse, read_stream())
            case "mart":
                stream_job = jobs.maintain_live_mart(
                    warehouse,
                    *tables.build_log_satellites(*map(read_stream, tables.LOG_TABLES)),
                )
            case _:
                satellites = tables.build_keyed_satellites(
                    *map(read_stream, tables.SATELLITE_TABLES)
                )
                stream_job = jobs.track_active_versions(
                    warehouse, satellites, self.calendar.weekly
                )
        return stream_job.follow(every) if every else stream_job.drain()

    def _log(self) -> DataFrame:
        return self.inputs.read("game_logs")

    def _own(self, name: str) -> BatchTable:
        """Return the warehouse's copy of an input table, creating it before the first write."""
        table = self.warehouse.batches(name)
        table.settle()
        if not table.partitions():
            import_table = (
                vault.adopt_log if name in tables.LOG_TABLES else BatchTable.replace
            )
            import_table(
                table, tables.Inputs(self.inputs.spark, self.inputs.folder).read(name)
            )
        self.warehouse.relink(name)
        return table

    def _renew_subsets(self, families: Sequence[str]) -> None:
        for name in families:
            loads.derive_subsets(self.warehouse, FAMILIES[name], self.calendar)


_REPAIRS = {
    "copies": repairs.deduplicate,
    "keys": repairs.rekey,
    "ordinals": repairs.resequence,
    "layout": lambda table: maintenance.write_clustered(table, table.read()),
}
_ARGUMENT_CHOICES = {
    "family": tuple(FAMILIES),
    "families": tuple(FAMILIES),
    "stages": STAGES,
    "grains": ("daily", "weekly", "monthly"),
    "defect": tuple(_REPAIRS),
    "job": ("pointers", "state", "ordinals", "monitor", "mart", "versions"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidemark", description="Point-in-time tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="folder of <table>.parquet inputs"
    )
    common_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the tables to keep"
    )
    warehouse_parser.add_argument(
        "--schema", help="their catalog schema; by default named for the folder"
    )
    warehouse_parser.add_argument(
        "--date", type=date.fromisoformat, help="run date; by default today (UTC)"
    )
    warehouse_parser.add_argument(
        "--calendar-start", type=date.fromisoformat, help="kept for later runs"
    )
    warehouse_parser.add_argument(
        "--calendar-days", type=int, help="kept for later runs"
    )
    for name, method in vars(Commands).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            _add_command(subparsers, method, warehouse_parser, given=1)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query; it changes no table."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="name"
    )
    for function in QUERIES.values():
        _add_command(query_subparsers, function, common_parser, given=2)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = spark or session_builder().getOrCreate()
    options = {name: getattr(args, name) for name in args.parameters}

    with releasing_scratch(spark):
        if args.command == "query":
            result = args.function(spark, args.input, **options)
        else:
            warehouse = Warehouse(spark, args.warehouse, args.schema)
            calendar = _resolve_calendar(
                warehouse, args.calendar_start, args.calendar_days
            )
            run_date = args.date or loads.utc_today()
            commands = Commands(
                warehouse, warehouse.over(args.input), calendar, run_date
            )
            result = args.function(commands, **options)
        if result is not None and args.output:
            format_for_display(result).write.parquet(args.output)
        elif result is not None:
            format_for_display(result).show(truncate=False)


def _resolve_calendar(
    warehouse: Warehouse, start: date | None, days: int | None
) -> Calendar:
    """Return the warehouse's calendar, applying and persisting any command-line overrides."""
    current = loads.read_calendar(warehouse) or CALENDAR
    requested = Calendar(start or current.start, current.days if days is None else days)
    if requested != current:
        loads.store_calendar(warehouse, requested)
    return requested


def _add_command(
    subparsers, function: Callable, parent: argparse.ArgumentParser, given: int
) -> None:
    """Register a subcommand with one argument per function parameter after the first ``given``."""
    summary = inspect.getdoc(function).splitlines()[0]
    command_parser = subparsers.add_parser(
        function.__name__, help=summary, description=summary, parents=[parent]
    )
    parameters = list(inspect.signature(function).parameters.values())[given:]
    command_parser.set_defaults(
        function=function, parameters=[parameter.name for parameter in parameters]
    )
    for parameter in parameters:
        name = parameter.name
        options = dict(_ARGUMENT_OPTIONS_BY_TYPE[parameter.annotation])
        if name in _ARGUMENT_CHOICES:
            options["choices"] = _ARGUMENT_CHOICES[name]
        if parameter.default is not parameter.empty:
            name, options["default"] = f"--{name.replace('_', '-')}", parameter.default
        command_parser.add_argument(name, **options)


_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[date]": {"nargs": "*", "type": date.fromisoformat},
}
