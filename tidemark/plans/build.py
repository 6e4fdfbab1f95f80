"""Full warehouse build from the two source logs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.sql import create_literal_df, to_aliased_columns, union_by_name
from tidemark.model import ACCOUNT
from tidemark.operators import mart_sizes
from tidemark.operators.calendar import Calendar
from tidemark.operators.summaries import union_with_label, get_measures
from tidemark.plans import journal, loads
from tidemark.plans.loads import CALENDAR_TABLE, PIT, SNOPIT, TableFamily
from tidemark.plans.publish import Marts
from tidemark.plans.verification import build_verification_report
from tidemark.session import run_concurrently
from tidemark.sources.inputs import Inputs
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGES = ("calendar", "tables", "load", "subsets", "marts", "verify")


@dataclass(frozen=True)
class Build:
    """Builds ``warehouse`` from the logs in ``inputs``, using the same run date for all stages."""

    warehouse: Warehouse
    inputs: Inputs
    calendar: Calendar
    run_date: date

    def run(self, stages: Collection[str] = STAGES, resume: bool = False) -> None:
        """Run the selected stages in the order defined by ``STAGES``.

        The 'tables' stage truncates both daily tables unless ``resume`` is set. 'load' skips tables
        that already have a partition for the run date. All other stages overwrite their output.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
        steps = {
            "calendar": lambda: loads.store_calendar(self.warehouse, self.calendar),
            "tables": lambda: self._for_both(partial(self._create, keep=resume)),
            "load": lambda: self._for_both(self._load),
            "subsets": lambda: self._for_both(self._derive),
            "marts": self._publish,
            "verify": self._verify,
        }
        for stage in STAGES:
            if stage in stages:
                logger.info("stage %s", stage)
                steps[stage]()

    def object_sizes(self) -> DataFrame:
        """Return row and entity counts for the calendar, the seven snapshot tables and both marts."""
        key = ACCOUNT.hash_key
        tables = [
            family.table(self.warehouse, grain)
            for family in (PIT, SNOPIT)
            for grain in ("daily", *family.grains)
        ]
        dfs_by_name = {table.name: table.read() for table in tables}
        logs = [log.showing() for log in self.inputs.logs()]
        pointers = dfs_by_name["pit_daily"].select(
            key, ACCOUNT.business_key, ACCOUNT.load_time
        )
        dfs_by_name |= {
            CALENDAR_TABLE: self.warehouse.batches(CALENDAR_TABLE).read(),
            "mart_pit": mart_sizes.build_weighted_mart(pointers, logs),
            "mart_snopit": mart_sizes.find_resolvable_ordinals(
                dfs_by_name["snopit_daily"], logs
            ),
        }
        zero_counts_df = create_literal_df(
            self.warehouse.spark,
            [(name, 0) for name in dfs_by_name],
            object_name="string",
            mart_rows="bigint",
        )
        return (
            union_by_name(
                [zero_counts_df, union_with_label(dfs_by_name, "object_name")]
            )
            .groupBy("object_name")
            .agg(
                *to_aliased_columns(record_count="sum(coalesce(mart_rows, 1))"),
                *get_measures(["entity_count"]),
            )
        )

    def _for_both(self, step: Callable[[TableFamily], None]) -> None:
        run_concurrently(
            self.warehouse.spark, partial(step, PIT), partial(step, SNOPIT)
        )

    def _create(self, family: TableFamily, keep: bool) -> None:
        if not (keep and family.table(self.warehouse).exists()):
            loads.reset_daily_table(self.warehouse, family)

    def _load(self, family: TableFamily) -> None:
        daily_table = family.table(self.warehouse)
        if self.run_date not in daily_table.partitions():
            with journal.attempt(self.warehouse, daily_table.name, self.run_date):
                log = self.inputs.read("game_logs")
                loads.append_snapshot(self.warehouse, family, log, self.run_date)

    def _derive(self, family: TableFamily) -> None:
        loads.derive_subsets(self.warehouse, family, self.calendar)

    def _publish(self) -> None:
        pit, snopit = (
            family.table(self.warehouse).qualified_name for family in (PIT, SNOPIT)
        )
        Marts.over_inputs(self.warehouse, self.inputs).publish(pit, snopit)

    def _verify(self) -> None:
        summary = build_verification_report(
            self.warehouse,
            self.warehouse.batches(CALENDAR_TABLE).read(),
            PIT.table(self.warehouse).read(),
            SNOPIT.table(self.warehouse).read(),
            self.inputs.logs(),
        )
        logger.info("verification: %s", summary.first().asDict())
