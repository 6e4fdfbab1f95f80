"""Build and load full snapshots, and derive coarser-grained tables from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import union_by_name
from tidemark.functions.times import to_utc_date
from tidemark.operators import layout, periods, snapshots, summaries
from tidemark.operators.calendar import (
    Calendar,
    build_date_dimension,
    summarize_calendar,
)
from tidemark.plans import loads
from tidemark.plans.build import Build
from tidemark.plans.maintenance import refresh_snapshots
from tidemark.queries.common import CALENDAR, RUN_DATE, format_for_display
from tidemark.sources import schemas
from tidemark.sources.inputs import Inputs
from tidemark.sources.warehouse import Warehouse

_HASH_KEY = "dv_hashkey_hub_account"
_POINTER_COLUMNS = ("log_file_name", "log_file_row_id", "load_ltz")
_FISCAL_LABEL_COLUMNS = ("fiscal_year", "fiscal_quarter", "fiscal_period")


def calendar_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension covering all load and snapshot dates, so joins to it drop no dates."""
    inputs = Inputs(spark, folder)
    load_dates_df = inputs.read("game_logs").selectExpr(
        f"{to_utc_date('load_ltz')} AS snapshotdate"
    )
    return build_date_dimension(
        union_by_name([load_dates_df, *inputs.daily_tables().values()]), "snapshotdate"
    )


def calendar_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the date dimension's range, month ends, week ends and week starts."""
    return summarize_calendar(calendar_dim(spark, folder))


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log row with its account's hash key."""
    return format_for_display(
        snapshots.with_hash_key(Inputs(spark, folder).read("game_logs"))
    )


def version_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log row with its hash key and its ordinal within the account."""
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(
        snapshots.build_keyed_versions(log_df, schemas.PAYLOAD.names)
    )


def pit_snapshot(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Build a snapshot dated ``day`` in the daily PIT schema, with one pointer per log row."""
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(schemas.PIT.conform(snapshots.snapshot(log_df, day)))


def snopit_snapshot(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Build a snapshot dated ``day`` in the daily SNOPIT schema, one numbered pointer per log row."""
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(
        schemas.SNOPIT.conform(snapshots.snapshot(log_df, day, numbered=True))
    )


def pit_daily_load(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Run the daily PIT load on the stored history and return counts per table and snapshot."""
    return _load_and_summarize(Inputs(spark, folder), loads.PIT, day, ["last_load_ltz"])


def snopit_daily_load(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Run the daily SNOPIT load on the stored history and return counts per table and snapshot."""
    return _load_and_summarize(
        Inputs(spark, folder), loads.SNOPIT, day, summaries.ORDINAL_RANGE_MEASURES
    )


def pit_slim_build(
    spark: SparkSession, folder: str, day: date = date(2022, 6, 19)
) -> DataFrame:
    """Build daily and weekly PITs without row IDs or payload, and return the daily table."""
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(
        loads.rebuild_family(
            Warehouse(spark), loads.SLIM_PIT, log_df, CALENDAR, day
        ).read()
    )


def snopit_slim_build(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Build and return a SNOPIT without row IDs or payload."""
    log_df = Inputs(spark, folder).read("game_logs")
    return format_for_display(
        loads.rebuild_family(
            Warehouse(spark), loads.SLIM_SNOPIT, log_df, CALENDAR, day
        ).read()
    )


def full_build(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Build the warehouse and marts from scratch, verify them and return counts per object."""
    build = Build(Warehouse(spark), Inputs(spark, folder), CALENDAR, day)
    build.run()
    return build.object_sizes()


def snopit_backfill(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 6, 1),
    last: date = date(2022, 6, 5),
) -> DataFrame:
    """Backfill the SNOPIT snapshots for missed runs from ``first`` to ``last``."""
    warehouse = Warehouse(spark)
    log_df = Inputs(spark, folder).read("game_logs")
    refresh_snapshots(
        warehouse, loads.SNOPIT, log_df, Calendar.between(first, last).daily
    )
    backfilled_df = loads.SNOPIT.table(warehouse).read()
    return format_for_display(
        backfilled_df, "snapshotdate", _HASH_KEY, "sequence_number", *_POINTER_COLUMNS
    )


def pit_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily PIT's Sunday snapshots within the calendar."""
    return _materialize_subset(Inputs(spark, folder), "pit", "weekly")


def pit_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily PIT's month-end snapshots within the calendar."""
    return _materialize_subset(Inputs(spark, folder), "pit", "monthly")


def pit_current(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily PIT's latest snapshot."""
    return _materialize_subset(Inputs(spark, folder), "pit", "current")


def snopit_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily SNOPIT's Sunday snapshots within the calendar."""
    return _materialize_subset(Inputs(spark, folder), "snopit", "weekly")


def snopit_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily SNOPIT's month-end snapshots within the calendar."""
    return _materialize_subset(Inputs(spark, folder), "snopit", "monthly")


def snopit_current(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return the daily SNOPIT's latest snapshot."""
    return _materialize_subset(Inputs(spark, folder), "snopit", "current")


def fiscal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT snapshots taken at fiscal period ends, labeled with their period."""
    inputs = Inputs(spark, folder)
    period_end_df = periods.select_fiscal_period_ends(
        inputs.read("pit_daily"), inputs.read("fiscal_periods")
    )
    return format_for_display(
        period_end_df,
        *_FISCAL_LABEL_COLUMNS,
        "snapshotdate",
        _HASH_KEY,
        *_POINTER_COLUMNS,
    )


def fiscal_month_snapshots(
    spark: SparkSession, folder: str, first_month: int = 4
) -> DataFrame:
    """Label the calendar's month-end PIT snapshots for a fiscal year starting in ``first_month``."""
    fiscal_months_df = periods.build_monthly_fiscal_periods(
        CALENDAR.dimension(spark), first_month
    )
    period_end_df = periods.select_fiscal_period_ends(
        Inputs(spark, folder).read("pit_daily"), fiscal_months_df
    )
    return format_for_display(
        period_end_df,
        *_FISCAL_LABEL_COLUMNS,
        "snapshotdate",
        _HASH_KEY,
        *_POINTER_COLUMNS,
    )


def _load_and_summarize(
    inputs: Inputs, family: loads.TableFamily, day: date, extra_measures: Sequence[str]
) -> DataFrame:
    warehouse = Warehouse(inputs.spark)
    loads.adopt(warehouse, inputs.by_name(family.table(warehouse).name))
    loads.run_daily_load(warehouse, family, inputs.read("game_logs"), CALENDAR, day)
    dfs_by_grain = {
        grain: family.table(warehouse, grain).read()
        for grain in ("daily", *family.grains)
    }
    by_snapshot = summaries.union_with_label(dfs_by_grain, "grain").groupBy(
        "grain", "snapshotdate"
    )
    return format_for_display(
        by_snapshot.agg(
            *summaries.get_measures([*summaries.SIZE_MEASURES, *extra_measures])
        )
    )


def _materialize_subset(inputs: Inputs, family: str, grain: str) -> DataFrame:
    table = Warehouse(inputs.spark).snapshots(f"{family}_{grain}")
    subset_df = periods.filter_by_grain(inputs.read(f"{family}_daily"), grain, CALENDAR)
    table.replace(
        subset_df if grain == "current" else layout.repartition_by_date(subset_df)
    )
    return format_for_display(table.read())
