"""Reports, estimates and forecasts."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import is_on_or_before_day
from tidemark.operators import forecast, linkage, reports, sketches
from tidemark.plans.maintenance import store_sketches
from tidemark.queries.common import CALENDAR, RUN_DATE, format_for_display
from tidemark.sources.inputs import Inputs
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def calendar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the PIT mart's snapshots, rows, entities and logins by month, week and event type."""
    inputs = Inputs(spark, folder)
    return reports.build_calendar_report(
        inputs.read("pit_daily"),
        inputs.logs(),
        CALENDAR,
        by=["year", "month", "week_of_year", "user_event"],
        distinct={"login_count": "user_login"},
    )


def state_changes(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 3, 31),
    last: date = RUN_DATE,
) -> DataFrame:
    """Find entities that are new or whose IP address, event or login differs between two dates."""
    satellites = Inputs(spark, folder).satellites(
        "ip_address", "user_event", "user_login"
    )
    return format_for_display(reports.state_changes(satellites, first, last))


def state_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count entities by calendar day and latest event, with entries into and exits from each state."""
    return reports.compute_state_trend(
        Inputs(spark, folder).login(), "user_event", CALENDAR
    )


def fiscal_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report login activity per fiscal period, with entity and login counts at period end."""
    inputs = Inputs(spark, folder)
    report_df = reports.build_fiscal_report(
        inputs.login(), inputs.read("fiscal_periods"), "user_login"
    )
    return report_df.withColumnRenamed("closing_values", "closing_logins")


def pit_granularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the cost and coverage of daily, weekly and monthly PITs of the network satellite."""
    return reports.build_granularity_report(Inputs(spark, folder).network(), CALENDAR)


def bitemporal_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find the month-end states that were restated by late-arriving rows."""
    log_df = Inputs(spark, folder).read("game_logs")
    return reports.find_restatements(log_df, "datetime_iso8601", CALENDAR.monthly)


def linked_account_groups(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Find the groups of accounts connected by shared logins as of ``day``."""
    logins_df = (
        Inputs(spark, folder)
        .read("game_logs")
        .filter(is_on_or_before_day("load_ltz", day))
        .selectExpr("log_file_name", "nullif(user_login, '') AS user_login")
    )
    groups_df = linkage.find_linked_groups(
        logins_df, member="log_file_name", shared="user_login"
    )
    return groups_df.withColumnRenamed("group_name", "group_file_name")


def approx_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate entity and version counts per snapshot, per month and overall from stored sketches."""
    pit_df = Inputs(spark, folder).read("pit_daily")
    return sketches.estimate_distinct_counts(
        store_sketches(Warehouse(spark), "pit_sketches", pit_df)
    )


def approx_load_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate event-to-load lag quantiles, which indicate how far back to refresh snapshots."""
    return sketches.estimate_load_lag_quantiles(
        Inputs(spark, folder).read("game_logs"), "datetime_iso8601"
    )


def approx_hot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: entities that account for roughly 0.5% or more of the SNOPIT's rows."""
    return format_for_display(
        sketches.find_hot_keys(Inputs(spark, folder).read("snopit_daily"))
    )


def snapshot_growth_forecast(
    spark: SparkSession, folder: str, day: date = date(2022, 5, 31), horizon: int = 30
) -> DataFrame:
    """Forecast snapshot sizes after ``day`` and return them alongside the actual sizes."""
    forecast_df = forecast.forecast_sizes(
        Inputs(spark, folder).read("game_logs"), day, horizon
    )
    errors = forecast.compute_forecast_errors(forecast_df).first()
    logger.info(
        "mean absolute error on the held-out days: forecast %s, baseline %s", *errors
    )
    return forecast_df
