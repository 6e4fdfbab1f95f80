"""Mart queries that join the stored snapshots to the logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marts, summaries
from tidemark.plans.publish import Marts
from tidemark.queries.common import SAMPLE_DATE, format_for_display
from tidemark.sources.inputs import DAILY_TABLES, Inputs
from tidemark.sources.warehouse import Warehouse


def mart_pit(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored pointers to both logs on file name and load time, to the second."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        marts.build_pit_mart(inputs.read("pit_daily"), inputs.logs())
    )


def mart_pit_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT mart with the file name in place of the hash key."""
    inputs = Inputs(spark, folder)
    return marts.build_natural_key_mart(inputs.read("pit_daily"), inputs.logs())


def mart_pit_hashkey(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PIT mart with exactly one row per pointer, with no fan-out or dropped rows."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        marts.build_exact_mart(inputs.read("pit_daily"), inputs.logs())
    )


def mart_snopit(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored ordinals to both logs, using the logs' current row numbering."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        marts.build_snopit_mart(inputs.read("snopit_daily"), inputs.logs())
    )


def mart_preview(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the PIT mart in a deterministic order."""
    inputs = Inputs(spark, folder)
    return format_for_display(
        marts.preview_pit_mart(inputs.read("pit_daily"), inputs.logs(), rows)
    )


def mart_as_of(spark: SparkSession, folder: str, day: date = SAMPLE_DATE) -> DataFrame:
    """Return the log rows in the snapshot for ``day``, using the SQL table function."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    publisher = Marts.over_inputs(warehouse, inputs)
    publisher.publish_as_of_function(warehouse.link(inputs, "pit_daily"))
    return format_for_display(publisher.logs_as_of(day))


def mart_as_of_nearest(
    spark: SparkSession, folder: str, day: date = date(2022, 6, 28)
) -> DataFrame:
    """Return the mart for ``day`` from the latest completed snapshot on or before that date."""
    inputs = Inputs(spark, folder)
    pit_df = inputs.read("pit_daily")
    latest_valid_date = marts.find_latest_valid_snapshot_date(
        pit_df, inputs.read("snapshot_runs"), "pit_daily", day
    )
    return format_for_display(
        marts.build_mart_as_of(pit_df, inputs.logs(), day, latest_valid_date)
    )


def mart_as_of_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mart rows and distinct logins for each request's file and date."""
    inputs = Inputs(spark, folder)
    summary_df = marts.summarize_as_of_requests(
        inputs.read("as_of_requests"),
        inputs.read("pit_daily"),
        inputs.logs(),
        "user_login",
    )
    return format_for_display(
        summary_df.withColumnRenamed("distinct_count", "login_count")
    )


def mart_publish(
    spark: SparkSession, folder: str, day: date = SAMPLE_DATE
) -> DataFrame:
    """Publish both marts and the as-of function, then query them for per-snapshot counts."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    publisher = Marts.over_inputs(warehouse, inputs)
    pit, snopit = (warehouse.link(inputs, name) for name in DAILY_TABLES)
    publisher.publish(pit, snopit)
    publisher.show(inputs.read("pit_daily"), day)
    published_dfs = {
        name: df.withColumnRenamed("as_of", "snapshotdate")
        for name, df in publisher.objects(day).items()
    }
    by_snapshot = summaries.union_with_label(published_dfs, "object_name").groupBy(
        "object_name", "snapshotdate"
    )
    return by_snapshot.agg(*summaries.get_measures(summaries.SIZE_MEASURES))
