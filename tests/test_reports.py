"""Tests for the calendar report: parity with a direct mart aggregation, and shuffle volume."""

import pytest

from tests.support import collect_job_metrics
from tests.tables import day, values
from tidemark.functions.keys import hash_key
from tidemark.functions.sql import to_aliased_columns
from tidemark.operators.calendar import Calendar
from tidemark.operators.marts import build_pit_mart
from tidemark.operators.reports import build_calendar_report
from tidemark.queries.common import CALENDAR
from tidemark.session import configured
from tidemark.sources.inputs import build_log_satellites

LOGINS = {"login_count": "user_login"}


@pytest.mark.parametrize(
    ("calendar", "by"),
    [
        (CALENDAR, ["year", "month", "week_of_year", "user_event"]),
        (CALENDAR, ["user_login", "snapshotdate", "ip_address"]),
        (CALENDAR, []),
        (Calendar(day("01-01"), 0), ["month"]),
    ],
)
def test_report_matches_direct_aggregation_with_nulls_duplicates_and_invalid_keys(
    spark, odd, calendar, by
):
    pit, logs = odd.read("pit_daily"), odd.logs()
    date_dim = calendar.dimension(spark).withColumnRenamed("as_of", "snapshotdate")
    count_exprs = to_aliased_columns(
        snapshot_count="count(DISTINCT snapshotdate)",
        record_count="count(*)",
        entity_count="count(DISTINCT dv_hashkey_hub_account)",
        login_count="count(DISTINCT user_login)",
    )
    expected = (
        build_pit_mart(pit, logs)
        .join(date_dim, "snapshotdate")
        .groupBy(*by)
        .agg(*count_exprs)
    )
    report = build_calendar_report(pit, logs, calendar, by, LOGINS)
    assert report.dtypes == expected.dtypes and values(report) == values(expected)


def measure_weekly_report(spark, hash_key_expr):
    """Return job metrics for a report on 1,000 synthetic accounts with a pointer in each of 20 weeks."""
    line_exprs = [
        "string(id % 1000) AS log_file_name",
        "timestamp_seconds(id % 1000) AS load_ltz",
    ]
    snapshot_date_expr = (
        "date_add(DATE '2022-01-02', 7 * int(id DIV 1000)) AS snapshotdate"
    )
    log = spark.range(1_000).selectExpr(*line_exprs, "string(id) AS user_login")
    pointers = spark.range(20_000, numPartitions=20).selectExpr(
        *line_exprs, snapshot_date_expr
    )
    pit = pointers.selectExpr("*", f"{hash_key_expr} AS dv_hashkey_hub_account")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report = build_calendar_report(
            pit, build_log_satellites(log, log), CALENDAR, ["week_of_year"], LOGINS
        )
        return collect_job_metrics(spark, report.collect)


def test_entities_and_logins_are_not_shuffled_once_per_week(spark):
    metrics = measure_weekly_report(spark, "binary(log_file_name)")
    assert 20_000 <= metrics["rows_shuffled"] < 50_000


def test_shuffle_omits_hash_keys_derivable_from_business_keys(spark):
    derivable_key_bytes, mismatched_key_bytes = (
        measure_weekly_report(spark, hash_key(key_expr))["bytes_shuffled"]
        for key_expr in ("log_file_name", "concat(log_file_name, '.old')")
    )
    assert derivable_key_bytes < 0.9 * mismatched_key_bytes
