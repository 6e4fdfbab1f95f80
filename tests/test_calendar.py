from datetime import date, timedelta

import pytest

from tests.tables import day, values
from tidemark.operators import periods
from tidemark.operators.calendar import Calendar, Schedule, summarize_calendar
from tidemark.queries.common import CALENDAR


def test_half_year_calendar_has_expected_boundaries(spark):
    summary_df = summarize_calendar(CALENDAR.dimension(spark))
    assert values(summary_df) == [(181, day("01-01"), day("06-30"), 6, 26, 26)]


def test_date_dimension_attributes_for_edge_case_dates(spark):
    rows = values(Calendar.between(day("01-01"), date(2024, 12, 31)).dimension(spark))
    assert {
        (date(2022, 1, 1), 2022, 1, "Jan", 1, "6", "Sat", 52, 1, 0, 0, 0),
        (date(2022, 1, 2), 2022, 1, "Jan", 2, "0", "Sun", 52, 2, 0, 1, 0),
        (date(2022, 1, 3), 2022, 1, "Jan", 3, "1", "Mon", 1, 3, 0, 0, 1),
        (date(2022, 1, 31), 2022, 1, "Jan", 31, "1", "Mon", 5, 31, 1, 0, 1),
        (date(2024, 2, 29), 2024, 2, "Feb", 29, "4", "Thu", 9, 60, 1, 0, 0),
        (date(2024, 3, 31), 2024, 3, "Mar", 31, "0", "Sun", 13, 91, 1, 1, 0),
        (date(2024, 12, 30), 2024, 12, "Dec", 30, "1", "Mon", 1, 365, 0, 0, 1),
    } <= set(rows)


def test_schedules_match_date_dimension(spark):
    calendar = Calendar(date(2023, 12, 20), 450)
    dimension_df = calendar.dimension(spark)
    for schedule, flag_column in [
        (calendar.weekly, "week_lastday"),
        (calendar.monthly, "month_lastday"),
    ]:
        assert (
            Schedule.stored_in(dimension_df.filter(f"{flag_column} = 1"), "as_of").dates
            == schedule.dates
        )


@pytest.mark.parametrize(
    "dates",
    [
        [day("03-13")],
        [day("03-12"), day("03-13"), day("03-14")],
        [day("03-01"), day("03-13"), day("03-14"), day("03-20")],
        [date(1969, 12, 31), day("03-13"), day("03-15"), date(9999, 12, 31)],
    ],
    ids=["single", "dense", "sparse", "centuries"],
)
def test_timestamp_maps_to_first_scheduled_date_on_or_after_its_utc_date(spark, dates):
    schedule = Schedule(dates)
    hours_df = spark.range(24 * 30).selectExpr(
        "id",
        "timestamp_seconds(unix_date(DATE '2022-02-25') * 86400 + id * 3600) AS instant",
    )
    slots = values(
        hours_df.filter(schedule.reaches("instant")),
        "id",
        schedule.first_slot("instant"),
    )
    date_by_hour = {
        hour: day("02-25") + timedelta(hour // 24) for hour in range(24 * 30)
    }
    assert slots == [
        (hour, sum(scheduled_date < utc_date for scheduled_date in dates))
        for hour, utc_date in date_by_hour.items()
        if utc_date <= dates[-1]
    ]


def test_calendar_length_is_bounded():
    with pytest.raises(ValueError, match="days"):
        Calendar(day("01-01"), 10**6)


def test_fiscal_months_are_numbered_from_first_month(spark):
    fiscal_df = periods.build_monthly_fiscal_periods(
        CALENDAR.dimension(spark), first_month=4
    )
    assert values(fiscal_df)[2:4] == [
        (day("03-31"), day("03-01"), 2021, 4, 12),
        (day("04-30"), day("04-01"), 2022, 1, 1),
    ]


def test_retention_tiers_change_exactly_at_age_thresholds(spark):
    policy = periods.RetentionPolicy(daily_days=3, weekly_days=14)
    dates = [
        day(text) for text in ("05-31", "06-12", "06-19", "06-23", "06-24", "07-04")
    ]
    tier_expr = policy.tier("snapshotdate", today=day("06-26"))
    tiers = [
        row[1]
        for row in values(Schedule(dates).frame(spark), "snapshotdate", tier_expr)
    ]
    assert tiers == ["monthly", "expired", "weekly", "expired", "daily", "daily"]
