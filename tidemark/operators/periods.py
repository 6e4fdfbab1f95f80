"""Filter snapshots by date, calendar grain, fiscal period and retention tier."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import is_in, literal, create_literal_df
from tidemark.operators.calendar import Calendar, is_month_end, is_week_end
from tidemark.session import collect_bounded

MAX_FISCAL_PERIODS = 10_000


def filter_by_dates(snapshots_df: DataFrame, dates: Iterable[date | None]) -> DataFrame:
    """Filter to the given snapshot dates, using literals so that scans can prune other dates."""
    return snapshots_df.filter(is_in("snapshotdate", dates))


def filter_by_grain(daily_df: DataFrame, grain: str, calendar: Calendar) -> DataFrame:
    """Return the 'weekly', 'monthly' or 'current' snapshots of a daily table.

    Periods without a snapshot on their last day are omitted. 'current' is the latest date in the
    whole table, even if it falls outside the calendar.
    """
    if grain != "current":
        return filter_by_dates(daily_df, calendar.grains[grain])
    latest_date = daily_df.selectExpr("max(snapshotdate)").first()[0]
    return filter_by_dates(daily_df, [latest_date] if latest_date else [])


def validate_period_count(periods_df: DataFrame) -> DataFrame:
    """Check that a fiscal calendar is small enough to broadcast and return it as literal rows."""
    rows = collect_bounded(periods_df, MAX_FISCAL_PERIODS)
    return create_literal_df(periods_df.sparkSession, rows, **dict(periods_df.dtypes))


def build_monthly_fiscal_periods(date_dim_df: DataFrame, first_month: int) -> DataFrame:
    """Build a fiscal calendar of whole months, labeling each fiscal year by its starting year."""
    if not 1 <= first_month <= 12:
        raise ValueError(f"first_month must be 1 to 12, not {first_month}")
    shifted_date = f"add_months(as_of, {1 - first_month})"
    return date_dim_df.filter("month_lastday = 1").selectExpr(
        "as_of AS period_end",
        "trunc(as_of, 'MONTH') AS period_start",
        f"year({shifted_date}) AS fiscal_year",
        f"quarter({shifted_date}) AS fiscal_quarter",
        f"month({shifted_date}) AS fiscal_period",
    )


def select_fiscal_period_ends(
    snapshots_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Return the snapshots taken on the last day of a fiscal period, labeled with that period."""
    labels_df = validate_period_count(periods_df).selectExpr(
        "period_end AS snapshotdate", "fiscal_year", "fiscal_quarter", "fiscal_period"
    )
    end_dates = [row.snapshotdate for row in labels_df.collect()]
    return filter_by_dates(snapshots_df, end_dates).join(
        F.broadcast(labels_df), "snapshotdate"
    )


@dataclass(frozen=True)
class RetentionPolicy:
    """Retain every day for ``daily_days``, Sundays for ``weekly_days``, month ends indefinitely."""

    daily_days: int = 30
    weekly_days: int = 120

    def tier(self, date_expr: str, today: date) -> str:
        """Return a SQL expression for the retention tier of ``date_expr``, or 'expired'."""
        age_days = f"datediff({literal(today)}, {date_expr})"
        return f"""CASE WHEN {date_expr} IS NULL THEN 'undated'
                        WHEN {age_days} < {self.daily_days} THEN 'daily'
                        WHEN {age_days} < {self.weekly_days} AND {is_week_end(date_expr)} THEN 'weekly'
                        WHEN {is_month_end(date_expr)} THEN 'monthly'
                        ELSE 'expired' END"""
