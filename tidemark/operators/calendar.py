"""The calendar of possible snapshot dates and the schedules derived from it."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import literal, search_sorted
from tidemark.functions.times import is_on_or_before_day, to_epoch_day, to_utc_epoch_day
from tidemark.session import MAX_COLLECTED_ROWS, collect_bounded

# Schedules spanning up to this many days resolve slots with an array lookup instead of a search.
_MAX_LOOKUP_DAYS = 4_000


def is_week_end(date_expr: str) -> str:
    """Return a SQL predicate for whether a date is a Sunday; weeks run from Monday to Sunday."""
    return f"weekday({date_expr}) = 6"


def is_month_end(date_expr: str) -> str:
    return f"{date_expr} = last_day({date_expr})"


class Schedule:
    """An ascending list of snapshot dates, small enough to inline in a query plan.

    A date's *slot* is its zero-based index in the list.
    """

    def __init__(self, dates: Iterable[date | None]):
        self.dates = sorted(set(dates) - {None})
        if len(self.dates) > MAX_COLLECTED_ROWS:
            raise ValueError(f"a schedule holds at most {MAX_COLLECTED_ROWS} dates")

    @classmethod
    def stored_in(
        cls, snapshots_df: DataFrame, column: str = "snapshotdate"
    ) -> Schedule:
        """Build a schedule from the distinct dates in a table."""
        return cls(
            row[0] for row in collect_bounded(snapshots_df.select(column).distinct())
        )

    def __iter__(self) -> Iterator[date]:
        return iter(self.dates)

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def array(self) -> str:
        """The dates as a SQL array expression."""
        return f"CAST(array({', '.join(map(literal, self.dates))}) AS array<date>)"

    def frame(self, spark: SparkSession, column: str = "snapshotdate") -> DataFrame:
        return spark.sql(f"SELECT explode({self.array}) AS {column}")

    def reaches(self, timestamp_expr: str) -> str:
        """Return a SQL predicate for whether a timestamp falls on or before the last date."""
        return (
            is_on_or_before_day(timestamp_expr, self.dates[-1])
            if self.dates
            else "false"
        )

    def first_slot(self, timestamp_expr: str) -> str:
        """Return a SQL expression for the slot of the first snapshot that includes a timestamp.

        The timestamp must satisfy :meth:`reaches`.
        """
        return self._slot_from(to_utc_epoch_day(timestamp_expr))

    def slot_of(self, date_expr: str) -> str:
        """Return a SQL expression for the slot of a date, which must be in the schedule."""
        return self._slot_from(f"unix_date({date_expr})")

    def dates_from(self, slot: str, until: str | None = None) -> str:
        """Return a SQL array of the dates from ``slot`` to ``until`` (exclusive) or to the end."""
        return f"slice({self.array}, {slot} + 1, {until or len(self)} - {slot})"

    def _slot_from(self, epoch_day_expr: str) -> str:
        epoch_days = [to_epoch_day(snapshot_date) for snapshot_date in self.dates]
        if len(epoch_days) < 2:
            return "0"
        if epoch_days[-1] - epoch_days[0] > _MAX_LOOKUP_DAYS:
            return search_sorted(
                f"{epoch_day_expr} - 1",
                f"array({', '.join(map(str, epoch_days))})",
                len(epoch_days),
            )
        offset = f"greatest({epoch_day_expr} - ({epoch_days[0]}), 0)"
        if epoch_days[-1] - epoch_days[0] == len(epoch_days) - 1:
            return offset
        slots = (
            bisect_left(epoch_days, day)
            for day in range(epoch_days[0], epoch_days[-1] + 1)
        )
        return f"get(array({', '.join(map(str, slots))}), {offset})"


@dataclass(frozen=True)
class Calendar:
    """A range of ``days`` consecutive dates beginning at ``start``."""

    start: date
    days: int

    def __post_init__(self):
        if not 0 <= self.days <= MAX_COLLECTED_ROWS:
            raise ValueError(
                f"a calendar has 0 to {MAX_COLLECTED_ROWS} days, not {self.days}"
            )

    @classmethod
    def between(cls, start: date, end: date) -> Calendar:
        return cls(start, (end - start).days + 1)

    @property
    def end(self) -> date:
        return self.start + timedelta(self.days - 1)

    @property
    def daily(self) -> Schedule:
        return Schedule(self.start + timedelta(offset) for offset in range(self.days))

    @property
    def weekly(self) -> Schedule:
        """The schedule of week-ending dates (Sundays)."""
        return Schedule(day for day in self.daily if day.weekday() == 6)

    @property
    def monthly(self) -> Schedule:
        """The schedule of month-end dates."""
        return Schedule(day for day in self.daily if (day + timedelta(1)).day == 1)

    @property
    def grains(self) -> dict[str, Schedule]:
        return {"daily": self.daily, "weekly": self.weekly, "monthly": self.monthly}

    def contains(self, date_expr: str) -> str:
        return f"{date_expr} BETWEEN {literal(self.start)} AND {literal(self.end)}"

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with ISO week numbers and Sunday as '0'."""
        date_expr = f"date_add({literal(self.start)}, int(id)) AS as_of"
        return _add_date_attributes(
            spark.range(self.days, numPartitions=1).selectExpr(date_expr)
        )


def build_date_dimension(df: DataFrame, date_expr: str) -> DataFrame:
    """Build a date dimension from the minimum to the maximum value of ``date_expr``."""
    date_range_df = df.selectExpr(
        f"sequence(min({date_expr}), max({date_expr})) AS days"
    )
    return _add_date_attributes(date_range_df.selectExpr("explode(days) AS as_of"))


def _add_date_attributes(dates_df: DataFrame) -> DataFrame:
    return dates_df.selectExpr(
        "as_of",
        "smallint(year(as_of)) AS year",
        "smallint(month(as_of)) AS month",
        "monthname(as_of) AS month_name",
        "smallint(dayofmonth(as_of)) AS day_of_month",
        "string(dayofweek(as_of) - 1) AS day_of_week",
        "dayname(as_of) AS day_name",
        "smallint(weekofyear(as_of)) AS week_of_year",
        "smallint(dayofyear(as_of)) AS day_of_year",
        f"smallint({is_month_end('as_of')}) AS month_lastday",
        f"smallint({is_week_end('as_of')}) AS week_lastday",
        "smallint(weekday(as_of) = 0) AS week_firstday",
    )


def summarize_calendar(dimension_df: DataFrame) -> DataFrame:
    """Return one row with a date dimension's date range and period boundary counts."""
    return dimension_df.selectExpr(
        "count(*) AS total_dates",
        "min(as_of) AS start_date",
        "max(as_of) AS end_date",
        "count_if(month_lastday = 1) AS month_end_count",
        "count_if(week_lastday = 1) AS week_end_count",
        "count_if(week_firstday = 1) AS week_start_count",
    )
