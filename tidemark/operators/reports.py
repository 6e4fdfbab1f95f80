"""Business reports over marts and satellite histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import hash_key
from tidemark.functions.sql import (
    literal,
    create_literal_df,
    to_aliased_columns,
    union_by_name,
    struct,
)
from tidemark.functions.times import is_on_or_before_day, to_utc_date
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators.asof import (
    explode_spans,
    union_satellite_versions,
    version_spans,
)
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.operators.mart_sizes import build_weighted_mart
from tidemark.operators.periods import validate_period_count


def build_calendar_report(
    pit: DataFrame,
    logs: Sequence[Satellite],
    calendar: Calendar,
    by: Sequence[str],
    distinct: Mapping[str, str],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Count PIT mart snapshots, rows and entities, grouped ``by`` calendar and payload columns.

    ``distinct`` adds further distinct counts, mapping each output name to a payload column.
    """
    # Hash keys don't compress, so shuffle only those that can't be derived from the business key.
    key = spec.hash_key
    derived_key = hash_key(spec.business_key)
    pointers = (
        pit.filter(calendar.contains("snapshotdate"))
        .select("snapshotdate", key, spec.business_key, spec.load_time)
        .withColumn("_derivable", F.expr(f"{key} <=> {derived_key}"))
        .withColumn(key, F.expr(f"if(_derivable, NULL, {key})"))
    )
    mart = build_weighted_mart(
        pointers, [log.showing(*by, *distinct.values()) for log in logs], spec
    )
    mart = mart.withColumn(key, F.expr(f"if(_derivable, {derived_key}, {key})"))
    date_dim = calendar.dimension(pit.sparkSession).withColumnRenamed(
        "as_of", "snapshotdate"
    )
    return _count_by_period(mart, date_dim, by, {"entity_count": key, **distinct})


def _count_by_period(
    mart: DataFrame, date_dim: DataFrame, by: Sequence[str], distinct: Mapping[str, str]
) -> DataFrame:
    """Compute exact snapshot, row and ``distinct`` counts of a weighted mart, grouped on ``by``.

    A period is a set of dates with the same calendar attributes in ``by``. A plain distinct count
    would shuffle each value once per period; a bitmap of the periods in which the value occurs
    reduces that to once per 64 periods.
    """
    calendar_cols = [name for name in by if name in date_dim.columns]
    group_cols = ["_word", *(name for name in by if name not in calendar_cols)]
    ranked_dates = date_dim.selectExpr(
        "*", f"dense_rank() OVER (ORDER BY {struct(*calendar_cols)}) AS _rank"
    )
    date_dim = ranked_dates.selectExpr(
        "*", "_rank DIV 64 AS _word", "shiftleft(1L, _rank % 64) AS _bit"
    )
    periods = date_dim.select(*calendar_cols, "_word", "_bit").distinct()

    # Explode per distinct count. Only dates map to a single period, so their rows carry the weight.
    distinct_cols = {"snapshot_count": "snapshotdate", **distinct}
    value_exprs = {
        name: f"if(_turn = {i}, {distinct_cols[name]}, NULL)"
        for i, name in enumerate(distinct_cols)
    }
    aggregates = to_aliased_columns(
        snapshot_count="count(snapshot_count)",
        record_count="sum(mart_rows)",
        **{name: f"count({name})" for name in distinct},
    )
    return (
        mart.join(
            F.broadcast(date_dim), "snapshotdate"
        )  # Safe to broadcast: Calendar validates its length.
        .selectExpr("*", f"explode(sequence(0, {len(distinct_cols) - 1})) AS _turn")
        .groupBy(*group_cols, *to_aliased_columns(**value_exprs))
        .agg(
            *to_aliased_columns(
                _seen="bit_or(_bit)", mart_rows="sum(if(_turn = 0, mart_rows, 0))"
            )
        )
        .join(F.broadcast(periods), "_word")
        .filter("(_seen & _bit) != 0")
        .groupBy(*by)
        .agg(*aggregates)
    )


def state_changes(
    satellites: Sequence[Satellite],
    old_date: date,
    new_date: date,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return entities that are 'new' or 'changed' between two dates, with old and new payloads."""
    loaded_by_old_date = is_on_or_before_day(spec.load_time, old_date)
    version_aggs, payload_exprs = {}, []
    for satellite in satellites:
        name = satellite.name
        version_aggs[f"old_{name}"] = f"max(if({loaded_by_old_date}, {name}, NULL))"
        version_aggs[f"new_{name}"] = f"max({name})"
        for column in satellite.payload:
            payload_exprs += [
                f"{prefix}_{name}.{column} AS {prefix}_{column}"
                for prefix in ("old", "new")
            ]
    payload_cols = [column for satellite in satellites for column in satellite.payload]
    is_unchanged = " AND ".join(
        f"old_{column} <=> new_{column}" for column in payload_cols
    )
    return (
        union_satellite_versions(satellites, spec)
        .filter(is_on_or_before_day(spec.load_time, new_date))
        .groupBy(spec.hash_key)
        .agg(
            *to_aliased_columns(
                state_change=f"if(bool_or({loaded_by_old_date}), 'changed', 'new')",
                **version_aggs,
            )
        )
        .selectExpr(spec.hash_key, "state_change", *payload_exprs)
        .filter(f"state_change = 'new' OR NOT ({is_unchanged})")
    )


def compute_state_trend(
    satellite: Satellite, state_col: str, calendar: Calendar, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Count the entities in, entering and leaving each value of ``state_col`` per day.

    Uses a running total of state transitions to avoid exploding entities into one row per day.
    """
    schedule = Schedule([calendar.start - timedelta(1), *calendar.daily])
    state_struct = struct(f"{satellite.name}.{state_col}")
    transitions = (
        version_spans([satellite.showing(state_col)], schedule, spec)
        .selectExpr(
            "slot",
            f"{state_struct} AS entered",
            f"lag({state_struct}) OVER (PARTITION BY {spec.hash_key} ORDER BY slot) AS left_behind",
        )
        .filter("NOT entered <=> left_behind")
        .selectExpr(
            "slot", "stack(2, entered, true, left_behind, false) AS (state, arrives)"
        )
        .filter("state IS NOT NULL")
    )
    window = f"PARTITION BY {state_col} ORDER BY slot"
    running_totals = (
        transitions.groupBy(f"state.{state_col}", "slot")
        .agg(
            *to_aliased_columns(
                arrivals="count_if(arrives)", departures="count_if(NOT arrives)"
            )
        )
        .selectExpr(
            "*",
            f"sum(arrivals - departures) OVER ({window}) AS entity_count",
            f"lead(slot, 1, {len(schedule)}) OVER ({window}) AS next_slot",
        )
    )
    exploded_dates = f"posexplode({schedule.dates_from('slot', until='next_slot')}) AS (days_since, as_of)"
    return (
        running_totals.selectExpr("*", exploded_dates)
        .selectExpr(
            "as_of",
            state_col,
            "entity_count",
            "if(days_since = 0, arrivals, 0) AS entered_count",
            "if(days_since = 0, departures, 0) AS left_count",
        )
        .filter(f"as_of >= {literal(calendar.start)} AND entity_count + left_count > 0")
    )


def build_fiscal_report(
    satellite: Satellite,
    periods: DataFrame,
    distinct_col: str,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Report loaded versions and entities, new entities and closing state per fiscal period.

    ``closing_values`` is the distinct count of ``distinct_col`` over versions active at period end.
    """
    key = spec.hash_key
    periods = validate_period_count(periods)
    period_ends = Schedule.stored_in(periods, "period_end")
    period_days = periods.filter("period_start <= period_end").selectExpr(
        "period_end", "explode(sequence(period_start, period_end)) AS day"
    )
    activity_df = (
        _count_versions_per_day(satellite, period_ends, spec)
        .selectExpr("*", f"day = min(day) OVER (PARTITION BY {key}) AS is_first")
        .join(period_days, "day")
        .groupBy("period_end")
        .agg(
            *to_aliased_columns(
                version_count="sum(versions)",
                loaded_entities=f"count(DISTINCT {key})",
                new_entities="count_if(is_first)",
            )
        )
    )
    spans = version_spans([satellite.showing(distinct_col)], period_ends, spec)
    closing_df = (
        explode_spans(spans, period_ends, f"{satellite.name}.{distinct_col}")
        .groupBy(*to_aliased_columns(period_end="snapshotdate"))
        .agg(
            *to_aliased_columns(
                closing_entities="count(*)",
                closing_values=f"count(DISTINCT {distinct_col})",
            )
        )
    )
    label_aggs = {
        name: f"max({name})"
        for name in ("fiscal_year", "fiscal_quarter", "fiscal_period")
    }
    count_aggs = {
        name: f"coalesce(max({name}), 0)"
        for name in (*activity_df.columns[1:], *closing_df.columns[1:])
    }
    return (
        union_by_name([periods, activity_df, closing_df])
        .groupBy("period_end")
        .agg(*to_aliased_columns(**label_aggs, **count_aggs))
    )


def build_granularity_report(
    satellite: Satellite, calendar: Calendar, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Report an as-of PIT table's row count and its visible and hidden versions at each grain."""
    grains = calendar.grains
    # An entity has one visible version per slot with a load, and a row in every slot from its first.
    stack_args = ", ".join(
        f"'{grain}', {len(dates)}, if({dates.reaches('at')}, {dates.first_slot('at')}, NULL)"
        for grain, dates in grains.items()
    )
    entity_stats = (
        _count_versions_per_day(satellite, calendar.daily, spec)
        .selectExpr(
            "*", f"stack({len(grains)}, {stack_args}) AS (grain, date_count, slot)"
        )
        .groupBy("grain", "date_count", spec.hash_key)
        .agg(
            *to_aliased_columns(
                pointers="date_count - min(slot)",
                visible="size(collect_set(slot))",
                versions="sum(versions)",
            )
        )
    )
    all_grains_df = create_literal_df(
        satellite.rows.sparkSession,
        [(grain, len(schedule)) for grain, schedule in grains.items()],
        grain="string",
        date_count="bigint",
    )
    return (
        union_by_name([all_grains_df, entity_stats])
        .groupBy("grain", "date_count")
        .agg(
            *to_aliased_columns(
                pointer_rows="coalesce(sum(pointers), 0)",
                visible_versions="coalesce(sum(visible), 0)",
                hidden_versions="coalesce(sum(versions - visible), 0)",
            )
        )
    )


def find_restatements(
    log: DataFrame, event_time_col: str, schedule: Schedule, spec: EntitySpec = ACCOUNT
) -> DataFrame:
    """Return the dates and entities whose latest known event was restated by late-arriving data.

    ``event_time_col`` has no time zone and is interpreted as UTC.
    """
    key = spec.business_key
    load_time_col = spec.load_time
    event_day_start = f"timestamp_seconds(unix_date(date({event_time_col})) * 86400L)"
    load_slot = f"if({schedule.reaches(load_time_col)}, {schedule.first_slot(load_time_col)}, {len(schedule)})"
    events_by_date = (
        log.filter(
            f"{key} IS NOT NULL AND {load_time_col} IS NOT NULL AND {schedule.reaches(event_day_start)}"
        )
        .groupBy(
            key,
            *to_aliased_columns(
                slot=f"int({schedule.first_slot(event_day_start)})", load_slot=load_slot
            ),
        )
        .agg(*to_aliased_columns(latest=f"max({event_time_col})", lines="count(*)"))
        .selectExpr(
            "*", f"posexplode({schedule.dates_from('slot')}) AS (later, snapshotdate)"
        )
        .selectExpr("*", "load_slot > slot + later AS late")
    )
    return (
        events_by_date.groupBy("snapshotdate", key)
        .agg(
            *to_aliased_columns(
                known_event_time="max(if(late, NULL, latest))",
                actual_event_time="max(latest)",
                late_rows="sum(if(late, lines, 0))",
            )
        )
        .filter("NOT known_event_time <=> actual_event_time")
    )


def _count_versions_per_day(
    satellite: Satellite, schedule: Schedule, spec: EntitySpec
) -> DataFrame:
    """Count ``versions`` per entity and UTC ``day``, through the last scheduled date.

    ``at`` is the entity's earliest load time on that day.
    """
    return (
        satellite.rows.filter(schedule.reaches(spec.load_time))
        .selectExpr(spec.hash_key, "sequence_number", spec.load_time)
        .distinct()
        .groupBy(spec.hash_key, *to_aliased_columns(day=to_utc_date(spec.load_time)))
        .agg(*to_aliased_columns(versions="count(*)", at=f"min({spec.load_time})"))
    )
