"""Tests for snapshot, mart and audit semantics on a log small enough to verify by hand."""

from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tests.tables import SMALL_LOG, utc_timestamp, day, frame, md5, values
from tidemark import EntitySpec
from tidemark.functions.keys import link_hash_key
from tidemark.operators import (
    asof,
    audits,
    marts,
    periods,
    reconcile,
    snapshots,
    summaries,
)
from tidemark.operators.calendar import Calendar, Schedule
from tidemark.queries.common import CALENDAR
from tidemark.sources.inputs import build_log_satellites
from tidemark.sources.schemas import LOG, PIT, SNOPIT

SUNDAY = day("01-16")


@pytest.fixture
def pit(small_log):
    return snapshots.snapshot(small_log, SUNDAY)


@pytest.fixture
def snopit(small_log):
    return snapshots.snapshot(small_log, SUNDAY, numbered=True)


@pytest.fixture
def logs(small_log):
    return build_log_satellites(small_log, small_log)


def test_snapshot_has_pointer_for_every_log_row(pit):
    assert values(summaries.summarize_snapshots(pit)) == [(7, 3, SUNDAY, SUNDAY)]
    hash_keys = dict(values(pit, "log_file_name", "lower(hex(dv_hashkey_hub_account))"))
    assert hash_keys["a.json"] == "e5ddac5ced73edd7bfed38b88716496e"
    assert hash_keys[None] is None


def test_sequence_number_breaks_ties_by_row_id(snopit):
    assert snopit.filter("sequence_number != log_file_row_id").isEmpty()


@pytest.mark.parametrize(
    ("grain", "rows"), [("weekly", 7), ("monthly", 0), ("current", 7)]
)
def test_grain_filter_keeps_or_drops_whole_snapshots(pit, grain, rows):
    assert periods.filter_by_grain(pit, grain, CALENDAR).count() == rows


def test_pit_mart_fans_out_rows_loaded_in_same_second(pit, logs):
    counts_by_file = marts.build_pit_mart(pit, logs).groupBy("log_file_name").count()
    assert values(counts_by_file) == [("a.json", 2**3 + 1), ("b.json", 2)]


def test_exact_mart_has_one_row_per_pointer(pit, logs):
    match_counts = (
        marts.build_exact_mart(pit, logs).groupBy("in_log", "in_copy").count()
    )
    assert values(match_counts) == [(False, False, 2), (True, True, 5)]


def test_mart_is_empty_for_date_without_snapshot(pit, logs):
    assert marts.build_mart_as_of(pit, logs, SUNDAY, SUNDAY).count() == 11
    assert marts.build_mart_as_of(pit, logs, day("01-15"), day("01-15")).isEmpty()


def test_snopit_mart_keeps_null_timestamps_and_drops_null_business_keys(snopit, logs):
    counts_by_file = (
        marts.build_snopit_mart(snopit, logs).groupBy("log_file_name").count()
    )
    assert values(counts_by_file) == [("a.json", 3), ("b.json", 2), ("c.json", 1)]


def test_backdated_row_causes_ordinal_drift(spark, snopit):
    updated_log = frame(spark, LOG, [*SMALL_LOG, ("a.json", 4, utc_timestamp("01-13"))])
    mart = marts.build_snopit_mart(
        snopit, build_log_satellites(updated_log, updated_log)
    ).filter("log_file_name = 'a.json'")
    assert values(mart, "sequence_number", "log_file_row_id") == [
        (1, 4),
        (2, 1),
        (3, 2),
    ]
    assert values(audits.check_ordinal_drift(snopit, updated_log)) == [
        (SUNDAY, 7, 3, 3, 1)
    ]


def test_active_pointers_use_utc_day_boundaries(small_log):
    active = asof.active_pointers(
        small_log, Calendar.between(day("01-13"), SUNDAY).daily
    )
    assert values(active, "day(snapshotdate)", "log_file_name", "log_file_row_id") == [
        (14, "a.json", 2),
        (15, "a.json", 2),
        (15, "b.json", 1),
        (16, "a.json", 3),
        (16, "b.json", 2),
    ]


def test_second_snapshot_duplicates_every_version_but_adds_no_ambiguity(small_log, pit):
    combined_pit = pit.unionByName(snapshots.snapshot(small_log, day("01-31")))
    assert values(audits.duplicate_versions(pit)) == [
        (md5("a.json"), utc_timestamp("01-14 08:00"), 2)
    ]
    assert audits.duplicate_versions(combined_pit).count() == 6
    assert (
        values(audits.find_ambiguous_pointers(combined_pit), "cause") == [("tied",)] * 2
    )


@pytest.mark.parametrize(
    ("first", "second", "overall", "per_snapshot"),
    [
        ([1, 2, 5], [], [(2, 5, 3)], [(2, 5, 3)]),
        ([2, 3], [], [], []),
        ([1, 1, 2], [], [], []),
        ([1, 3], [1, 2, 3], [], [(1, 3, 2)]),
    ],
)
def test_finds_sequence_gaps_overall_and_per_snapshot(
    spark, first, second, overall, per_snapshot
):
    rows = [
        {"sequence_number": ordinal, "snapshotdate": snapshot_date}
        for snapshot_date, ordinals in [(SUNDAY, first), (day("01-31"), second)]
        for ordinal in ordinals
    ]
    df = frame(spark, SNOPIT, rows)
    gap_columns = ("gap_before", "gap_after", "gap_size")
    assert values(audits.sequence_gaps(df), *gap_columns) == overall
    assert (
        values(audits.sequence_gaps(df, per_snapshot=True), *gap_columns)
        == per_snapshot
    )


def test_entity_history_returns_versions_in_sequence_order(snopit):
    history = summaries.get_entity_history(snopit, md5("a.json"))
    assert [row.sequence_number for row in history.collect()] == [1, 2, 3]


def test_link_hash_keys_do_not_collide_on_ambiguous_concatenation(spark):
    pairs = spark.sql(
        "VALUES ('ab', 'c'), ('a', 'bc'), ('abc', ''), ('abc', NULL), (NULL, 'abc'), ('abc', '-'),"
        " ('1:a', ''), ('', '1:a') AS pairs(left_key, right_key)"
    )
    assert (
        len(set(values(pairs, link_hash_key("left_key", "right_key")))) == pairs.count()
    )


def test_change_feed_replay_reconstructs_every_snapshot_in_long_history(spark):
    dates = Calendar(day("01-01"), 130).daily.dates
    row_ids_by_date = {
        snapshot_date: {0}
        | {row_id for row_id in (1, 2, 3, 61, 62, 63, 124) if index // row_id % 2}
        for index, snapshot_date in enumerate(dates)
    }
    rows = [
        {"snapshotdate": d, "log_file_row_id": row_id}
        for d in dates
        for row_id in row_ids_by_date[d]
    ]
    change_feed = reconcile.build_change_feed(frame(spark, PIT, rows))
    changes = values(change_feed, "snapshotdate", "log_file_row_id", "pointer_change")
    current_row_ids = set(row_ids_by_date[dates[0]])
    for snapshot_date in dates[1:]:
        for _, row_id, change_type in (
            change for change in changes if change[0] == snapshot_date
        ):
            assert (row_id in current_row_ids) == (change_type == "removed")
            current_row_ids ^= {row_id}
        assert current_row_ids == row_ids_by_date[snapshot_date]


def test_operators_support_custom_column_names(spark, data_dir):
    dataset_dir = data_dir / "sf0.001"
    customer_spec = EntitySpec("o_custkey", "customer_hash", "ordered_at", "o_orderkey")
    orders = spark.read.parquet(str(dataset_dir / "orders.parquet")).selectExpr(
        "*", "timestamp_seconds(unix_date(date(o_orderdate)) * 86400L) AS ordered_at"
    )
    year_ends = Schedule(date(year, 12, 31) for year in range(1995, 2002))
    active = asof.active_pointers(orders, year_ends, customer_spec).drop("ordered_at")
    expected_sql = f"""
        SELECT make_date(range, 12, 31) AS snapshotdate,
               unhex(md5(o_custkey::VARCHAR)) AS customer_hash, o_custkey,
               last(o_orderkey ORDER BY o_orderdate, o_orderkey) AS o_orderkey
        FROM range(1995, 2002) JOIN '{dataset_dir}/orders.parquet' ON year(o_orderdate) <= range
        GROUP BY ALL
    """
    assert_matches_sql(active.toArrow(), expected_sql, str(dataset_dir))
