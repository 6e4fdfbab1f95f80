"""Tests for the physical plan properties that drive cost at scale: shuffles, pruning and pushdown."""

import re

import pytest

from tests.support import get_query_plan
from tidemark.operators import periods
from tidemark.queries.catalog import QUERIES
from tidemark.queries.common import CALENDAR
from tidemark.session import configured
from tidemark.sources.inputs import Inputs


@pytest.fixture
def plan(spark, data_dir):
    def explain_query(name, mode="formatted"):
        return get_query_plan(QUERIES[name](spark, str(data_dir / "sf0.001")), mode)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield explain_query


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("pit_snapshot", 0),
        ("fiscal_snapshots", 0),
        ("snopit_snapshot", 1),
        ("as_of_direct", 1),
        ("state_changes", 1),
        ("snapshot_delta", 1),
        ("mart_fanout_audit", 1),
        ("pit_as_of", 2),
        ("pit_multi_satellite", 2),
        ("as_of_lookup", 2),
        ("merged_timeline", 2),
        ("sequence_validation", 2),
        ("mart_pit", 3),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert len(re.findall(r"\bExchange ", plan(name, "simple"))) == shuffles


@pytest.mark.parametrize("name", ["pit_as_of", "snopit_as_of", "pit_multi_satellite"])
def test_as_of_pits_prune_payload_columns_and_push_down_load_time_filter(plan, name):
    plan_text = plan(name)
    assert not re.search("ReadSchema: .*(user_|ip_address)", plan_text)
    assert re.search(r"PushedFilters: .*LessThan\(load_ltz", plan_text)


def test_as_of_function_pushes_down_date_filter(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshotdate,2022-01-15\)", plan("mart_as_of")
    )


def test_entity_history_pushes_down_key_filter(plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(dv_hashkey", plan("pit_entity_history")
    )


def test_grain_filter_is_pushed_down_without_a_join(spark, data_dir):
    daily_df = Inputs(spark, str(data_dir / "sf0.001")).read("pit_daily")
    plan_text = get_query_plan(periods.filter_by_grain(daily_df, "monthly", CALENDAR))
    assert (
        re.search(r"PushedFilters: .*In\(snapshotdate", plan_text)
        and "Join" not in plan_text
    )
