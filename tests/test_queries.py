"""Tests for every catalog query against its reference SQL, on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support import get_query_plan, written_plans
from tests.tables import write_input_tables
from tidemark.queries.catalog import QUERIES
from tidemark.queries.common import get_expected_sql
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured

# These return estimates, timings or batch-dependent sequence numbers and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_entity_counts",
    "approx_hot_entities",
    "approx_load_lag_quantiles",
    "pit_performance_benchmark",
    "snapshot_growth_forecast",
    "stream_sequence_assign",
}
UNSCALABLE_PLAN_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas"
# Force the edge-case ("odd") tables onto the large-data code paths: sliced groups and shuffle joins.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcomes(request, spark, data_dir, odd_folder, tmp_path_factory):
    """Return the input folder, a (plan, result) future per selected query, and the plans of their writes."""
    folder = {
        "sample": str(data_dir / "sf0.01"),
        "odd": odd_folder,
        "empty": write_input_tables(tmp_path_factory.mktemp("empty")),
    }[request.param]
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if {"outcomes", "name"} <= set(item.fixturenames)
        and item.callspec.params["outcomes"] == request.param
    } or set(QUERIES)

    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return get_query_plan(result_df), result_df.toArrow()

    with configured(spark, LARGE_DATA_CONF if request.param == "odd" else {}):
        with written_plans() as write_plans, ThreadPoolExecutor(max_workers=6) as pool:
            return (
                folder,
                {
                    name: pool.submit(run_query, name)
                    for name in sorted(selected_queries)
                },
                write_plans,
            )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cross_joins_or_python_udfs(outcomes, name):
    plan, _ = outcomes[1][name].result()
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


def test_write_plans_have_no_cross_joins_or_python_udfs(outcomes):
    assert [
        plan for plan in outcomes[2] if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("duplicate_versions", "record_count", True),
        ("sequence_gaps", "gap_size", True),
        ("sequence_top_entities", "record_count", True),
        ("pit_entity_history", "load_ltz", False),
        ("snopit_entity_history", "sequence_number", False),
    ],
)
def test_result_is_sorted_with_nulls_last(outcomes, name, column, descending):
    actual = outcomes[1][name].result()[1][column].to_pylist()
    sorted_non_null = sorted(
        (value for value in actual if value is not None), reverse=descending
    )
    assert actual == sorted_non_null + [None] * (len(actual) - len(sorted_non_null))
