"""Tests for snapshot audits: reported counts and distribution of work across tasks."""

import re

import pytest

from tests.support import get_query_plan
from tests.tables import utc_timestamp, day, values
from tidemark.functions.sql import literal
from tidemark.operators.audits import check_pointer_consistency
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured


@pytest.mark.parametrize("files", [1_000, 4_000])
def test_pointers_per_task_stay_bounded_as_table_grows(spark, files):
    def create_versions_df(offset_expr):
        load_ts_expr = f"timestampadd(SECOND, {offset_expr}, {literal(utc_timestamp('01-15'))}) AS load_ltz"
        return spark.range(10 * files).selectExpr(
            "string(id DIV 10) AS log_file_name", load_ts_expr
        )

    # In every ten files, one has pointers a day in the future and one has a wrong last-version timestamp.
    offset_expr = (
        "CASE WHEN id % 100 < 10 THEN 86400 WHEN id % 100 = 19 THEN -1 ELSE id % 10 END"
    )
    pit_df = create_versions_df(offset_expr).selectExpr(
        "*", f"{literal(day('01-15'))} AS snapshotdate"
    )
    settings = {MIN_SLICE_ROWS_SETTING: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    with configured(spark, settings):
        audit_df = check_pointer_consistency(pit_df, create_versions_df("id % 10"))
        partition_counts = re.findall(
            r"hashpartitioning\([^)]*load_ltz[^)]*, (\d+)\)", get_query_plan(audit_df)
        )
        files_per_defect = files // 10
        assert values(audit_df) == [
            (
                day("01-15"),
                files,
                files_per_defect,
                files_per_defect,
                files_per_defect,
                2 * files_per_defect,
            )
        ]
    assert 10 * files / max(map(int, partition_counts)) <= 1_000
