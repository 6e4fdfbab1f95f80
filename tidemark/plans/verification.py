"""Post-load data quality checks. The input tables are never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.sql import to_aliased_columns
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators import audits, mart_sizes, summaries
from tidemark.operators.calendar import summarize_calendar
from tidemark.operators.joins import lookup_join
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse


def build_verification_report(
    report_warehouse: Warehouse,
    date_dim_df: DataFrame,
    pit_df: DataFrame,
    snopit_df: DataFrame,
    logs: Sequence[Satellite],
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Build a one-row summary of the calendar, both daily tables, both marts and any defects.

    The detailed results can be as large as the input tables, so they are written, sorted, to the
    ``check_*`` tables of ``report_warehouse``: a sample entity's history in each daily table,
    duplicate versions and sequence gaps. Each log is read once.
    """

    def write_check_table(name: str, df: DataFrame) -> DataFrame:
        table = report_warehouse.batches(f"check_{name}")
        table.replace(df)
        return table.rows()

    *_, duplicates_df, gaps_df, sizes_df = run_concurrently(
        report_warehouse.spark,
        lambda: write_check_table(
            "pit_history", summaries.get_entity_history(pit_df, spec=spec)
        ),
        lambda: write_check_table(
            "snopit_history", summaries.get_entity_history(snopit_df, spec=spec)
        ),
        lambda: write_check_table(
            "duplicates", audits.duplicate_versions(pit_df, spec)
        ),
        lambda: write_check_table("gaps", audits.sequence_gaps(snopit_df, spec=spec)),
        lambda: materialize(
            mart_sizes.compute_entity_sizes(pit_df, logs, spec), "sizes"
        ),
    )
    report_df = summaries.combine_summaries(
        [
            summarize_calendar(date_dim_df),
            sizes_df.selectExpr(
                f"nvl(sum({logs[0].name}_rows), 0) AS source_count",
                "nvl(sum(mart_rows), 0) AS pit_mart_count",
            ),
            summaries.summarize_with_prefix(pit_df, "pit", spec),
            _summarize_snopit(snopit_df, sizes_df, logs, spec),
            duplicates_df.selectExpr("count(*) AS duplicate_groups"),
            gaps_df.selectExpr("count(*) AS gap_count"),
        ]
    )
    check_columns = [
        "pit_mart_count",
        "snopit_mart_count",
        "duplicate_groups",
        "gap_count",
    ]
    return report_df.select(
        *(name for name in report_df.columns if name not in check_columns),
        *check_columns,
    )


def _summarize_snopit(
    snopit_df: DataFrame,
    sizes_df: DataFrame,
    logs: Sequence[Satellite],
    spec: EntitySpec,
) -> DataFrame:
    """Summarize the SNOPIT and its mart size, pre-aggregating to look up each ordinal once."""
    ordinal_stats_df = snopit_df.groupBy(spec.hash_key, "sequence_number").agg(
        *summaries.get_measures(["record_count", *summaries.DATE_RANGE_MEASURES], spec)
    )
    exists_in_all_logs = " AND ".join(
        f"sequence_number BETWEEN 1 AND {log.name}_rows" for log in logs
    )
    aggregations = to_aliased_columns(
        snopit_record_count="nvl(sum(record_count), 0)",
        snopit_entity_count=f"count(DISTINCT {spec.hash_key})",
        min_sequence="min(sequence_number)",
        max_sequence="max(sequence_number)",
        snopit_snapshot_date="min(snapshot_date)",
        snopit_latest_date="max(latest_date)",
        snopit_mart_count=f"nvl(sum(if({exists_in_all_logs}, record_count, 0)), 0)",
    )
    return lookup_join(ordinal_stats_df, sizes_df, [spec.hash_key], "left").agg(
        *aggregations
    )
