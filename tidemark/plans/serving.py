"""Build pointer tables over keyed satellites and benchmark queries that use them."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tidemark.functions.keys import fingerprint
from tidemark.functions.sql import create_literal_df
from tidemark.model import ACCOUNT, EntitySpec, Satellite
from tidemark.operators import asof, layout, marts
from tidemark.operators.calendar import Schedule
from tidemark.sources.warehouse import SnapshotTable, Warehouse


def store_pointers(
    table: SnapshotTable,
    satellites: Sequence[Satellite],
    schedule: Schedule,
    ordinals: bool,
    spec: EntitySpec = ACCOUNT,
) -> None:
    """Replace ``table`` with a PIT over ``satellites``, pointing by sequence number or load time."""
    pointers_df = asof.satellite_pointers(
        satellites, schedule, not ordinals, ordinals, spec
    )
    table.replace(
        layout.repartition_by_date_and_key(pointers_df, len(schedule), spec.hash_key)
    )


def benchmark_access_paths(
    warehouse: Warehouse,
    satellites: Sequence[Satellite],
    queries: Mapping[str, Schedule],
    repeats: int = 1,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Time each query using the 'direct', 'pit' and 'snopit' access paths.

    A query reads the state of all entities on a set of dates. Each result is reduced to a row count
    and a checksum of all its values, which forces full evaluation and lets ``same_answer`` report
    whether it matches the direct result. ``build_seconds`` is the time to build the path's pointer
    table, once for all queries; ``query_seconds`` is the fastest of ``repeats`` runs.
    """
    all_dates = Schedule(day for dates in queries.values() for day in dates)
    pit_table = warehouse.snapshots("timed_pit")
    snopit_table = warehouse.snapshots("timed_snopit")
    build_pointers = partial(
        store_pointers, satellites=satellites, schedule=all_dates, spec=spec
    )
    build_seconds = {
        "direct": 0.0,
        "pit": _time_action(partial(build_pointers, pit_table, ordinals=False))[1],
        "snopit": _time_action(partial(build_pointers, snopit_table, ordinals=True))[1],
    }
    readers = {
        "direct": lambda dates: asof.get_states_as_of(satellites, dates, spec),
        "pit": lambda dates: marts.build_mart_by_load_times(
            pit_table.read(dates), satellites, spec
        ),
        "snopit": lambda dates: marts.build_mart_by_ordinals(
            snopit_table.read(dates), satellites, spec
        ),
    }
    checksum_columns = [
        "snapshotdate",
        spec.hash_key,
        *marts.get_payload_columns(satellites),
    ]
    checksum_expr = f"bit_xor({fingerprint(*checksum_columns)})"

    def time_query(access_path: str, dates: Schedule) -> tuple[Any, float]:
        result_dfs = (
            readers[access_path](dates).selectExpr("count(*)", checksum_expr)
            for _ in range(repeats)
        )
        return min(
            (_time_action(df.first) for df in result_dfs), key=lambda timing: timing[1]
        )

    report_rows = []
    for query_name, dates in queries.items():
        timings = {
            access_path: time_query(access_path, dates) for access_path in readers
        }
        for access_path, (result, seconds) in timings.items():
            matches_direct = result == timings["direct"][0]
            report_rows.append(
                (
                    query_name,
                    access_path,
                    result[0],
                    matches_direct,
                    build_seconds[access_path],
                    seconds,
                )
            )
    return create_literal_df(
        warehouse.spark,
        report_rows,
        question="string",
        access_path="string",
        row_count="bigint",
        same_answer="boolean",
        build_seconds="double",
        query_seconds="double",
    )


def _time_action(action: Callable[[], Any]) -> tuple[Any, float]:
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time
