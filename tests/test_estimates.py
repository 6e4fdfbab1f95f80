"""Tests that compare sketch estimates with exact counts and forecasts with holdout data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.compare import connect_duckdb
from tests.tables import day, values
from tidemark.operators import forecast, sketches
from tidemark.operators.periods import filter_by_dates
from tidemark.plans.maintenance import store_sketches
from tidemark.queries import history, reports

LAST_OBSERVED_DATE = day("05-31")


@pytest.fixture(params=["sf0.001", "sf0.1", "odd"])
def folder(request, data_dir, odd_folder):
    return odd_folder if request.param == "odd" else str(data_dir / request.param)


def run_reference_sql(folder, query):
    with connect_duckdb(folder) as connection:
        return connection.execute(query).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, folder):
    expected = run_reference_sql(
        folder,
        """
        SELECT grain, coalesce(period, min(snapshotdate)), count(*), count(DISTINCT key),
               count(DISTINCT key || ':' || epoch_us(load_ltz))
        FROM (SELECT *, hex(dv_hashkey_hub_account) AS key,
                     unnest(['day', 'month', 'all']) AS grain,
                     unnest([snapshotdate, date_trunc('month', snapshotdate)::DATE, NULL]) AS period
              FROM pit_daily WHERE snapshotdate IS NOT NULL)
        GROUP BY grain, period ORDER BY ALL
        """,
    )
    estimates = values(reports.approx_entity_counts(spark, folder))
    for estimate, exact in zip(estimates, expected, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_incremental_sketch_refresh_matches_full_build(warehouse, odd):
    pit_df = odd.read("pit_daily")
    partial_df = pit_df.filter(
        "log_file_name = 'hot' OR snapshotdate != DATE '2022-01-16'"
    )
    store_sketches(warehouse, "stored", partial_df)
    refreshed_df = store_sketches(
        warehouse, "stored", filter_by_dates(pit_df, [day("01-16")])
    )
    expected_df = sketches.estimate_distinct_counts(
        sketches.build_snapshot_sketches(pit_df)
    )
    assert values(sketches.estimate_distinct_counts(refreshed_df)) == values(
        expected_df
    )


def test_lag_quantiles_are_within_rank_tolerance(spark, folder):
    expected = run_reference_sql(
        folder,
        """
        SELECT date_trunc('month', load_ltz)::DATE,
               list_sort(list(floor(epoch(load_ltz)) - floor(epoch(datetime_iso8601))))
        FROM game_logs WHERE load_ltz IS NOT NULL AND datetime_iso8601 IS NOT NULL
        GROUP BY ALL ORDER BY 1
        """,
    )
    estimates = values(reports.approx_load_lag_quantiles(spark, folder))
    for estimate, (expected_month, lags) in zip(estimates, expected, strict=True):
        month, count, min_lag, *quantiles, max_lag = estimate
        tolerance = 0.005 * count + 1
        assert (month, count, min_lag, max_lag) == (
            expected_month,
            len(lags),
            lags[0],
            lags[-1],
        )
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_hot_entities(estimates, counts):
    total = sum(counts.values())
    assert {key for key, count in counts.items() if count >= 0.005 * total} <= {
        key for key, _, _ in estimates
    }
    for key, estimate, total_rows in estimates:
        assert total_rows == total and counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total + 1


def test_detects_hot_entities(spark, folder):
    counts = run_reference_sql(
        folder,
        """SELECT lower(hex(dv_hashkey_hub_account)) AS key, count(*) FROM snopit_daily
           WHERE key IS NOT NULL GROUP BY key""",
    )
    assert_hot_entities(
        values(reports.approx_hot_entities(spark, folder)), dict(counts)
    )


def test_detects_hot_entities_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2
                  WHEN id % 300 = 5 THEN -3 ELSE id END"""
    df = spark.range(300_000, numPartitions=3).selectExpr(
        f"binary(string({key_expr})) AS dv_hashkey_hub_account"
    )
    estimates = values(sketches.find_hot_keys(df))
    assert [key for key, _, _ in estimates] == [b"-1", b"-2"]
    assert_hot_entities(
        estimates, dict(values(df.groupBy("dv_hashkey_hub_account").count()))
    )


def assert_valid_forecast(forecast_df, observed_size):
    predicted = [row[-1] for row in values(forecast_df)]
    assert observed_size <= predicted[0] and predicted == sorted(predicted)
    errors = forecast.compute_forecast_errors(forecast_df).first()
    assert errors.predicted_error <= errors.baseline_error + 0.02 * observed_size + 25
    return errors


def test_forecast_reports_actual_sizes_and_error_is_comparable_to_baseline(
    spark, folder
):
    def build_size_expr(offset):
        predicate = f"load_ltz::DATE <= DATE '{LAST_OBSERVED_DATE + timedelta(offset)}'"
        return f"count(*) FILTER ({predicate})"

    size_exprs = ", ".join(map(build_size_expr, [-31, *range(31)]))
    [(april_size, observed_size, *june_sizes)] = run_reference_sql(
        folder, f"SELECT {size_exprs} FROM game_logs"
    )
    forecast_df = reports.snapshot_growth_forecast(spark, folder)
    for offset, (snapshot_date, actual, baseline, _) in enumerate(
        values(forecast_df), start=1
    ):
        assert (snapshot_date, actual) == (
            LAST_OBSERVED_DATE + timedelta(offset),
            june_sizes[offset - 1],
        )
        assert baseline == pytest.approx(
            observed_size + offset * (observed_size - april_size) / 31
        )
    assert_valid_forecast(forecast_df, observed_size)


def create_growing_log(spark, rows_on_day):
    """Create a log from 2022-01-01 (``id`` 0) to 2022-06-30 with ``rows_on_day`` (a SQL expression) rows per day."""
    return spark.range(181).selectExpr(
        "timestamp_seconds((unix_date(DATE '2022-01-01') + id) * 86400) AS load_ltz",
        f"explode(array_repeat(0, int({rows_on_day})))",
    )


@pytest.mark.parametrize(
    "rows_on_day",
    ["10 + 3 * id", "if(id = 140, 20000, 200)", "if(id < 100, 0, 5 * id)"],
    ids=["trend", "burst", "late start"],
)
def test_forecast_outperforms_baseline(spark, rows_on_day):
    log_df = create_growing_log(spark, rows_on_day)
    observed_size = log_df.filter("load_ltz < TIMESTAMP '2022-06-01 00:00:00Z'").count()
    errors = assert_valid_forecast(
        forecast.forecast_sizes(log_df, LAST_OBSERVED_DATE), observed_size
    )
    assert errors.predicted_error < errors.baseline_error / 4


@pytest.mark.parametrize(
    "rows_on_day",
    [
        "if(id < 100, 20, 600)",
        "if(id % 7 = 0, 2000, 0)",
        "least(10 * id, 800)",
        "if(id < 110, 500, 5)",
    ],
    ids=["step up", "weekly loads", "levelling off", "step down"],
)
def test_forecast_does_not_fit_spurious_trend(spark, rows_on_day):
    log_df = create_growing_log(spark, rows_on_day)
    observed_size = log_df.filter("load_ltz < TIMESTAMP '2022-06-01 00:00:00Z'").count()
    assert_valid_forecast(
        forecast.forecast_sizes(log_df, LAST_OBSERVED_DATE), observed_size
    )


def test_forecast_does_not_leak_holdout_data(spark):
    original, perturbed = (
        values(
            forecast.forecast_sizes(
                create_growing_log(spark, rows_on_day), LAST_OBSERVED_DATE
            ),
            "predicted_rows",
        )
        for rows_on_day in ("id", "if(id > 150, 999, id)")
    )
    assert original == perturbed


def test_all_benchmarked_access_paths_return_correct_results(spark, odd_folder):
    timings = history.pit_performance_benchmark(spark, odd_folder).collect()
    mart_df = history.mart_pit_multi_satellite(spark, odd_folder)
    expected_counts = {
        "all_month_ends": mart_df.count(),
        "one_date": filter_by_dates(mart_df, [day("06-30")]).count(),
    }
    assert {(row.question, row.access_path) for row in timings} == {
        (query_name, path)
        for query_name in expected_counts
        for path in ("direct", "pit", "snopit")
    }
    for row in timings:
        assert (
            row.same_answer
            and row.row_count == expected_counts[row.question]
            and row.query_seconds > 0
        )
