"""Forecast the size of future full snapshots from log growth."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import geometric_mean

import numpy as np
from pyspark.sql import DataFrame

from tidemark.functions.sql import create_literal_df, to_aliased_columns
from tidemark.functions.times import is_on_or_before_day, to_epoch_day, to_utc_epoch_day
from tidemark.model import ACCOUNT, EntitySpec
from tidemark.operators.calendar import Calendar
from tidemark.session import collect_bounded

# Days more than this many robust standard deviations from the trend are treated as outliers.
_OUTLIER_THRESHOLD_STDDEVS = 4
_MAD_TO_STDDEV = 1.4826
# Holdout lengths in days; each backtest holds out the most recent days of history.
_BACKTEST_DAYS = (10, 20, 30)


def forecast_sizes(
    log_df: DataFrame,
    cutoff_date: date,
    horizon: int = 30,
    half_life: float = 60,
    baseline_days: int = 31,
    spec: EntitySpec = ACCOUNT,
) -> DataFrame:
    """Return actual, baseline and predicted snapshot sizes for ``horizon`` days after the cutoff.

    Spark aggregates the log to one count per day. The baseline extrapolates the mean growth of the
    last ``baseline_days``. A linear trend in daily growth is fitted only on days up to
    ``cutoff_date``, with weights that halve every ``half_life`` days of age. The prediction blends
    the trend and the baseline according to their backtest errors.
    """
    forecast_period = Calendar(cutoff_date + timedelta(1), horizon)
    loaded_df = log_df.filter(is_on_or_before_day(spec.load_time, forecast_period.end))
    by_day = loaded_df.groupBy(
        *to_aliased_columns(day=to_utc_epoch_day(spec.load_time))
    )
    daily_counts = dict(collect_bounded(by_day.count()))
    start_day = (
        min(
            [
                *daily_counts,
                to_epoch_day(cutoff_date) - baseline_days - max(_BACKTEST_DAYS),
            ]
        )
        - 1
    )
    sizes = np.cumsum(
        [
            daily_counts.get(day, 0)
            for day in range(start_day, to_epoch_day(forecast_period.end) + 1)
        ]
    )
    history, actual = np.split(sizes, [len(sizes) - horizon])

    baseline = _forecast_baseline(history, horizon, baseline_days)
    trend_delta = _forecast_trend(history, horizon, half_life) - baseline
    predicted = (
        baseline
        + _estimate_trend_weight(history, baseline_days, half_life) * trend_delta
    )
    predicted = np.maximum.accumulate(np.maximum(predicted, history[-1]))
    return create_literal_df(
        log_df.sparkSession,
        zip(
            forecast_period.daily,
            actual.tolist(),
            baseline.tolist(),
            predicted.tolist(),
        ),
        snapshotdate="date",
        actual_rows="bigint",
        baseline_rows="double",
        predicted_rows="double",
    )


def compute_forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the prediction and the baseline."""
    return forecast_df.selectExpr(
        "avg(abs(predicted_rows - actual_rows)) AS predicted_error",
        "avg(abs(baseline_rows - actual_rows)) AS baseline_error",
    )


def _forecast_baseline(
    sizes: np.ndarray, horizon: int, baseline_days: int
) -> np.ndarray:
    return sizes[-1] + np.arange(1, horizon + 1) * (
        (sizes[-1] - sizes[-1 - baseline_days]) / baseline_days
    )


def _forecast_trend(sizes: np.ndarray, horizon: int, half_life: float) -> np.ndarray:
    """Forecast sizes by extrapolating a linear trend in daily growth, with growth floored at zero.

    A median-based fit gives a robust initial trend, and outliers are clipped to a band around it.
    Weighted least squares on the clipped values then recovers the mean, which medians of count
    data underestimate.
    """
    growth = np.trim_zeros(np.diff(sizes), "f")
    if len(growth) < 2:
        return np.full(horizon, float(sizes[-1]))
    day_offsets = np.arange(1 - len(growth), 1)
    weights = 2.0 ** (day_offsets / half_life)
    lag = min(len(growth) // 2, max(1, round(half_life)))
    slope = _weighted_median(growth[lag:] - growth[:-lag], weights[lag:]) / lag
    robust_fit = slope * day_offsets + _weighted_median(
        growth - slope * day_offsets, weights
    )
    band = _OUTLIER_THRESHOLD_STDDEVS * max(
        _MAD_TO_STDDEV * _weighted_median(abs(growth - robust_fit), weights), 1.0
    )
    coefficients = np.polyfit(
        day_offsets,
        np.clip(growth, robust_fit - band, robust_fit + band),
        1,
        w=np.sqrt(weights),
    )
    return sizes[-1] + np.cumsum(
        np.maximum(np.polyval(coefficients, np.arange(1, horizon + 1)), 0.0)
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _estimate_trend_weight(
    sizes: np.ndarray, baseline_days: int, half_life: float
) -> float:
    """Return the trend's relative reduction in squared error over the baseline, floored at zero.

    Error ratios are combined across backtests with a geometric mean.
    """
    error_ratios = []
    for holdout_days in _BACKTEST_DAYS:
        train, holdout = sizes[:-holdout_days], sizes[-holdout_days:]
        forecasts = _forecast_trend(train, holdout_days, half_life), _forecast_baseline(
            train, holdout_days, baseline_days
        )
        trend_error, baseline_error = (
            abs(forecast - holdout).mean() + 1 for forecast in forecasts
        )
        error_ratios.append((trend_error / baseline_error) ** 2)
    return max(0.0, 1 - geometric_mean(error_ratios))
