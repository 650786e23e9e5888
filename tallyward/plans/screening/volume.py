"""Daily visit volume forecasting, used to detect missing or duplicate loads."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyward.functions.dates import to_calendar_date
from tallyward.operators.calendars import date_spine, get_date_range
from tallyward.schemas import NF3_VISITS
from tallyward.sources.folders import materialize

HOLDOUT_DAYS = 28

_LEVEL_WEEKS = 8
_COVERAGE = 0.95
# The z-score that gives this coverage when counts vary only by random noise.
_Z_SCORE = 1.96


def forecast_daily_counts(
    events: DataFrame, timestamp_col: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compare daily counts in the trailing holdout period with a forecast from earlier days.

    The forecast is the median of recent weekly means times a day-of-week seasonal factor, which is
    estimated from all pre-holdout days. Medians make it robust to earlier missing or duplicate
    loads. The prediction interval is calibrated to cover 95% of pre-holdout days in a backtest at
    the same forecast horizon.

    Events are scanned once; all later steps process at most one row per calendar day.
    """
    series = materialize(
        _with_weekday_seasonality(
            _build_daily_series(events, timestamp_col, holdout_days)
        )
    )
    recent_means = when(col("weeks_before").between(1, _LEVEL_WEEKS), col("week_mean"))
    history = _with_backtest_error(
        series.filter(col("weeks_before") >= 1), math.ceil(holdout_days / 7)
    )
    level, error_quantile = history.agg(
        median(recent_means), percentile("error", _COVERAGE)
    ).first()
    expected = col("shape") * (level or 0.0)
    margin = max(error_quantile or 0.0, _Z_SCORE) * sqrt(expected)
    forecast = series.filter(col("weeks_before") < 1).select(
        "day",
        "actual",
        F.round(expected, 2).alias("expected"),
        F.round(greatest(expected - margin, lit(0.0)), 2).alias("lower_bound"),
        F.round(expected + margin, 2).alias("upper_bound"),
    )
    return forecast.withColumn(
        "is_anomaly", expr("actual NOT BETWEEN lower_bound AND upper_bound")
    )


def forecast_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily visits for the last four weeks and flag counts outside the prediction interval."""
    forecast = forecast_daily_counts(
        NF3_VISITS.read(spark, data_dir), "visit_timestamp"
    )
    return forecast.withColumnsRenamed(
        {"day": "visit_date", "actual": "actual_visits", "expected": "expected_visits"}
    )


def _build_daily_series(
    events: DataFrame, timestamp_col: str, holdout_days: int
) -> DataFrame:
    """Return a zero-filled ``actual`` count per ``day``, with its ``weeks_before`` offset from the holdout."""
    counts = materialize(
        events.groupBy(to_calendar_date(timestamp_col).alias("day")).agg(
            count("*").alias("actual")
        )
    )
    date_range = get_date_range(counts, "day")
    if date_range is None:
        return counts.withColumn("weeks_before", lit(0))
    start_date, end_date = date_range
    holdout_start = end_date - timedelta(days=holdout_days - 1)
    calendar = date_spine(events.sparkSession, min(start_date, holdout_start), end_date)
    days = calendar.select("day", _weeks_before(holdout_start).alias("weeks_before"))
    return days.join(counts, "day", "left").fillna({"actual": 0})


def _weeks_before(reference_date: date) -> Column:
    return ceil(datediff(lit(reference_date), "day") / 7)


def _with_weekday_seasonality(series: DataFrame) -> DataFrame:
    """Add ``week_mean`` and the seasonal factor ``shape``, the weekday's median ratio to that mean."""
    with_week_mean = series.withColumn(
        "week_mean", avg("actual").over(Window.partitionBy("weeks_before"))
    )
    ratio_to_mean = when(col("weeks_before") >= 1, try_divide("actual", "week_mean"))
    seasonal_factor = median(ratio_to_mean).over(Window.partitionBy(weekday("day")))
    return with_week_mean.withColumn("shape", coalesce(seasonal_factor, lit(1.0)))


def _with_backtest_error(series: DataFrame, horizon_weeks: int) -> DataFrame:
    """Add each day's absolute forecast ``error`` at the given horizon, in Poisson standard deviations."""
    weekday_window = Window.partitionBy(weekday("day")).orderBy("weeks_before")
    lookback_window = weekday_window.rangeBetween(
        horizon_weeks, horizon_weeks + _LEVEL_WEEKS - 1
    )
    expected = col("shape") * percentile("week_mean", 0.5).over(lookback_window)
    return series.withColumn(
        "error", try_divide(F.abs(col("actual") - expected), sqrt(expected))
    )
