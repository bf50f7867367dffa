"""Top-down forecast of daily revenue per hotel for the coming weeks.

A single hotel's daily revenue is too noisy to estimate trend or weekly seasonality, but the market total
shows both. The total is therefore forecast first, then allocated to hotels by their recent revenue share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
)

from staylake.functions.money import is_finite
from staylake.operators.bookings import filter_not_null
from staylake.scratch import materialize

SHARE_HALF_LIFE_DAYS = 90
TREND_DAYS = 56
TREND_DAMPING = 0.98


def forecast_revenue(
    bookings: DataFrame,
    train_start: date,
    train_end: date,
    horizon: int = 28,
    min_days: int = 20,
) -> DataFrame:
    """Forecast the ``horizon`` days after the training period ``train_start`` to ``train_end`` (inclusive).

    Only hotels with revenue on at least ``min_days`` days of that period are included.
    """
    is_training_row = col("booking_date").between(train_start, train_end) & is_finite(
        col("total")
    )
    daily_revenue = materialize(
        filter_not_null(bookings, "hotel_name")
        .filter(is_training_row)
        .groupBy("hotel_name", datediff(lit(train_end), "booking_date").alias("age"))
        .agg(F.sum("total").alias("total"))
    )

    # Collect one market total per day of the training period, most recent first.
    revenue_by_age = np.zeros((train_end - train_start).days + 1)
    for age, total in daily_revenue.groupBy("age").sum("total").collect():
        revenue_by_age[age] = total
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_DAYS)
    market_weight = float(revenue_by_age @ decay ** np.arange(len(revenue_by_age)))
    market_forecast = forecast_series(revenue_by_age[::-1], horizon)
    forecast_per_weight = (
        market_forecast / market_weight if market_weight > 0 else np.zeros(horizon)
    )

    hotel_weights = daily_revenue.groupBy("hotel_name").agg(
        count("*").alias("days"),
        F.sum(col("total") * F.pow(decay, "age")).alias("weight"),
    )
    forecast_steps = posexplode(lit(forecast_per_weight.tolist())).alias(
        "days_ahead", "per_weight"
    )
    return (
        hotel_weights.filter(col("days") >= min_days)
        .select(
            "hotel_name", greatest("weight", lit(0.0)).alias("weight"), forecast_steps
        )
        .select(
            "hotel_name",
            date_add(lit(train_end + timedelta(days=1)), "days_ahead").alias(
                "forecast_date"
            ),
            (col("weight") * col("per_weight")).alias("forecast"),
        )
    )


def forecast_series(series: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast a daily series using weekly seasonality and a damped trend fitted to recent weeks."""
    num_weeks = len(series) // 7
    weeks = np.maximum(series[len(series) - 7 * num_weeks :], 0).reshape(num_weeks, 7)
    if num_weeks < 2 or not weeks.any():
        return np.full(horizon, max(series.mean(), 0.0))
    seasonality = weeks.mean(axis=0) / weeks.mean()
    recent_means = weeks[-TREND_DAYS // 7 :].mean(axis=1)
    # Day 0 is the last day of the series, and each weekly mean is centred on the middle of its week.
    slope, level = np.polyfit(
        7 * np.arange(1 - len(recent_means), 1) - 3, recent_means, 1
    )
    trend = level + slope * np.cumsum(TREND_DAMPING ** np.arange(1, horizon + 1))
    return np.maximum(trend, 0) * np.resize(seasonality, horizon)
