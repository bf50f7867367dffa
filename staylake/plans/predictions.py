"""Plans that train models on an extract's earlier bookings, holding out later ones for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staylake.models.cancellations import fit_risk_model, label_bookings, predict_risk
from staylake.models.forecast import forecast_revenue
from staylake.models.prices import fit_price_model, predict_prices
from staylake.models.recommendations import recommend
from staylake.models.segments import segment_guests
from staylake.plans.workspace import split_historical_and_new
from staylake.scratch import materialize
from staylake.sources.scans import read_extract

FORECAST_TRAIN_START = date(2020, 10, 1)
FORECAST_TRAIN_END = date(2021, 10, 3)
HOLDOUT_START = date(2021, 9, 1)


def forecast_hotel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each established hotel's daily revenue for the four weeks after the training period.

    Later bookings are held out, so they can be used to evaluate the forecast. Returns one row per
    hotel and date.
    """
    bookings_df = read_extract(spark, data_dir, "bookings")
    return forecast_revenue(bookings_df, FORECAST_TRAIN_START, FORECAST_TRAIN_END)


def predict_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nightly price from hotel, place and date, to impute and validate new prices.

    Trains on bookings before ``HOLDOUT_START``. Returns the holdout bookings with predicted prices.
    """
    bookings_df = read_extract(spark, data_dir, "bookings")
    booking_date = col("booking_date")
    bookings_df = bookings_df.select(
        "travel_code", "hotel_name", "place", "booking_date", "price"
    )
    model = fit_price_model(bookings_df.filter(booking_date < HOLDOUT_START))
    return predict_prices(model, bookings_df.filter(booking_date >= HOLDOUT_START))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical cancellations and score new bookings, to estimate revenue at risk.

    Returns one row per booking in the new loads, with its cancellation probability (``risk``) and
    whether it was actually cancelled.
    """
    bookings_df, changes_df = (
        read_extract(spark, data_dir, name) for name in ("bookings", "booking_changes")
    )
    historical_df, new_df = split_historical_and_new(
        materialize(label_bookings(bookings_df, changes_df))
    )
    return predict_risk(fit_risk_model(historical_df), new_df).select(
        "travel_code", "cancelled", "risk"
    )


def guest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster guests into five segments by booking frequency, length of stay and price.

    The segments can be used to target offers. Returns one row per guest, with these three features
    and the segment number.
    """
    return segment_guests(read_extract(spark, data_dir, "bookings"))


def recommend_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five hotels that each guest has not booked, based on similar guests' bookings.

    Only bookings before ``HOLDOUT_START`` are used, so later ones can be used for evaluation. Returns
    one row per guest and rank.
    """
    bookings_df = read_extract(spark, data_dir, "bookings")
    return recommend(bookings_df.filter(col("booking_date") < HOLDOUT_START))
