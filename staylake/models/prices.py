"""Predict the expected nightly price by hotel, place and date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, weekday

from staylake.functions.text import plain_form
from staylake.models.rating import RatingModel
from staylake.operators.prices import filter_valid_prices

# Ordered from coarse to fine, so that a hotel with little data falls back on its chain and place.
_FACTORS = (["_month"], ["_weekday"], ["_place"], ["_hotel"], ["_hotel", "_place"])


def _with_factors(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns(
        {
            "_month": month("booking_date"),
            "_weekday": weekday("booking_date"),
            "_place": plain_form("place"),
            "_hotel": plain_form("hotel_name"),
        }
    )


def fit_price_model(bookings: DataFrame) -> RatingModel:
    """Fit on bookings with a valid price. Prices vary little within a hotel, so a few rows are enough."""
    training_df = _with_factors(filter_valid_prices(bookings))
    return RatingModel.fit(
        training_df, col("price"), _FACTORS, half_credible_at=0.5, default=1.0
    )


def predict_prices(model: RatingModel, bookings: DataFrame) -> DataFrame:
    """Add a ``predicted_price``, which is positive even for null or unseen feature values."""
    predictions = model.predict(_with_factors(bookings), "predicted_price")
    return predictions.select(*bookings.columns, "predicted_price")
