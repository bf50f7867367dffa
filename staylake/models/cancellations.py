"""Predict the probability that a booking is cancelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, log2, struct, when

from staylake.functions.money import is_finite
from staylake.functions.text import plain_form
from staylake.models.rating import RatingModel
from staylake.operators.bookings import filter_not_null
from staylake.operators.changes import get_cancelled_codes

_FACTORS = (["_nights"], ["_price_band"], ["_hotel"], ["_hotel", "_place"])

# Stays of a week or longer behave similarly, so they share one bucket.
_LONG_STAY_NIGHTS = 7


def label_bookings(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest record for each travel code, labelled with whether it was ever ``cancelled``."""
    details = struct(
        "load_no", "received_at", "hotel_name", "place", "staying_days", "price"
    )
    first_records = (
        filter_not_null(bookings, "travel_code")
        .groupBy("travel_code")
        .agg(F.min(details).alias("first"))
    )
    cancellations = get_cancelled_codes(changes).withColumn("cancelled", lit(True))
    labelled = first_records.join(cancellations, "travel_code", "left").fillna(
        {"cancelled": False}
    )
    return labelled.select("travel_code", "first.*", "cancelled")


def _with_factors(bookings: DataFrame) -> DataFrame:
    nights = col("staying_days")
    price = col("price")
    return bookings.withColumns(
        {
            "_nights": when(nights > 0, least(nights, lit(_LONG_STAY_NIGHTS))),
            # Log-scale buckets, two per doubling of the price.
            "_price_band": when(is_finite(price), floor(2 * log2(price))),
            "_hotel": plain_form("hotel_name"),
            "_place": plain_form("place"),
        }
    )


def fit_risk_model(labelled: DataFrame) -> RatingModel:
    """Fit on labelled bookings. Cancellations are rare, so a hotel needs many rows to gain credibility."""
    target = col("cancelled").cast("int")
    return RatingModel.fit(
        _with_factors(labelled), target, _FACTORS, half_credible_at=80, default=0.0
    )


def predict_risk(model: RatingModel, bookings: DataFrame) -> DataFrame:
    """Add the cancellation probability as ``risk``, using only each booking's own columns as features."""
    predictions = model.predict(_with_factors(bookings), "risk")
    return predictions.select(*bookings.columns, least("risk", lit(1.0)).alias("risk"))
