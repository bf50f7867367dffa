"""Segment guests by booking behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop

from staylake.operators.bookings import filter_valid_stays, filter_not_null
from staylake.operators.prices import filter_valid_prices
from staylake.scratch import ScratchDir

_FEATURE_COLUMNS = ["stays", "mean_nights", "mean_price"]
_SEED = 7


def compute_guest_features(bookings: DataFrame) -> DataFrame:
    """Return each guest's number of stays, mean length of stay and mean price."""
    valid_bookings = filter_not_null(
        filter_valid_prices(filter_valid_stays(bookings)), "user_code"
    )
    return valid_bookings.groupBy("user_code").agg(
        count("*").alias("stays"),
        avg("staying_days").alias("mean_nights"),
        avg("price").alias("mean_price"),
    )


def segment_guests(bookings: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each guest's features and ``segment``, using k-means on the standardised log features."""
    guests, stats = ScratchDir(bookings.sparkSession).keep_measured(
        compute_guest_features(bookings),
        guests=count("*"),
        **{f"{feature}_mean": avg(log(feature)) for feature in _FEATURE_COLUMNS},
        **{
            f"{feature}_spread": stddev_pop(log(feature))
            for feature in _FEATURE_COLUMNS
        },
    )
    if not stats["guests"]:
        return guests.withColumn("segment", lit(0))
    scaled_features = [
        (log(c) - stats[f"{c}_mean"]) / (stats[f"{c}_spread"] or 1.0)
        for c in _FEATURE_COLUMNS
    ]
    features_df = guests.withColumn("point", array_to_vector(array(scaled_features)))
    kmeans = KMeans(
        featuresCol="point", predictionCol="segment", k=num_segments, seed=_SEED
    )
    # Once every centroid moves less than 0.01 standard deviations, cluster assignments barely change.
    return (
        kmeans.setTol(0.01)
        .setMaxIter(100)
        .fit(features_df)
        .transform(features_df)
        .drop("point")
    )
