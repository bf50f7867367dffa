"""Test sketch estimates against exact results and models against held-out bookings."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from staylake.jobs.summaries import extend_guest_sketches
from staylake.models.forecast import forecast_revenue, forecast_series
from staylake.models.rating import RatingModel
from staylake.models.recommendations import recommend
from staylake.models.segments import segment_guests
from staylake.operators.sketches import estimate_monthly_guests
from staylake.plans import guests, predictions, revenue, streams
from tests.extracts import (
    NAN,
    booking,
    change,
    generate_edge_case_tables,
    write_extract,
)
from tests.helpers import assert_same_rows, collect_multiset, bookings, run_sql


@pytest.fixture(params=["odd_extract", "medium_extract"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_metrics(spark, plan, data_dir, sql):
    """Run ``sql`` over the extract and the plan's output (``result``) and return its single row."""
    [row] = run_sql(data_dir, sql, result=plan(spark, data_dir).toArrow()).to_pylist()
    return row


def test_monthly_guest_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        WITH exact AS (
            SELECT place, date_trunc('month', booking_date) AS month_start, count(*) AS n,
                   count(DISTINCT user_code) AS truth
            FROM bookings WHERE user_code IS NOT NULL AND booking_date IS NOT NULL GROUP BY ALL)
        SELECT bool_and(coalesce(n = row_count AND abs(guests - truth) <= greatest(0.05 * truth, 2),
                                 false)) AS close
        FROM exact e FULL JOIN result r
            ON e.place IS NOT DISTINCT FROM r.place AND e.month_start = r.month_start"""
    assert query_metrics(spark, guests.approx_monthly_guests, data_dir, sql)["close"]


def test_sketches_stay_small_and_count_returning_guests_once(spark, folder):
    sketches = folder("sketches", "month_key")
    for load_no, first_user_code in ((0, 0), (1, 50_000), (1, 50_000)):
        guests_df = spark.range(first_user_code, first_user_code + 100_000).toDF(
            "user_code"
        )
        stays_df = guests_df.withColumns(
            {"place": lit("Ilha"), "booking_date": lit(date(2021, 1, 5))}
        )
        extend_guest_sketches(sketches, stays_df.withColumn("load_no", lit(load_no)))
    [monthly_row] = estimate_monthly_guests(sketches.read()).collect()
    assert (monthly_row.row_count, monthly_row.guests) == (
        200_000,
        pytest.approx(150_000, rel=0.03),
    )
    [daily_row] = sketches.read().collect()
    assert len(daily_row.sketch) < 17_000


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    sql = "SELECT place, list(price ORDER BY price) FROM bookings WHERE isfinite(price) GROUP BY 1"
    prices = dict(row.values() for row in run_sql(data_dir, sql).to_pylist())
    estimates = revenue.approx_price_quantiles(spark, data_dir).collect()
    assert {row.place: row.row_count for row in estimates} == {
        p: len(v) for p, v in prices.items()
    }
    for place, row_count, *estimated_prices in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated_prices):
            ranks = [
                rank for rank, price in enumerate(prices[place], 1) if price == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    sql = """
        WITH exact AS (
            SELECT hotel_name, count(*) AS n, sum(count(*)) OVER () AS everything
            FROM bookings WHERE hotel_name IS NOT NULL GROUP BY hotel_name)
        SELECT bool_and(CASE WHEN est_rows IS NULL THEN n < 0.01 * everything
                             ELSE n >= 0.009 * everything AND all_rows = everything
                                  AND n - est_rows BETWEEN 0 AND 0.001 * everything END) AS sound
        FROM exact LEFT JOIN result USING (hotel_name)"""
    assert query_metrics(spark, streams.approx_heavy_hotels, data_dir, sql)["sound"]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_extract):
    sql = """
        WITH days AS (
            SELECT hotel_name, booking_date, sum(total::DOUBLE) AS total FROM bookings
            WHERE isfinite(total) AND hotel_name IS NOT NULL GROUP BY ALL),
        established AS (
            SELECT hotel_name FROM days WHERE booking_date BETWEEN '2020-10-01' AND '2021-10-03'
            GROUP BY hotel_name HAVING count(*) >= 20)
        SELECT count(*) / (SELECT count(*) FROM established) AS days_per_hotel, min(forecast) AS lowest,
               sum(forecast) / sum(actual.total) AS bias,
               sqrt(sum((forecast - coalesce(actual.total, 0)) ** 2)
                    / sum((coalesce(naive.total, 0) - coalesce(actual.total, 0)) ** 2)) AS error
        FROM result r
        LEFT JOIN days actual ON (actual.hotel_name, actual.booking_date) = (r.hotel_name, forecast_date)
        LEFT JOIN days naive ON naive.hotel_name = r.hotel_name AND naive.booking_date
            = DATE '2021-09-27' + ((forecast_date - DATE '2021-10-04') % 7)::INTEGER"""
    metrics = query_metrics(
        spark, predictions.forecast_hotel_revenue, medium_extract, sql
    )
    assert metrics["days_per_hotel"] == 28 and metrics["lowest"] >= 0
    assert metrics["error"] < 0.8 and 0.85 < metrics["bias"] < 1.15


def test_forecast_ignores_dates_outside_training_window_and_is_non_negative(spark):
    start_date = date(2021, 1, 1)
    end_date = date(2021, 1, 21)

    def make_rows(name, total, days):
        return [
            booking(
                hotel_name=name, total=total, booking_date=start_date + timedelta(d)
            )
            for d in days
        ]

    rows = (
        make_rows("steady", 100, range(21))
        + make_rows("refunds", -1, range(21))
        + make_rows("new", 1, range(19))
    )
    rows += (
        make_rows("steady", 1e9, (-1, 21))
        + make_rows("new", NAN, range(21))
        + make_rows(None, 5, range(21))
    )
    forecast_df = forecast_revenue(bookings(*rows), start_date, end_date, horizon=3)
    assert collect_multiset(
        forecast_df, "hotel_name", F.round("forecast", -1)
    ) == Counter({("steady", 100): 3, ("refunds", 0): 3})


def test_forecast_continues_weekly_seasonality_in_phase():
    series = np.resize([1.0, 2, 3, 4, 5, 6, 7], 66)
    assert forecast_series(series, 6) == pytest.approx([4, 5, 6, 7, 1, 2])


def test_rating_model_recovers_factors_and_shrinks_low_credibility_levels(spark):
    train_df = spark.range(4000).selectExpr(
        "id % 2 AS a", "nullif(id div 2 % 2, 0) AS b"
    )
    target = expr("10 * (1 + a) * if(b IS NULL, 3, 1)")
    test_df = spark.sql("VALUES (0L, 1L), (1L, NULL), (9L, 9L) AS asked(a, b)")
    for credibility_constant, expected in ((0.001, [10, 60, 30]), (1e9, [30, 30, 30])):
        model = RatingModel.fit(
            train_df, target, [["a"], ["b"]], credibility_constant, default=0
        )
        predicted = [
            row.value for row in model.predict(test_df, "value").orderBy("a").collect()
        ]
        assert predicted == pytest.approx(expected, rel=1e-3)


def test_price_predictions_beat_mean_baseline(spark, medium_extract):
    sql = """
        SELECT avg(abs(predicted_price - price)) / avg(abs(price - (
            SELECT avg(price) FROM bookings WHERE booking_date < '2021-09-01'))) AS error
        FROM result WHERE price > 0"""
    assert (
        query_metrics(spark, predictions.predict_nightly_price, medium_extract, sql)[
            "error"
        ]
        < 0.4
    )


def test_every_held_out_booking_gets_positive_finite_price(spark, odd_extract):
    predicted = predictions.predict_nightly_price(spark, odd_extract).toArrow()
    held_out = predicted.drop_columns("predicted_price")
    sql = f"SELECT {', '.join(held_out.column_names)} FROM bookings WHERE booking_date >= '2021-09-01'"
    assert_same_rows(held_out, run_sql(odd_extract, sql))
    assert all(
        0 < price < float("inf") for price in predicted["predicted_price"].to_pylist()
    )


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, medium_extract):
    sql = """
        SELECT (SELECT avg((sign(yes.risk - no.risk) + 1) / 2) FROM result yes, result no
                WHERE yes.cancelled AND NOT no.cancelled) AS area,
               avg(risk) / avg(cancelled::INTEGER) AS bias
        FROM result"""
    metrics = query_metrics(spark, predictions.cancellation_risk, medium_extract, sql)
    assert metrics["area"] > 0.7 and 0.75 < metrics["bias"] < 1.25


def test_cancellation_risk_does_not_leak_held_out_labels(spark, odd_extract, tmp_path):
    before = predictions.cancellation_risk(spark, odd_extract).toArrow()
    sql = """
        SELECT travel_code, EXISTS (FROM booking_changes c WHERE change_type = 'delete'
                                    AND c.travel_code = b.travel_code) AS cancelled
        FROM bookings b WHERE travel_code IS NOT NULL GROUP BY travel_code HAVING min(load_no) > 5"""
    assert_same_rows(before.drop_columns("risk"), run_sql(odd_extract, sql))
    assert all(0 <= risk <= 1 for risk in before["risk"].to_pylist())

    tables = generate_edge_case_tables()
    new_codes = enumerate(before["travel_code"].to_pylist(), start=1000)
    tables["booking_changes"] += [
        change(change_id, "delete", code) for change_id, code in new_codes
    ]
    after = predictions.cancellation_risk(
        spark, write_extract(tmp_path, **tables)
    ).toArrow()
    assert_same_rows(after.drop_columns("cancelled"), before.drop_columns("cancelled"))


def test_segments_are_compact_and_assign_guests_to_nearest_centroid(
    spark, medium_extract
):
    result = predictions.guest_segments(spark, medium_extract).toArrow()
    sql = """
        SELECT user_code, count(*) AS stays, avg(staying_days) AS mean_nights, avg(price) AS mean_price
        FROM bookings WHERE user_code IS NOT NULL AND staying_days BETWEEN 1 AND 365
            AND isfinite(price) AND price > 0 GROUP BY user_code"""
    assert_same_rows(result.drop_columns("segment"), run_sql(medium_extract, sql))

    points = np.log(
        [
            result[feature].to_numpy()
            for feature in ("stays", "mean_nights", "mean_price")
        ]
    ).T
    points, labels = (points - points.mean(0)) / points.std(0), result[
        "segment"
    ].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (points**2).sum()


def test_guests_with_identical_features_share_a_segment(spark):
    valid = [booking(user_code=user_code) for user_code in range(3)]
    invalid = [
        booking(user_code=None),
        booking(price=NAN),
        booking(price=0),
        booking(staying_days=0),
    ]
    assert collect_multiset(
        segment_guests(bookings(*valid, *invalid)), "stays", "segment"
    ) == Counter({(1, 0): 3})


_KNOWN_PAIRS_CTE = """
    known AS (
        SELECT DISTINCT user_code, hotel_name FROM bookings
        WHERE booking_date < '2021-09-01' AND user_code IS NOT NULL AND hotel_name IS NOT NULL),
    hotels AS (SELECT hotel_name, count(*) AS fans FROM known GROUP BY hotel_name),
    eligible AS (
        SELECT *, row_number() OVER (PARTITION BY user_code ORDER BY fans DESC, hotel_name) AS position
        FROM (FROM (SELECT DISTINCT user_code FROM known), hotels)
        ANTI JOIN known USING (user_code, hotel_name))"""


def test_recommendations_fill_top_k_with_unseen_hotels_and_beat_popularity_baseline(
    spark, data_dir
):
    sql = f"""
        WITH {_KNOWN_PAIRS_CTE}, popular AS (FROM eligible WHERE position <= 5),
        later AS (FROM bookings WHERE booking_date >= '2021-09-01')
        SELECT (SELECT count(*) FROM popular) AS due, (SELECT count(*) FROM result) AS given,
               (SELECT count(*) FROM popular SEMI JOIN result USING (user_code, position)) AS placed,
               (SELECT count(*) FROM eligible SEMI JOIN result USING (user_code, hotel_name)) AS new,
               (SELECT count(DISTINCT user_code) FROM result
                SEMI JOIN later USING (user_code, hotel_name)) AS hits,
               (SELECT count(DISTINCT user_code) FROM popular
                SEMI JOIN later USING (user_code, hotel_name)) AS popular_hits"""
    metrics = query_metrics(spark, predictions.recommend_hotels, data_dir, sql)
    assert metrics["due"] == metrics["given"] == metrics["placed"] == metrics["new"]
    if metrics["due"] > 5000:
        assert metrics["hits"] > 1.2 * metrics["popular_hits"]


def test_recommends_remaining_hotels_when_guest_has_booked_nearly_all(spark):
    heavy_user_rows = [
        booking(user_code=1, hotel_name=f"Hotel {i}") for i in range(200)
    ]
    other_rows = [
        booking(user_code=2, hotel_name="Hotel 200"),
        booking(user_code=3, hotel_name=""),
    ]
    result_df = recommend(bookings(*heavy_user_rows, *other_rows))
    assert collect_multiset(result_df, "user_code") == Counter(
        {(1,): 2, (2,): 5, (3,): 5}
    )
    assert collect_multiset(result_df.filter("user_code = 1"), "hotel_name") == Counter(
        [("Hotel 200",), ("",)]
    )
