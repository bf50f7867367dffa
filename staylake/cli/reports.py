"""Commands for data quality checks, reports and predictions. None of them modifies a table."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from staylake.cli.options import ReportOptions, resolve_table
from staylake.models import cancellations, forecast, recommendations, segments
from staylake.models.prices import fit_price_model, predict_prices
from staylake.models.rating import load_or_fit_model
from staylake.operators import (
    comparison,
    guests,
    hotel_names,
    prices,
    quality,
    revenue,
    snapshots,
)
from staylake.operators.changes import find_rebooking_roots
from staylake.operators.places import (
    count_arrivals_per_local_day,
    find_unmatched_places,
)
from staylake.schemas import RAW_COLUMNS
from staylake.scratch import materialize
from staylake.tables.manifest import check_manifest


def check_totals(
    spark: SparkSession, report: ReportOptions, tolerance: float = 0.05
) -> None:
    """List bookings whose total differs from price times nights, which would distort revenue."""
    report.emit(quality.find_total_mismatches(report.read(spark), tolerance))


def check_days(spark: SparkSession, report: ReportOptions, places: str) -> None:
    """List date gaps in each place's bookings, which may indicate a missing input file."""
    report.emit(
        quality.find_date_gaps(report.read(spark), resolve_table(spark, places).read())
    )


def check_arrivals(spark: SparkSession, report: ReportOptions) -> None:
    """Show the arrival lag of each load's bookings and the number of day partitions they affect."""
    report.emit(quality.summarize_arrival_lags(report.read(spark)))


def check_loads(spark: SparkSession, report: ReportOptions) -> None:
    """Flag loads in which a data quality issue is far more frequent than in earlier loads."""
    report.emit(comparison.detect_load_drift(report.read(spark)))


def check_codes(spark: SparkSession, report: ReportOptions) -> None:
    """List travel codes shared by conflicting bookings, which dropping exact duplicates does not resolve."""
    report.emit(comparison.find_conflicting_codes(report.read(spark)))


def check_places(spark: SparkSession, report: ReportOptions, places: str) -> None:
    """List unmatched place names and the revenue that place filters miss as a result."""
    report.emit(
        find_unmatched_places(report.read(spark), resolve_table(spark, places).read())
    )


def check_names(spark: SparkSession, report: ReportOptions) -> None:
    """Map each hotel name variant to its canonical name, the most frequently booked spelling."""
    report.emit(hotel_names.cluster_hotel_names(report.read(spark)))


def check_copy(
    spark: SparkSession,
    report: ReportOptions,
    copy: str,
    columns: Sequence[str] = RAW_COLUMNS,
) -> None:
    """Reconcile a table with its copy, showing for each day whether the rows match exactly."""
    report.emit(
        comparison.compare_days(
            report.read(spark), resolve_table(spark, copy).read(), columns
        )
    )


def check_files(spark: SparkSession, report: ReportOptions) -> None:
    """Show each day partition's files and whether they match the manifest exactly."""
    report.emit(check_manifest(resolve_table(spark, report.table)))


def check_snapshots(spark: SparkSession, report: ReportOptions) -> None:
    """Audit a snapshot table for time gaps, replayed rows, missing values and over-length names."""
    report.emit(
        snapshots.compute_snapshot_health(
            snapshots.normalize_snapshots(report.read(spark))
        )
    )


def report_rollup(spark: SparkSession, report: ReportOptions) -> None:
    """Report revenue and guests by place, hotel and month, with subtotals."""
    report.emit(revenue.rollup(report.read(spark)))


def report_hotels(spark: SparkSession, report: ReportOptions) -> None:
    """Report monthly revenue per hotel, grouping misspelt variants under the canonical name."""
    report.emit(hotel_names.revenue_by_canonical_name(report.read(spark)))


def report_top_hotels(spark: SparkSession, report: ReportOptions, top: int = 3) -> None:
    """Report the top hotels by revenue for each place and month, with their market share."""
    report.emit(revenue.rank_top_hotels(report.read(spark), top))


def report_rolling(spark: SparkSession, report: ReportOptions) -> None:
    """Report each hotel's daily revenue with trailing-week, prior-week and month-to-date totals."""
    report.emit(revenue.compute_rolling_revenue(report.read(spark)))


def report_occupancy(spark: SparkSession, report: ReportOptions) -> None:
    """Report occupied rooms and revenue per hotel and night."""
    report.emit(revenue.compute_nightly_occupancy(report.read(spark)))


def report_anomalies(
    spark: SparkSession, report: ReportOptions, spreads: float = 6
) -> None:
    """Report outliers in each hotel's daily revenue, based on median absolute deviation."""
    report.emit(revenue.detect_revenue_anomalies(report.read(spark), spreads))


def report_restatements(
    spark: SparkSession, report: ReportOptions, through_load: int
) -> None:
    """Report revenue totals that existed as of a given load and were restated by later loads."""
    report.emit(revenue.find_restatements(report.read(spark), through_load))


def report_prices(spark: SparkSession, report: ReportOptions) -> None:
    """Report the median and upper quantiles of the nightly price in each place."""
    report.emit(prices.compute_price_quantiles(report.read(spark)))


def report_price_index(spark: SparkSession, report: ReportOptions) -> None:
    """Report a monthly price index that controls for changes in the mix of hotels booked."""
    report.emit(prices.price_index(report.read(spark)))


def report_cohorts(spark: SparkSession, report: ReportOptions) -> None:
    """Report retention and spend for each monthly cohort of new guests."""
    report.emit(guests.compute_cohorts(report.read(spark)))


def report_trips(spark: SparkSession, report: ReportOptions) -> None:
    """Report each guest's overlapping and back-to-back stays as trips."""
    report.emit(guests.merge_stays_into_trips(report.read(spark)))


def report_local_days(spark: SparkSession, report: ReportOptions, places: str) -> None:
    """Report the number of bookings received per time zone and local date."""
    report.emit(
        count_arrivals_per_local_day(
            report.read(spark), resolve_table(spark, places).read()
        )
    )


def report_rebookings(spark: SparkSession, report: ReportOptions) -> None:
    """Trace every rebooking in a change table back to the original booking."""
    report.emit(find_rebooking_roots(report.read(spark)))


def report_latest(spark: SparkSession, report: ReportOptions, dates: int = 7) -> None:
    """Report revenue for each hotel's most recent dates from the latest snapshot."""
    report.emit(
        snapshots.get_latest_revenue(
            snapshots.normalize_snapshots(report.read(spark)), dates
        )
    )


def report_snapshot_changes(
    spark: SparkSession, report: ReportOptions, as_intervals: bool = False
) -> None:
    """Report a snapshot table's history as a change feed or as validity intervals."""
    build_history = (
        snapshots.validity_intervals if as_intervals else snapshots.change_feed
    )
    report.emit(build_history(snapshots.normalize_snapshots(report.read(spark))))


def predict_revenue(
    spark: SparkSession,
    report: ReportOptions,
    learn_from: date,
    learn_to: date,
    days: int = 28,
) -> None:
    """Forecast each established hotel's revenue for the days after the training period."""
    report.emit(
        forecast.forecast_revenue(report.read(spark), learn_from, learn_to, days)
    )


def predict_price(
    spark: SparkSession, report: ReportOptions, learn_to: date, model: str | None = None
) -> None:
    """Predict nightly prices for bookings after the cutoff date, using a model trained on earlier ones."""
    bookings_df = report.read(spark)
    is_training = col("booking_date") <= learn_to
    fit_model = partial(fit_price_model, bookings_df.filter(is_training))
    price_model = load_or_fit_model(spark, model, fit_model) if model else fit_model()
    report.emit(predict_prices(price_model, bookings_df.filter(~is_training)))


def predict_cancellations(
    spark: SparkSession,
    report: ReportOptions,
    changes: str,
    through_load: int,
    model: str | None = None,
) -> None:
    """Predict cancellation risk for bookings after the cutoff load, using a model trained on earlier ones."""
    labelled_df = cancellations.label_bookings(
        report.read(spark), resolve_table(spark, changes).read()
    )
    labelled_df = materialize(labelled_df)
    is_training = col("load_no") <= through_load
    fit_model = partial(cancellations.fit_risk_model, labelled_df.filter(is_training))
    risk_model = load_or_fit_model(spark, model, fit_model) if model else fit_model()
    report.emit(
        cancellations.predict_risk(risk_model, labelled_df.filter(~is_training))
    )


def predict_segments(
    spark: SparkSession, report: ReportOptions, count: int = 5
) -> None:
    """Segment guests by booking frequency, length of stay and price."""
    report.emit(segments.segment_guests(report.read(spark), count))


def predict_hotels(spark: SparkSession, report: ReportOptions, count: int = 5) -> None:
    """Recommend hotels that each guest has not booked yet, based on similar guests' bookings."""
    report.emit(recommendations.recommend(report.read(spark), count))
