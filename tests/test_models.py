"""Tests for model accuracy on holdout data and robustness to outliers and sparse data."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from tests.builders import seconds_after_noon, make_dataframe, records, trip
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tripstrata.layout import AMOUNT_COLUMNS
from tripstrata.models import trip_models
from tripstrata.models.additive import fit_additive
from tripstrata.models.anomalies import score_anomalies, trip_anomaly_scores
from tripstrata.models.forecast import forecast_pickups, zone_demand_forecast
from tripstrata.models.pay_formula import fit_pay_formulas
from tripstrata.models.zone_clusters import cluster_zones, zone_demand_clusters
from tripstrata.sources.dataset import read_table, read_tables
from tripstrata.sources.tables import create_metadata_df

RIDES_SQL = """
    FROM trips WHERE pickup_datetime IS NOT NULL AND trip_miles > 0 AND trip_miles <= 200
        AND trip_time BETWEEN 60 AND 14400
"""
WAITS_SQL = """
    FROM (
        SELECT
            *,
            date_sub('second', request_datetime, pickup_datetime) AS wait,
            date_sub('second', on_scene_datetime, pickup_datetime) AS gap
        FROM trips
    ) WHERE wait BETWEEN 0 AND 3600
"""
PAID_TRIPS_SQL = """
    FROM trips WHERE isfinite(tips) AND tips >= 0
        AND isfinite(base_passenger_fare) AND base_passenger_fare > 0
"""


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    u_statistic = scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2
    return u_statistic / n_positive / (~is_positive).sum()


@pytest.fixture
def zones(spark):
    return create_metadata_df(
        spark, [(1, "core"), (2, None)], "location_id bigint, service_zone string"
    )


def test_ride_time_model_outperforms_median_baseline(spark, data_dir):
    result = trip_models.ride_time_model(spark, data_dir)
    expected_sql = (
        f"SELECT record_id, trip_time {RIDES_SQL} AND source_month >= '2025-06'"
    )
    assert_matches_sql(result.drop("predicted_seconds"), expected_sql, data_dir)
    rows = result.toArrow().to_pandas()
    assert (np.isfinite(rows.predicted_seconds) & (rows.predicted_seconds > 0)).all()
    if len(rows) >= 1000:
        train_median = run_sql(
            data_dir, f"{RIDES_SQL} AND source_month < '2025-06'"
        ).trip_time.median()
        mae = (rows.predicted_seconds - rows.trip_time).abs().mean()
        assert mae <= 0.45 * (rows.trip_time - train_median).abs().mean()


def test_imputed_arrival_gaps_are_bounded_by_wait_and_outperform_median(
    spark, data_dir
):
    result = trip_models.on_scene_imputation(spark, data_dir)
    expected_sql = f"""
        SELECT record_id, if(gap IS NULL, 'imputed', 'holdout') AS row_role, gap AS actual_gap
        {WAITS_SQL} AND (gap IS NULL OR gap BETWEEN 0 AND wait AND source_month >= '2025-06')
    """
    assert_matches_sql(result.drop("estimated_gap"), expected_sql, data_dir)
    waits = run_sql(data_dir, WAITS_SQL)
    rows = result.toArrow().to_pandas().merge(waits, on="record_id")
    assert rows.estimated_gap.between(0, rows.wait).all()
    holdout = rows[rows.row_role == "holdout"]
    if len(holdout) >= 1000:
        train_median = waits.query(
            "source_month < '2025-06' and 0 <= gap <= wait"
        ).gap.median()
        mae = (holdout.estimated_gap - holdout.actual_gap).abs().mean()
        assert mae <= 0.7 * (holdout.actual_gap - train_median).abs().mean()


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = trip_models.tip_model(spark, data_dir)
    expected_sql = f"SELECT record_id, tips > 0 AS tipped {PAID_TRIPS_SQL} AND source_month >= '2025-06'"
    assert_matches_sql(result.drop("tip_probability"), expected_sql, data_dir)
    rows = result.toArrow().to_pandas()
    assert rows.tip_probability.between(0, 1).all()
    if len(rows) >= 1000:
        assert area_under_curve(rows.tip_probability, rows.tipped) >= 0.68
        assert rows.tip_probability.mean() == pytest.approx(
            rows.tipped.mean(), abs=0.04
        )


def test_holdout_labels_do_not_leak_into_predictions(spark, typical_dir):
    trips, zones = read_tables(spark, typical_dir, "trips", "zones")
    relabelled_trips = trips.withColumn(
        "tips", expr("if(source_month >= '2025-06', tips + 1, tips)")
    )
    assert_same_rows(
        trip_models.predict_tips(trips, zones).drop("tipped"),
        trip_models.predict_tips(relabelled_trips, zones).drop("tipped"),
    )


def test_tip_model_is_robust_to_heavily_duplicated_trip(spark, typical_dir):
    trips, zones = read_tables(spark, typical_dir, "trips", "zones")
    low_fare_tipped_trip = records(spark, [trip(base_passenger_fare=5.0)])
    duplicates = low_fare_tipped_trip.withColumn(
        "record_id", expr("explode(sequence(1L, 8000L))")
    )
    rows = (
        trip_models.predict_tips(trips.unionByName(duplicates), zones)
        .toArrow()
        .to_pandas()
    )
    assert area_under_curve(rows.tip_probability, rows.tipped) >= 0.68
    assert rows.tip_probability.mean() == pytest.approx(rows.tipped.mean(), abs=0.04)


@pytest.mark.parametrize("n_history", [0, 1, 2])
def test_predictions_stay_in_range_with_little_or_no_training_data(
    spark, zones, n_history
):
    history = [
        trip(),
        trip(
            tips=0.0,
            trip_time=500,
            on_scene_datetime=seconds_after_noon(-5),
            pulocationid=2,
        ),
    ]
    holdout_trip = trip(
        source_month="2025-06", pulocationid=None, hvfhs_license_num="new"
    )
    trips = records(spark, [*history[:n_history], holdout_trip])
    assert (
        60
        < trip_models.predict_ride_times(trips, zones).first().predicted_seconds
        < 14400
    )
    assert 0 <= trip_models.impute_arrivals(trips, zones).first().estimated_gap <= 300
    assert 0 < trip_models.predict_tips(trips, zones).first().tip_probability < 1


def test_additive_model_fits_each_level_of_high_cardinality_feature(spark):
    train_df = spark.range(6000).selectExpr(
        "id % 300 AS zone", "double(id div 300) AS x"
    )
    model = fit_additive(train_df, expr("zone + 2 * x"), "x", ["zone"], fallback=0.0)
    fitted = model.with_predictor(train_df.where("x = 0")).orderBy("zone").collect()
    effect_diffs = np.diff([row.predictor for row in fitted])
    assert len(effect_diffs) == 299 and effect_diffs == pytest.approx(1, abs=0.06)


def test_pay_coefficients_are_recovered_or_null_when_rank_deficient(spark):
    def make_trips(company: str, miles_and_seconds) -> list[dict]:
        return [
            trip(
                hvfhs_license_num=company,
                trip_miles=miles,
                trip_time=seconds,
                driver_pay=2 + 1.5 * miles + 0.5 * seconds / 60,
            )
            for miles, seconds in miles_and_seconds
        ]

    trips = [
        *make_trips("exact", [(1 + i / 10, 300 + i * i) for i in range(50)]),
        *make_trips("collinear", [(1 + i / 10, 300 + 7 * i) for i in range(50)]),
        *make_trips("constant", [(0.1, 300 + i) for i in range(50)]),
        *make_trips("too few", [(1 + i / 10, 300 + i * i) for i in range(49)]),
    ]
    assert {
        row[0]: row[2:]
        for row in fit_pay_formulas(make_dataframe(spark, trips)).collect()
    } == {
        "exact": pytest.approx((2, 1.5, 0.5, 0), abs=1e-6),
        "collinear": (None,) * 4,
        "constant": (None,) * 4,
    }


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    pickups = run_sql(
        data_dir, "SELECT pulocationid, hour(pickup_datetime) AS hour FROM trips"
    )
    counts = pd.crosstab(pickups.pulocationid, pickups.hour).loc[
        lambda df: df.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    rows = (
        zone_demand_clusters(spark, data_dir)
        .toArrow()
        .sort_by("pulocationid")
        .to_pandas()
    )
    assert list(zip(rows.pulocationid, rows.n_trips)) == list(
        counts.sum(axis=1).items()
    )
    if len(rows):
        assert list(rows.cluster_id.unique()) == [0, 1, 2, 3]
        centroids = np.array(
            [
                profiles[rows.cluster_id == cluster_id].mean(axis=0)
                for cluster_id in range(4)
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert list(distances.argmin(axis=1)) == list(rows.cluster_id)
        assert list(rows.centre_distance) == pytest.approx(list(distances.min(axis=1)))


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    hour_offsets = {5: 3, 6: 0, 7: 3}
    trips = [
        trip(pulocationid=z, pickup_datetime=seconds_after_noon(3600 * h))
        for z, h in hour_offsets.items()
    ] * 20
    clusters = cluster_zones(make_dataframe(spark, trips)).collect()
    assert sorted(clusters) == [(5, 20, 0, 0.0), (6, 20, 1, 0.0), (7, 20, 0, 0.0)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    def build_pickups_sql(lag_days: int) -> str:
        return f"""
            SELECT location_id, pickup_date, count(record_id) AS actual_pickups
            FROM (SELECT *, DATE '2025-07-25' + unnest(range(7))::INT AS pickup_date FROM zones)
            LEFT JOIN trips
                ON pulocationid = location_id AND pickup_datetime::DATE = pickup_date - {lag_days}
            GROUP BY ALL ORDER BY ALL
        """

    result = zone_demand_forecast(spark, data_dir)
    assert_matches_sql(result.drop("forecast_pickups"), build_pickups_sql(0), data_dir)
    rows = result.orderBy("location_id", "pickup_date").toArrow().to_pandas()
    assert (np.isfinite(rows.forecast_pickups) & (rows.forecast_pickups >= 0)).all()
    if rows.actual_pickups.sum() >= 300:
        naive_error = np.linalg.norm(
            run_sql(data_dir, build_pickups_sql(7)).actual_pickups - rows.actual_pickups
        )
        assert (
            np.linalg.norm(rows.forecast_pickups - rows.actual_pickups)
            <= 0.95 * naive_error
        )


def make_trip_on_day(day: datetime, **overrides) -> dict:
    """Build a trip picked up on the given day, with source_month defaulting to that month."""
    return trip(pickup_datetime=day, source_month=f"{day:%Y-%m}") | overrides


def test_forecast_retains_low_volume_days_and_days_with_spike_in_another_zone(
    spark, zones
):
    days = [datetime(2025, 3, 3) + timedelta(days=offset) for offset in range(7)]
    daily_counts = [40, 40, 50, 40, 40, 40, 2]
    history = [
        make_trip_on_day(day)
        for day, count in zip(days, daily_counts)
        for _ in range(count)
    ]
    duplicates = [make_trip_on_day(days[2], pulocationid=2)] * 3000
    forecast = forecast_pickups(
        records(spark, history + duplicates), zones, date(2025, 3, 10)
    )
    expected = daily_counts + [0] * 7
    assert [
        row.forecast_pickups for row in sorted(forecast.collect())
    ] == pytest.approx(expected)


def test_forecast_preserves_weekly_seasonality_across_missing_month(spark, zones):
    days = [datetime(2025, 3, 3) + timedelta(days=offset) for offset in range(28)]
    history = [
        make_trip_on_day(day) for day in days for _ in range(20 + 2 * day.weekday())
    ]
    out_of_month_trips = [
        make_trip_on_day(datetime(2025, 4, day), source_month="2025-03")
        for day in range(1, 30)
    ]
    future_trips = [make_trip_on_day(datetime(2025, 5, 5))] * 500
    forecast = forecast_pickups(
        records(spark, history + out_of_month_trips + future_trips),
        zones,
        date(2025, 5, 5),
    )
    expected = [20 + 2 * weekday for weekday in range(7)] + [0] * 7
    assert [
        row.forecast_pickups for row in sorted(forecast.collect())
    ] == pytest.approx(expected)


def test_forecast_tracks_level_shift_and_ignores_duplicate_spike(spark, zones):
    days = [datetime(2025, 3, 3) + timedelta(days=offset) for offset in range(84)]
    history = [make_trip_on_day(day) for day in days[:63] * 20 + days[63:] * 50]
    duplicates = [make_trip_on_day(days[-5], pulocationid=2)] * 3000
    forecast = forecast_pickups(
        records(spark, history + duplicates), zones, date(2025, 5, 26)
    )
    expected = [50] * 7 + [0] * 7
    assert [
        row.forecast_pickups for row in sorted(forecast.collect())
    ] == pytest.approx(expected)


def test_multivariate_outliers_get_highest_anomaly_scores(spark):
    rng = random.Random(8)

    def make_random_trip(miles: float) -> dict:
        seconds = int(miles * rng.uniform(180, 300))
        fare = 3 * miles * rng.uniform(0.85, 1.15)
        return trip(
            request_datetime=seconds_after_noon(-rng.uniform(60, 600)),
            dropoff_datetime=seconds_after_noon(seconds),
            trip_miles=miles,
            trip_time=seconds,
            base_passenger_fare=fare,
            driver_pay=fare * rng.uniform(0.65, 0.8),
            sales_tax=fare * 0.09,
            bcf=fare * 0.03,
        )

    # Synthetic anomalies. Each injected value would be normal on a different trip.
    anomalies = [
        {"trip_miles": 1.0},
        {"trip_time": 300},
        {"driver_pay": 3.0},
        {"bcf": 0.1},
    ]
    trips = [make_random_trip(25) | anomaly for anomaly in anomalies] + [
        make_random_trip(30 ** rng.random()) for _ in range(500)
    ]
    trips.append(make_random_trip(5) | {"trip_miles": nan, "driver_pay": None})
    ranked = (
        score_anomalies(records(spark, trips)).orderBy(desc("anomaly_score")).collect()
    )
    signals = {row.record_id: row.main_signal for row in ranked[:4]}
    assert signals.keys() == {0, 1, 2, 3}
    assert (signals[1], signals[3]) == ("reported_to_clock_time", "levy_to_tax")


def test_extreme_amounts_and_timestamps_get_high_anomaly_scores(spark, typical_dir):
    trips = read_table(spark, typical_dir, "trips")
    least_anomalous = (
        score_anomalies(trips).orderBy(desc("n_signals"), "anomaly_score").first()
    )
    normal_trip = (
        trips.where(col("record_id") == least_anomalous.record_id).first().asDict()
    )
    # Synthetic anomalies.
    anomalies = [{name: value} for name in AMOUNT_COLUMNS for value in (1e6, -5e4)]
    anomalies += [
        {name: datetime(2001, 1, 1)}
        for name in normal_trip
        if name.endswith("_datetime")
    ]
    outliers = [
        normal_trip | anomaly | {"record_id": -1 - i}
        for i, anomaly in enumerate(anomalies)
    ]
    scores = (
        score_anomalies(trips.unionByName(records(spark, outliers)))
        .toArrow()
        .to_pandas()
    )
    ranks = scores.anomaly_score.rank(pct=True)[scores.record_id < 0]
    assert len(ranks) == 22 and ranks.min() > 0.97


def test_infinite_values_are_anomalous_but_nulls_are_not(spark):
    null_trip = dict.fromkeys(trip())
    trips = records(spark, [trip(trip_miles=inf), null_trip] + [trip()] * 20)
    infinite_row, null_row, normal_row, *_ = sorted(score_anomalies(trips).collect())
    assert 100 < infinite_row.anomaly_score < inf and normal_row.anomaly_score < 1
    assert null_row[1:] == (0.0, None, 0)


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scores = trip_anomaly_scores(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == read_table(spark, data_dir, "trips").count()
    assert (np.isfinite(scores.anomaly_score) & (scores.anomaly_score >= 0)).all()
