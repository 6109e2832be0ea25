"""Evaluate the models against simple baselines on a holdout month."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from starmart.errors import BadSourceError
from starmart.errors import ConvergenceError
from starmart.models import queries, trip_models
from starmart.models.anomalies import score_anomalies
from starmart.models.forecast import forecast_week
from starmart.models.rhythms import cluster_hourly_profiles
from starmart.models.trip_models import predict_card_tips
from starmart.schema import CHARGES, DROPOFF, PERIOD, PICKUP, POSITION
from starmart.sources.tables import read_trips, read_zones
from tests.compare import fetch_sql_rows
from tests.rows import (
    parse_timestamp,
    make_month_records,
    make_records_df,
    collect_sorted_rows,
    trip,
    make_zones_df,
)

LATEST_PERIOD = "2024-03"
VALID_DISTANCE_FILTER = "trip_distance > 0 AND trip_distance <= 100"

# Maps each model query to its label expression and trip eligibility filter.
TASKS = {
    queries.fare_model: (
        "fare_amount",
        f"""fare_amount > 0 AND fare_amount <= 200 AND {VALID_DISTANCE_FILTER}
        AND epoch_us({DROPOFF}) - epoch_us({PICKUP}) BETWEEN 1e6 AND 10800e6""",
    ),
    queries.trip_duration_model: (
        "seconds",
        f"seconds BETWEEN 1 AND 10800 AND {VALID_DISTANCE_FILTER}",
    ),
    queries.card_tip_model: (
        "tip_amount > 0",
        "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0",
    ),
    queries.rate_code_imputation: ("RatecodeID", "TRUE"),
}


def held_out(spark, data, query):
    """Assert that exactly the eligible holdout trips are scored; return training labels, holdout labels and predictions."""
    label_expr, eligibility_filter = TASKS[query]
    trips = fetch_sql_rows(
        data,
        f"SELECT {PERIOD}, {POSITION}, {label_expr} FROM rich_trips WHERE {eligibility_filter}",
    )
    result_rows = collect_sorted_rows(query(spark, data))
    assert [row[:3] for row in result_rows] == sorted(
        row for row in trips if row[0] == LATEST_PERIOD
    )
    y_train = np.array([row[2] for row in trips if row[0] < LATEST_PERIOD], dtype=float)
    y_true, y_pred = np.array([row[2:] for row in result_rows], dtype=float).T
    assert np.isfinite(y_pred).all()
    return y_train, y_true, y_pred


@pytest.fixture(params=["small_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "share"), [(queries.fare_model, 0.25), (queries.trip_duration_model, 0.6)]
)
def test_regression_mae_beats_median_baseline(spark, data, query, share):
    y_train, y_true, y_pred = held_out(spark, data, query)
    assert (
        abs(y_pred - y_true).mean() <= share * abs(np.median(y_train) - y_true).mean()
    )


def test_card_tip_model_meets_auc_threshold(spark, medium_data):
    _, y_true, y_prob = held_out(spark, medium_data, queries.card_tip_model)
    concordance = np.sign(y_prob[y_true == 1][:, None] - y_prob[y_true == 0])
    assert (concordance.mean() + 1) / 2 >= 0.62
    assert 0 <= y_prob.min() and y_prob.max() <= 1


def test_rate_code_imputation_beats_majority_class_baseline(spark, medium_data):
    _, y_true, y_pred = held_out(spark, medium_data, queries.rate_code_imputation)
    is_known = np.isin(y_true, range(1, 7))
    assert np.isin(y_pred, range(1, 7)).all()
    assert (y_pred != y_true)[is_known].sum() <= 0.6 * (y_true != 1)[is_known].sum()


@pytest.mark.parametrize("query", TASKS)
def test_edge_case_trips_get_finite_predictions(spark, awkward_data, query):
    held_out(spark, awkward_data, query)


@pytest.mark.parametrize(
    ("predict", "answers"),
    [
        (trip_models.predict_fares, dict.fromkeys((*CHARGES, "total_amount"), "7D")),
        (trip_models.predict_durations, {DROPOFF: f"{PICKUP} + INTERVAL 1 MINUTE"}),
        (trip_models.predict_card_tips, {"tip_amount": "7D", "total_amount": "7D"}),
        (trip_models.predict_rate_codes, {"RatecodeID": "4L"}),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_data, tmp_path, predict, answers
):
    trips_df = read_trips(spark, small_data)
    zones_df = read_zones(spark, small_data)
    is_holdout = f"{PERIOD} = '{LATEST_PERIOD}'"
    overrides = {
        name: expr(f"if({is_holdout}, {replacement}, {name})")
        for name, replacement in answers.items()
    }

    def get_predictions(source_df):
        scored_df = predict(source_df, zones_df, LATEST_PERIOD, f"{tmp_path}/model")
        return {row[1]: row[3] for row in collect_sorted_rows(scored_df)}

    before = get_predictions(trips_df)
    after = get_predictions(trips_df.withColumns(overrides))
    assert {position: after[position] for position in before} == pytest.approx(before)


def test_model_raises_without_earlier_training_month(spark, tmp_path):
    trips_df = make_records_df(spark, make_month_records(LATEST_PERIOD, [trip()]))
    with pytest.raises(BadSourceError):
        trip_models.predict_fares(
            trips_df, make_zones_df(spark), LATEST_PERIOD, str(tmp_path)
        )


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    pickup_hours_sql = (
        f"SELECT PULocationID, date_trunc('hour', {PICKUP}) FROM unique_trips"
    )
    counts = Counter(fetch_sql_rows(data, pickup_hours_sql))
    zones = sorted(fetch_sql_rows(data, "SELECT LocationID FROM zones"))
    grid = [
        (zone, parse_timestamp("2024-03-25", hours=n))
        for (zone,) in zones
        for n in range(168)
    ]
    result_rows = collect_sorted_rows(queries.zone_demand_forecast(spark, data))
    assert [row[:3] for row in result_rows] == [
        (*zone_hour, counts[zone_hour]) for zone_hour in grid
    ]
    actual, forecast = np.array([row[2:] for row in result_rows]).T
    last_week = np.array(
        [counts[zone, hour - timedelta(weeks=1)] for zone, hour in grid]
    )
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((last_week - actual) ** 2).sum()
    assert 0.6 <= forecast.sum() / actual.sum() <= 1.5


def test_forecast_ignores_missing_months_outlier_dates_and_future_trips(spark):
    daily_trips = [trip(parse_timestamp("2024-01-01 08:10", days=n)) for n in range(28)]
    trips_df = make_records_df(
        spark,
        make_month_records(
            "2024-01",
            [*daily_trips, trip(parse_timestamp("2001-01-01 03:00")), trip(None)],
        ),
        make_month_records(
            "2024-03",
            [trip(parse_timestamp("2024-03-04 09:00")), trip(PULocationID=None)] * 50,
        ),
    )
    forecast_df = forecast_week(trips_df, make_zones_df(spark), date(2024, 3, 4)).where(
        "forecast_pickups > 0"
    )
    expected = [
        (20, parse_timestamp("2024-03-04 08:00", days=n), pytest.approx(1))
        for n in range(7)
    ]
    assert (
        collect_sorted_rows(forecast_df, "LocationID", "hour_start", "forecast_pickups")
        == expected
    )


def test_hourly_profile_clusters_are_compact_and_converged(spark, data):
    pickups = fetch_sql_rows(
        data, f"SELECT PULocationID, hour({PICKUP}) FROM unique_trips"
    )
    counts = Counter(zone_hour for zone_hour in pickups if None not in zone_hour)
    zone_totals = Counter(zone for zone, _ in counts.elements())
    result_rows = collect_sorted_rows(queries.zone_rhythm_clusters(spark, data))
    assert [row[:2] for row in result_rows] == sorted(
        item for item in zone_totals.items() if item[1] >= 20
    )
    labels = np.array([row[2] for row in result_rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    profiles = np.array(
        [[counts[zone, hour] / n for hour in range(24)] for zone, n, _ in result_rows]
    )
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("hours", [(), (8, 8), (8, 20, 8)])
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours):
    trips = [
        trip(parse_timestamp("2024-03-04", hours=h), PULocationID=zone)
        for zone, h in enumerate(hours)
    ]
    trips += [trip(None, PULocationID=0), trip(PULocationID=None)]
    clusters_df = cluster_hourly_profiles(
        make_records_df(spark, make_month_records(LATEST_PERIOD, trips)), least_trips=1
    )
    assert collect_sorted_rows(clusters_df) == [
        (zone, 1, hours.index(hour)) for zone, hour in enumerate(hours)
    ]


def test_clustering_raises_when_initializations_are_exhausted(spark, small_data):
    with pytest.raises(ConvergenceError, match="starts"):
        cluster_hourly_profiles(read_trips(spark, small_data), most_starts=0)


def test_unconverged_tip_model_raises_and_is_not_saved(spark, small_data, tmp_path):
    trips_df = read_trips(spark, small_data)
    zones_df = read_zones(spark, small_data)
    with pytest.raises(ConvergenceError, match="2 passes"):
        predict_card_tips(
            trips_df, zones_df, LATEST_PERIOD, str(tmp_path / "model"), most_passes=2
        )
    assert not (tmp_path / "model").exists()


def test_injected_anomalies_score_highest_and_report_main_signal(spark):
    rng = random.Random(6)

    def make_trip(
        miles=None, minutes_per_mile=5, fare_per_mile=3, tolls=0, tip_rate=0.2
    ):
        miles = miles or rng.uniform(1.8, 2.2)
        minutes = miles * minutes_per_mile * rng.uniform(0.9, 1.1)
        fare = 3 + fare_per_mile * miles
        return trip(
            dropoff=parse_timestamp("2024-03-04 08:00", minutes=minutes),
            trip_distance=miles,
            fare_amount=fare,
            tip_amount=fare * tip_rate,
            total_amount=fare * (1 + tip_rate) + tolls,
        )

    anomalies = {
        "distance": make_trip(miles=15),
        "duration": make_trip(minutes_per_mile=30),
        "fare": make_trip(fare_per_mile=20, tip_rate=0.04),
        "surcharges": make_trip(tolls=20),
        "tip": make_trip(tip_rate=3),
    }
    trips = [*anomalies.values(), *(make_trip() for _ in range(300))]
    scores_df = score_anomalies(
        make_records_df(spark, make_month_records(LATEST_PERIOD, trips)),
        make_zones_df(spark),
    )
    top_scores_df = scores_df.orderBy(desc("anomaly_score")).limit(len(anomalies))
    assert collect_sorted_rows(top_scores_df, POSITION, "main_signal") == list(
        enumerate(anomalies)
    )


def test_every_edge_case_trip_gets_one_finite_anomaly_score(spark, awkward_data):
    result_rows = collect_sorted_rows(queries.trip_anomaly_scores(spark, awkward_data))
    trips = fetch_sql_rows(
        awkward_data, f"SELECT {PERIOD}, {POSITION} FROM unique_trips"
    )
    assert [row[:2] for row in result_rows] == sorted(trips)
    assert all(0 <= row[2] < math.inf for row in result_rows)
