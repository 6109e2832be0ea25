"""Queries that fit models on a data directory. ``target`` defaults to a new shared directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.refresh import get_latest_month
from starmart.models import trip_models
from starmart.models.anomalies import score_anomalies
from starmart.models.forecast import forecast_week
from starmart.models.rhythms import cluster_hourly_profiles
from starmart.sources.tables import read_records, read_trips, read_zones
from starmart.storage import new_folder


def fare_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return actual and predicted fares for the latest month, training on earlier months."""
    return _score_latest_month(trip_models.predict_fares, spark, data_dir, target)


def trip_duration_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest month's durations with predictions from pickup time, route and distance."""
    return _score_latest_month(trip_models.predict_durations, spark, data_dir, target)


def card_tip_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the tip probability for each card-paid trip in the latest month."""
    return _score_latest_month(trip_models.predict_card_tips, spark, data_dir, target)


def rate_code_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the recorded and predicted rate code for every trip in the latest month."""
    return _score_latest_month(trip_models.predict_rate_codes, spark, data_dir, target)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 25)
) -> DataFrame:
    """Return one week of forecast and actual hourly pickups per zone."""
    return forecast_week(
        read_trips(spark, data_dir), read_zones(spark, data_dir), start
    )


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_hourly_profiles(read_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trip's combination of route, time, distance and charges is."""
    return score_anomalies(read_trips(spark, data_dir), read_zones(spark, data_dir))


def _score_latest_month(
    predict: Callable[[DataFrame, DataFrame, str, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    target: str | None,
) -> DataFrame:
    latest_period = get_latest_month(read_records(spark, data_dir)).period
    model_path = f"{target or new_folder(spark, 'model')}/model"
    return predict(
        read_trips(spark, data_dir),
        read_zones(spark, data_dir),
        latest_period,
        model_path,
    )
