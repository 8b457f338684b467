"""Models for ride time, driver arrival time and tip probability.

Each model is trained on the months before `first_scored_month` and scored on the remaining months,
so its errors on those months are out-of-sample forecast errors.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    expm1,
    expr,
    floor,
    greatest,
    hour,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from tripstrata.functions.clock import seconds_between, wait_seconds
from tripstrata.functions.values import normalize_code, finite_or_null, is_flag_set
from tripstrata.models.additive import fit_additive
from tripstrata.operators.zones import with_zone_columns
from tripstrata.sources.dataset import read_tables

FIRST_SCORED_MONTH = "2025-06"

# Rides outside these limits are recording errors and should not be used for training.
PLAUSIBLE_RIDE_FILTER = (
    "trip_miles > 0 AND trip_miles <= 200 AND trip_time BETWEEN 60 AND 14400"
)
MAX_WAIT_SECONDS = 3600


def with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the categorical feature columns used by the models."""
    return with_zone_columns(trips, zones, "service_zone").withColumns(
        {
            "areas": concat_ws(" to ", "pickup_service_zone", "dropoff_service_zone"),
            "company": normalize_code("hvfhs_license_num"),
            "hour": hour("pickup_datetime"),
            "shared_requested": is_flag_set("shared_request_flag"),
            "shared_matched": is_flag_set("shared_match_flag"),
            "wheelchair_requested": is_flag_set("wav_request_flag"),
        }
    )


def predict_ride_times(
    trips: DataFrame, zones: DataFrame, first_scored_month: str = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict ride seconds by log-log regression on distance, with hour, area and sharing factors."""
    rides = with_features(
        trips.filter(PLAUSIBLE_RIDE_FILTER).dropna(subset="pickup_datetime"), zones
    )
    # log1p adds one mile, which accounts for the fixed time that even the shortest ride takes.
    rides = rides.withColumn("log_miles", log1p("trip_miles"))
    is_training = col("source_month") < first_scored_month
    model = fit_additive(
        rides.filter(is_training),
        log("trip_time"),
        "log_miles",
        ["hour", "areas", "shared_matched"],
        fallback=math.log(20 * 60),
    )
    predicted = exp("predictor").alias("predicted_seconds")
    scored = model.with_predictor(rides.filter(~is_training))
    return scored.select("record_id", "trip_time", predicted)


def impute_arrivals(
    trips: DataFrame, zones: DataFrame, first_scored_month: str = FIRST_SCORED_MONTH
) -> DataFrame:
    """Estimate the seconds between driver arrival and pickup.

    Rows with no reported arrival time are labelled `imputed`. Reported arrivals in the scored
    months are included as `holdout`, so the estimation error can be measured from the same table.
    """
    waits = (
        with_features(trips, zones)
        .withColumns(
            {
                "wait": wait_seconds(),
                "gap": seconds_between("on_scene_datetime", "pickup_datetime"),
            }
        )
        .filter(col("wait").between(0, MAX_WAIT_SECONDS))
        .withColumns({"log_wait": log1p("wait"), "wait_band": floor(2 * log1p("wait"))})
    )
    is_training = col("source_month") < first_scored_month
    is_valid = expr("gap BETWEEN 0 AND wait")
    is_unreported = isnull("on_scene_datetime")
    model = fit_additive(
        waits.filter(is_training & is_valid),
        log1p("gap"),
        "log_wait",
        ["wait_band", "hour", "pickup_service_zone", "wheelchair_requested"],
        fallback=math.log(60),
    )
    estimate = least(greatest(expm1("predictor"), lit(0.0)), col("wait"))
    return model.with_predictor(
        waits.filter(is_unreported | (is_valid & ~is_training))
    ).select(
        "record_id",
        when(is_unreported, "imputed").otherwise("holdout").alias("row_role"),
        col("gap").alias("actual_gap"),
        estimate.alias("estimated_gap"),
    )


def predict_tips(
    trips: DataFrame, zones: DataFrame, first_scored_month: str = FIRST_SCORED_MONTH
) -> DataFrame:
    """Predict tip probability by logistic regression on the fare and categorical features."""
    paid_trips = trips.filter(
        (finite_or_null("tips") >= 0) & (finite_or_null("base_passenger_fare") > 0)
    )
    paid_trips = with_features(paid_trips, zones).withColumns(
        {"tipped": col("tips") > 0, "log_fare": log1p("base_passenger_fare")}
    )
    is_training = col("source_month") < first_scored_month
    model = fit_additive(
        paid_trips.filter(is_training),
        col("tipped").cast("double"),
        "log_fare",
        ["company", "hour", "areas", "shared_requested"],
        family="binomial",
        fallback=0.0,
    )
    probability = (1 / (1 + exp(-col("predictor")))).alias("tip_probability")
    return model.with_predictor(paid_trips.filter(~is_training)).select(
        "record_id", "tipped", probability
    )


def ride_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ride seconds for the scored months."""
    return predict_ride_times(*read_tables(spark, data_dir, "trips", "zones"))


def on_scene_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing arrival-to-pickup gaps, including a holdout set for evaluation."""
    return impute_arrivals(*read_tables(spark, data_dir, "trips", "zones"))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's predicted tip probability and actual outcome for the scored months."""
    return predict_tips(*read_tables(spark, data_dir, "trips", "zones"))
