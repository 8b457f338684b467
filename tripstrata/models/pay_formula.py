"""Estimate each company's pay formula: a fixed amount plus per-mile and per-minute rates."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, expr, when

from tripstrata.models.trip_models import PLAUSIBLE_RIDE_FILTER
from tripstrata.sources.dataset import read_table

MIN_TRIPS = 50

# Miles and minutes are collinear if 1 - R^2 is at most this, making the rates unidentifiable.
COLLINEARITY_TOLERANCE = 1e-12


def fit_pay_formulas(trips_df: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return least-squares coefficients and RMSE per company, or nulls if the fit is not unique.

    All companies are fitted in one pass: with two regressors, the closed-form solution needs only
    means and covariances, which are partially aggregated before the shuffle.
    """
    valid_df = (
        trips_df.filter(PLAUSIBLE_RIDE_FILTER)
        .filter(
            "hvfhs_license_num IS NOT NULL AND driver_pay > 0 AND driver_pay <= 1000"
        )
        .selectExpr(
            "hvfhs_license_num",
            "trip_miles AS miles",
            "trip_time / 60 AS mins",
            "driver_pay AS pay",
        )
    )
    variables = ("miles", "mins", "pay")
    pairs = combinations_with_replacement(variables, 2)
    moments_df = valid_df.groupBy("hvfhs_license_num").agg(
        count("*").alias("n_trips"),
        expr("min(miles) < max(miles) AND min(mins) < max(mins)").alias("both_vary"),
        *[avg(name).alias(f"mean_{name}") for name in variables],
        *[covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs],
    )
    determinant = expr("miles_miles * mins_mins - miles_mins * miles_mins")
    has_unique_solution = col("both_vary") & (
        determinant > expr("miles_miles * mins_mins") * COLLINEARITY_TOLERANCE
    )
    divisor = when(has_unique_solution, determinant)
    rates = {
        "per_mile": expr("miles_pay * mins_mins - mins_pay * miles_mins") / divisor,
        "per_minute": expr("mins_pay * miles_miles - miles_pay * miles_mins") / divisor,
    }
    return (
        moments_df.filter(col("n_trips") >= min_trips)
        .withColumns(rates)
        .selectExpr(
            "hvfhs_license_num",
            "n_trips",
            "mean_pay - per_mile * mean_miles - per_minute * mean_mins AS intercept",
            "per_mile",
            "per_minute",
            "sqrt(abs(pay_pay - per_mile * miles_pay - per_minute * mins_pay)) AS rmse",
        )
    )


def driver_pay_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's pay formula over all staged months."""
    return fit_pay_formulas(read_table(spark, data_dir, "trips"))
