"""Multivariate anomaly scoring of trip times, distances and amounts.

A 40-mile ride and an 8-dollar fare are each normal, but anomalous in combination. The signals are
log-transformed measures and log ratios of measures that should be correlated. They are standardised
with medians and interquartile ranges estimated from the trips, so the scaling is robust to the
outliers being detected and needs no hard-coded thresholds.

Tips, tolls and fees are mostly zero and have no usable spread, so they are scaled by the median
fare. Like wait times, they use a root transform, which compresses extreme values less than a log.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    cbrt,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_element_at,
    when,
)

from tripstrata.functions.clock import ride_seconds, seconds_between, wait_seconds
from tripstrata.operators.quantiles import (
    build_column_histograms,
    percentile_rank,
    values_at_ranks,
)
from tripstrata.sources.dataset import read_table

RATIOS = {
    "reported_to_clock_time": ("reported_time", "ride_time"),
    "speed": ("miles", "ride_time"),
    "fare_per_mile": ("fare", "miles"),
    "fare_per_minute": ("fare", "reported_time"),
    "pay_share": ("pay", "fare"),
    "pay_per_mile": ("pay", "miles"),
    "tax_rate": ("tax", "fare"),
    "levy_to_tax": ("levy", "tax"),
}

EXTRA_CHARGE_COLUMNS = (
    "tips",
    "tolls",
    "airport_fee",
    "congestion_surcharge",
    "cbd_congestion_fee",
)
# The z-score of an extra charge equal to the median fare, and the multiplier for negative charges.
FARE_SIZED_EXTRA, NEGATIVE_EXTRA_FACTOR = 2, 10

# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349
# Lower bound on the spread, so near-constant signals do not inflate tiny deviations.
MIN_SPREAD = 0.1
# Histogram bins per log unit, used to compute the quartiles.
GRID_STEPS = 64


def score_anomalies(trips_df: DataFrame) -> DataFrame:
    """Return each trip's `anomaly_score`, top contributor `main_signal`, and `n_signals` available.

    The score is the root mean square of the signals' robust z-scores: about 1 for a typical trip,
    and 0 if all its measures are missing. Takes one pass to fit the scales and another to score.
    """
    waits = {
        "wait": wait_seconds(),
        "arrival_gap": seconds_between("on_scene_datetime", "pickup_datetime"),
    }
    measures = {
        "ride_time": ride_seconds(),
        "reported_time": col("trip_time"),
        "miles": col("trip_miles"),
        "fare": col("base_passenger_fare"),
        "pay": col("driver_pay"),
        "tax": col("sales_tax"),
        "levy": col("bcf"),
    }
    fitted_cols = [*waits, *measures, *RATIOS]
    signal_cols = [*fitted_cols, *EXTRA_CHARGE_COLUMNS]
    signals_df = (
        trips_df.withColumns(waits | measures)
        .select("record_id", *waits, *measures, *EXTRA_CHARGE_COLUMNS)
        .withColumns({name: cbrt(name) for name in waits})
        .withColumns({name: _signed_log(name) for name in measures})
        .withColumns(
            {
                name: expr(f"{numerator} - {denominator}")
                for name, (numerator, denominator) in RATIOS.items()
            }
        )
    )
    scales = _fit_robust_scales(signals_df, fitted_cols)
    log_fare, _ = scales.get("fare", (0, 0))
    median_fare = max(math.expm1(min(log_fare, 100)) / 100, 1)
    squared_deviations = {
        name: expr(f"pow(({name} - {centre!r}D) * {1 / spread!r}D, 2)")
        for name, (centre, spread) in scales.items()
    } | {
        name: _squared_charge_deviation(name, median_fare)
        for name in EXTRA_CHARGE_COLUMNS
    }
    n_signals = " + ".join(f"int({name} IS NOT NULL)" for name in signal_cols)
    sum_of_squares = expr(" + ".join(f"coalesce({name}, 0)" for name in signal_cols))
    main_signal_position = array_position("squares", array_max("squares")).cast("int")
    return (
        signals_df.withColumns(squared_deviations)
        .withColumns({"squares": array(*signal_cols), "n_signals": expr(n_signals)})
        .select(
            "record_id",
            sqrt(sum_of_squares / greatest("n_signals", lit(1))).alias("anomaly_score"),
            try_element_at(lit(signal_cols), main_signal_position).alias("main_signal"),
            "n_signals",
        )
    )


def _signed_log(col_name: str) -> Column:
    """Apply a symmetric log transform, near-linear below 0.01. NaN is null; infinity is capped."""
    return expr(
        f"nanvl(signum({col_name}), NULL) * least(log1p(100 * abs(double({col_name}))), 1000)"
    )


def _squared_charge_deviation(col_name: str, median_fare: float) -> Column:
    """Return the squared deviation of a tip, toll or fee. NaN is null; infinity is capped."""
    sign = expr(f"nanvl(signum({col_name}), NULL)")
    multiplier = FARE_SIZED_EXTRA * when(sign < 0, NEGATIVE_EXTRA_FACTOR).otherwise(
        sign
    )
    return multiplier**2 * least(F.abs(col_name) / median_fare, lit(1e9))


def _fit_robust_scales(
    signals_df: DataFrame, signal_cols: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Estimate each signal's median and robust standard deviation, skipping all-null signals."""
    binned_cols = {
        name: expr(f"int(rint({name} * {GRID_STEPS}))") for name in signal_cols
    }
    ranks = {f"p{percent}": percentile_rank(percent) for percent in (25, 50, 75)}
    histogram_df = build_column_histograms(signals_df, binned_cols)
    quartiles_df = values_at_ranks(histogram_df, "value", ranks, within=["column_name"])
    return {
        row.column_name: (
            row.p50 / GRID_STEPS,
            max((row.p75 - row.p25) / GRID_STEPS / STANDARD_NORMAL_IQR, MIN_SPREAD),
        )
        for row in quartiles_df.filter("n_values > 0").collect()
    }


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged trip to detect anomalies that fixed validation rules miss."""
    return score_anomalies(read_table(spark, data_dir, "trips"))
