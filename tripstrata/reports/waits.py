"""Reports on wait times, ride durations and service request fulfilment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    hour,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tripstrata.functions.clock import ride_seconds, wait_seconds
from tripstrata.functions.values import is_flag_set
from tripstrata.operators.quantiles import (
    build_histogram,
    medians,
    percentile_rank,
    values_at_ranks,
)
from tripstrata.sources.dataset import read_table

SERVICES = ("shared", "wav")

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_wait_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of non-negative wait times by pickup zone and request hour."""
    waits = trips.select(
        "pulocationid",
        hour("request_datetime").alias("request_hour"),
        wait_seconds().alias("wait"),
    ).filter("wait >= 0")
    group_keys = ["pulocationid", "request_hour"]
    ranks = {
        f"p{percentile}_seconds": percentile_rank(percentile)
        for percentile in percentiles
    }
    return values_at_ranks(
        build_histogram(waits, waits.columns), "wait", ranks, within=group_keys
    ).select(*group_keys, col("n_values").alias("n_trips"), *ranks)


def estimate_duration_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate monthly quantiles of wait time and ride duration using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    durations = {"time_to_pickup": wait_seconds(), "time_to_arrival": ride_seconds()}
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "approx_seconds"
            ),
        )
        for name in durations
    ]
    quantiles = arrays_zip(lit(list(percentiles)).alias("pct"), "approx_seconds")
    return (
        trips.withColumns(durations)
        .groupBy("source_month")
        .agg(array(*summaries).alias("summaries"))
        .select("source_month", inline("summaries"))
        .filter("n_values > 0")
        .select("source_month", "measure", "n_values", inline(quantiles))
        .select("source_month", "measure", "pct", "n_values", "approx_seconds")
    )


def measure_fulfilment(trips: DataFrame) -> DataFrame:
    """Compute request counts, fulfilment rate and median wait per month, company and service."""
    group_keys = ["source_month", "hvfhs_license_num", "service"]
    service_structs = []
    for service in SERVICES:
        requested = is_flag_set(f"{service}_request_flag")
        matched = is_flag_set(f"{service}_match_flag")
        service_structs.append(
            struct(
                lit(service).alias("service"),
                requested.alias("requested"),
                matched.alias("matched"),
                when(requested & matched & (wait_seconds() >= 0), wait_seconds()).alias(
                    "wait"
                ),
            )
        )
    requests = trips.select(*group_keys[:2], inline(array(*service_structs)))
    count_conditions = {
        "n_requested": col("requested"),
        "n_fulfilled": expr("requested AND matched"),
        "n_unrequested": expr("matched AND NOT requested"),
    }
    histogram = build_histogram(requests, requests.columns)
    return medians(
        histogram, "wait", within=group_keys, tallies=count_conditions
    ).select(
        *group_keys,
        *count_conditions,
        try_divide("n_fulfilled", "n_requested").alias("fulfilment_rate"),
        col("median").alias("median_wait_seconds"),
    )


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report p50, p90 and p99 wait times by pickup zone and hour."""
    return compute_wait_percentiles(read_table(spark, data_dir, "trips"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly distribution of wait times and ride durations."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "trips"))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fulfilment rates for shared ride and wheelchair-accessible vehicle requests."""
    return measure_fulfilment(read_table(spark, data_dir, "trips"))
