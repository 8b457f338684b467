"""Reports on routes. A route is an ordered (pickup zone, drop-off zone) pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from tripstrata.functions.values import finite_or_null
from tripstrata.layout import ROUTE_COLUMNS
from tripstrata.operators.joins import prepare_lookup
from tripstrata.operators.quantiles import (
    build_histogram,
    lower_median_rank,
    medians,
    values_at_ranks,
)
from tripstrata.operators.zones import with_zone_columns
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table, read_tables

FREQUENT_SHARE = 0.0015
OUTLIER_FACTOR = 4


def count_routes(trips: DataFrame) -> DataFrame:
    """Return `n_trips` per route, excluding trips with a null pickup or drop-off zone."""
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("n_trips"))
    )


def rank_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent destinations per pickup zone, breaking ties by lowest ID."""
    route_counts = count_routes(trips)
    rank_window = Window.partitionBy("pulocationid").orderBy(
        desc("n_trips"), "dolocationid"
    )
    # With row_number as the only window function, Spark applies the limit per task before the shuffle.
    top_destinations = route_counts.withColumn(
        "route_rank", row_number().over(rank_window)
    ).filter(col("route_rank") <= top_n)
    pickup_counts = route_counts.groupBy("pulocationid").agg(
        F.sum("n_trips").alias("n_pickups")
    )
    return with_zone_columns(
        top_destinations.join(pickup_counts, "pulocationid"), zones, "zone_name"
    ).selectExpr(
        "pulocationid",
        "route_rank",
        "dolocationid",
        "pickup_zone_name AS pickup_zone",
        "dropoff_zone_name AS dropoff_zone",
        "n_trips",
        "n_trips / n_pickups AS share",
    )


def find_frequent_routes(
    trips: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return routes that account for at least `min_share` of all trips.

    Map-side aggregation is as cheap as a sketch here, so `approx_trips` is an exact count.
    """
    route_counts = checkpoint(count_routes(trips))
    return (
        route_counts.withColumn("n_total", route_counts.agg(F.sum("n_trips")).scalar())
        .filter(col("n_trips") >= col("n_total") * min_share)
        .withColumnRenamed("n_trips", "approx_trips")
    )


def find_fare_outliers(trips: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return trips with a fare above `route_median * factor` or below `route_median / factor`."""
    fare = col("base_passenger_fare")
    valid_trips = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .filter((fare > 0) & finite_or_null("base_passenger_fare").isNotNull())
        .select("record_id", *ROUTE_COLUMNS, fare)
    )
    histogram = build_histogram(valid_trips, [*ROUTE_COLUMNS, "base_passenger_fare"])
    route_medians = values_at_ranks(
        histogram,
        "base_passenger_fare",
        {"route_median": lower_median_rank},
        within=ROUTE_COLUMNS,
    ).select(*ROUTE_COLUMNS, col("n_values").alias("route_trips"), "route_median")
    median = col("route_median")
    direction = when(fare > median * factor, "high").when(fare < median / factor, "low")
    return (
        valid_trips.join(prepare_lookup(route_medians), list(ROUTE_COLUMNS))
        .select(
            *valid_trips.columns,
            "route_trips",
            "route_median",
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def tabulate_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly trip counts, congestion fee counts and median trip time per borough pair."""
    group_keys = ["source_month", "pickup_borough", "dropoff_borough"]
    borough_trips = with_zone_columns(trips, zones, "borough").select(
        *group_keys,
        (finite_or_null("cbd_congestion_fee") > 0).alias("paid_fee"),
        expr("if(trip_time > 0, trip_time, NULL)").alias("seconds"),
    )
    histogram = build_histogram(borough_trips, borough_trips.columns)
    flows = medians(
        histogram, "seconds", within=group_keys, tallies={"n_cbd_fee": col("paid_fee")}
    )
    return flows.selectExpr(
        *group_keys, "n_rows AS n_trips", "n_cbd_fee", "median AS median_trip_time"
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequent destinations for each pickup zone, with zone names."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return rank_destinations(trips, zones)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent routes, which are the hot keys in any job that groups by route."""
    return find_frequent_routes(read_table(spark, data_dir, "trips"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose fare is over four times, or under a quarter of, the route median."""
    return find_fare_outliers(read_table(spark, data_dir, "trips"))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly borough-level origin-destination matrix."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return tabulate_borough_flows(trips, zones)
