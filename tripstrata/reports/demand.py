"""Demand over time: daily pickups per zone and peak concurrent trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
)

from tripstrata.functions.clock import to_local_date, epoch_hour
from tripstrata.operators.running import with_running_aggregates
from tripstrata.sources.dataset import read_table, read_tables


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Return `n_pickups` per `location_id` and `pickup_date`, omitting days with no pickups."""
    return (
        trips.dropna(subset=["pulocationid", "pickup_datetime"])
        .groupBy(
            col("pulocationid").alias("location_id"),
            to_local_date("pickup_datetime").alias("pickup_date"),
        )
        .agg(count("*").alias("n_pickups"))
    )


def fill_missing_days(
    daily_pickups: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return pickups for every zone and day in the inclusive date range, filling gaps with 0."""
    dates = explode(sequence(lit(start_date), lit(end_date))).alias("pickup_date")
    pickups_in_range = daily_pickups.filter(
        col("pickup_date").between(start_date, end_date)
    )
    return (
        zones.select("location_id", dates)
        .join(pickups_in_range, ["location_id", "pickup_date"], "left")
        .fillna({"n_pickups": 0})
    )


def compute_zone_trends(
    trips: DataFrame, zones: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily pickups per zone with a rolling seven-day total and a seven-day lag."""
    series = fill_missing_days(
        count_daily_pickups(trips), zones, start_date - timedelta(days=7), end_date
    )
    zone_window = Window.partitionBy("location_id").orderBy("pickup_date")
    return series.withColumns(
        {
            "pickups_7d": F.sum("n_pickups").over(zone_window.rowsBetween(-6, 0)),
            "pickups_week_before": lag("n_pickups", 7).over(zone_window),
        }
    ).filter(col("pickup_date") >= start_date)


def find_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per company and day, and when it was reached.

    Each pickup counts as +1 and each drop-off as -1. The running total is carried across hourly
    blocks, which avoids a self-join and limits each sort to one hour of events.
    """
    deltas = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "hvfhs_license_num",
            "posexplode(array(dropoff_datetime, pickup_datetime)) AS (is_pickup, moment)",
        )
        .groupBy("hvfhs_license_num", "moment")
        .agg(F.sum("is_pickup").alias("pickups"), count("*").alias("events"))
        .withColumns(
            {"change": expr("2 * pickups - events"), "hour": epoch_hour("moment")}
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        {"under_way_before": "change"},
        within=["hvfhs_license_num"],
        blocks=["hour"],
        order_by="moment",
    )
    active_trips = coalesce("under_way_before", lit(0)) + col("change")
    return (
        running_totals.filter("pickups > 0")
        .groupBy("hvfhs_license_num", to_local_date("moment").alias("pickup_date"))
        .agg(
            F.sum("pickups").alias("n_pickups"),
            F.max(active_trips).alias("peak_trips"),
            F.min(struct(-active_trips, "moment"))["moment"].alias("peak_at"),
        )
    )


def zone_demand_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 10, 1),
    end_date: date = date(2025, 7, 31),
) -> DataFrame:
    """Report a gap-filled time series of daily pickups per zone, with weekly comparisons."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return compute_zone_trends(trips, zones, start_date, end_date)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily peak of concurrent trips, a proxy for required fleet size."""
    return find_daily_peak_concurrency(read_table(spark, data_dir, "trips"))
