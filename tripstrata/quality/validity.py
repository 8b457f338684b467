"""Validity checks for late-arriving trips, inconsistent timestamps and unknown zone IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    format_string,
    greatest,
    least,
    month,
    posexplode,
    try_subtract,
    when,
    year,
)

from tripstrata.functions.clock import truncate_to_month, ride_seconds
from tripstrata.functions.months import parse_month_start
from tripstrata.functions.values import saturate_on_overflow
from tripstrata.layout import ROUTE_COLUMNS
from tripstrata.operators.joins import broadcast_if_small
from tripstrata.sources.dataset import read_table, read_tables

TOLERATED_MISMATCH_SECONDS = 60


def count_late_rows(trips: DataFrame) -> DataFrame:
    """Count trips by source month and pickup month, and report how many months late they arrived."""
    source_month = parse_month_start("source_month")
    pickup_month = col("began")
    month_label = format_string("%04d-%02d", year(pickup_month), month(pickup_month))
    months_late = (
        (year(source_month) - year(pickup_month)) * 12
        + month(source_month)
        - month(pickup_month)
    )
    file_row_count = F.sum("n_rows").over(Window.partitionBy("source_month"))
    return (
        trips.groupBy(
            "source_month", truncate_to_month("pickup_datetime").alias("began")
        )
        .agg(count("*").alias("n_rows"))
        .select(
            "source_month",
            when(pickup_month.isNotNull(), month_label).alias("pickup_month"),
            months_late.alias("months_late"),
            "n_rows",
            (col("n_rows") / file_row_count).alias("share"),
        )
    )


def audit_timestamps(
    trips: DataFrame, tolerance: int = TOLERATED_MISMATCH_SECONDS
) -> DataFrame:
    """Count out-of-order timestamps and `trip_time` mismatches per month and company."""
    is_comparable = expr("ride IS NOT NULL AND trip_time IS NOT NULL")
    abs_difference = saturate_on_overflow(
        try_subtract(greatest("ride", "trip_time"), least("ride", "trip_time"))
    )
    pickup = col("pickup_datetime")
    return (
        trips.withColumn("ride", ride_seconds())
        .withColumn("mismatch", when(is_comparable, abs_difference))
        .groupBy("source_month", "hvfhs_license_num")
        .agg(
            count("*").alias("n_rows"),
            count_if(pickup < col("request_datetime")).alias("n_pickup_before_request"),
            count_if(pickup < col("on_scene_datetime")).alias(
                "n_pickup_before_on_scene"
            ),
            count_if(col("dropoff_datetime") < pickup).alias("n_dropoff_before_pickup"),
            count("mismatch").alias("n_comparable"),
            count_if(col("mismatch") > tolerance).alias("n_time_mismatch"),
            F.max("mismatch").alias("max_mismatch_seconds"),
        )
    )


def find_unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip zone IDs missing from `zones`, with their counts and first and last months."""
    known_zones = broadcast_if_small(zones.select("location_id"))
    return (
        trips.select(
            "source_month",
            posexplode(array(*ROUTE_COLUMNS)).alias("end", "location_id"),
        )
        .filter("location_id IS NOT NULL")
        .join(known_zones, "location_id", "left_anti")
        .groupBy("location_id")
        .agg(
            count_if(col("end") == 0).alias("n_pickups"),
            count_if(col("end") == 1).alias("n_dropoffs"),
            F.min("source_month").alias("first_month"),
            F.max("source_month").alias("last_month"),
        )
    )


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's trip counts by pickup month to identify late-arriving rows."""
    return count_late_rows(read_table(spark, data_dir, "trips"))


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid or inconsistent timestamps by company and month."""
    return audit_timestamps(read_table(spark, data_dir, "trips"))


def unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickup and drop-off zone IDs missing from the zone lookup table."""
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    return find_unknown_zones(trips, zones)
