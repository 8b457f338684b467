"""Trip counts for publication, with a minimum cell size to limit re-identification risk.

A single trip between two zones at a known hour can identify its rider. Dropping such trips would
bias totals against low-volume areas, so they are rolled up into coarser cells until they meet the
threshold. Trips are counted once, and each subsequent level only re-aggregates those counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripstrata.functions.clock import (
    to_local_date,
    truncate_to_hour,
    truncate_to_month,
)
from tripstrata.layout import ROUTE_COLUMNS
from tripstrata.operators.joins import union_all
from tripstrata.operators.zones import with_zone_columns
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_tables

MIN_TRIPS = 5
BOROUGHS = ("pickup_borough", "dropoff_borough")


def pool_rare_flows(
    trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Count each trip once, in the finest-grained cell with at least `min_trips` remaining trips.

    `level` is `zone_hour`, `zone_day`, `borough_day` or `borough_month`, with periods based on
    pickup time. Any remaining trips form a single `rest` row with no time or location. Null times,
    zones and boroughs are grouped like any other value. The threshold masks rare trips but does
    not provide differential privacy.
    """
    day = to_local_date("period_start").cast("timestamp_ntz")
    rollup_levels = {
        "zone_day": (day, (*ROUTE_COLUMNS, *BOROUGHS)),
        "borough_day": (day, BOROUGHS),
        "borough_month": (
            truncate_to_month("period_start").cast("timestamp_ntz"),
            BOROUGHS,
        ),
    }
    hourly_groups = trips.groupBy(
        truncate_to_hour("pickup_datetime").alias("period_start"), *ROUTE_COLUMNS
    )
    hourly_counts = hourly_groups.agg(count("*").alias("n_trips"))
    cells = checkpoint(with_zone_columns(hourly_counts, zones, "borough"))
    cells_by_level = {"zone_hour": cells}
    is_rare = col("n_trips") < min_trips
    total_trips = F.sum("n_trips").alias("n_trips")
    for level, (period, location_columns) in rollup_levels.items():
        rare_groups = cells.filter(is_rare).groupBy(
            period.alias("period_start"), *location_columns
        )
        cells_by_level[level] = cells = checkpoint(rare_groups.agg(total_trips))
    publishable = [
        df.filter(~is_rare).withColumn("level", lit(name))
        for name, df in cells_by_level.items()
    ]
    remainder = (
        cells.filter(is_rare).groupBy(lit("rest").alias("level")).agg(total_trips)
    )
    columns = ("level", "period_start", *ROUTE_COLUMNS, *BOROUGHS, "n_trips")
    return union_all([*publishable, remainder]).select(*columns)


def publishable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged trips by time and route, rolling up small cells for publication."""
    return pool_rare_flows(*read_tables(spark, data_dir, "trips", "zones"))
