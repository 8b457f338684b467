"""Enrich trips with pickup and dropoff attributes from the zone lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripstrata.operators.joins import broadcast_if_small

ZONE_IDS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


def with_zone_columns(
    trips: DataFrame,
    zones: DataFrame,
    *columns: str,
    ends: Sequence[str] = tuple(ZONE_IDS),
) -> DataFrame:
    """Add `pickup_<column>` and `dropoff_<column>`; null where the zone is null or unknown."""
    lookup = broadcast_if_small(
        zones.select(col("location_id").alias("_zone"), *columns)
    )
    for end in ends:
        prefixed = lookup.toDF("_zone", *[f"{end}_{column}" for column in columns])
        trips = trips.join(prefixed, col(ZONE_IDS[end]) == col("_zone"), "left").drop(
            "_zone"
        )
    return trips
