"""Detect exact and near-duplicate trips, and audit candidate keys for uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from tripstrata.functions.clock import MICROS_PER_SECOND, epoch_micros
from tripstrata.layout import ROUTE_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from tripstrata.operators.copies import order_timestamps_first
from tripstrata.operators.joins import union_all
from tripstrata.operators.proximity import group_nearby
from tripstrata.sources.dataset import read_table

NEAR_DUPLICATE_SECONDS = 30

CANDIDATE_KEYS = {
    "base_pickup": ("dispatching_base_num", "pickup_datetime"),
    "base_times": TRIP_KEY,
    "base_times_zones": (*TRIP_KEY, *ROUTE_COLUMNS),
}


def drop_exact_duplicates(records: DataFrame) -> DataFrame:
    """Deduplicate on all trip columns, keeping the earliest record and adding `n_copies`."""
    return (
        records.groupBy(*order_timestamps_first(records, TRIP_COLUMNS))
        .agg(
            F.min(struct("source_month", "record_id")).alias("first"),
            count("*").alias("n_copies"),
        )
        .select("first.record_id", "first.source_month", *TRIP_COLUMNS, "n_copies")
    )


def audit_keys(
    trips: DataFrame, candidate_keys: Mapping[str, Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count each candidate key's duplicate values, and those shared by non-identical trips.

    All candidates reuse the same distinct rows, so the wide shuffle happens only once.
    """
    distinct_trips = trips.groupBy(*TRIP_COLUMNS).agg(count("*").alias("n_copies"))

    def audit_key(name: str, key_columns: Sequence[str]) -> DataFrame:
        has_null = expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
        return (
            distinct_trips.groupBy(*key_columns)
            .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_versions"))
            .agg(
                lit(name).alias("candidate"),
                count("*").alias("n_keys"),
                count_if(col("n_rows") > 1).alias("n_shared_keys"),
                count_if(col("n_versions") > 1).alias("n_conflicting_keys"),
                F.max("n_rows").alias("max_rows"),
                F.sum(when(has_null, col("n_rows"))).alias("n_rows_with_null"),
            )
        )

    return union_all(
        audit_key(name, key) for name, key in candidate_keys.items()
    ).fillna(0)


def group_near_duplicates(
    records: DataFrame, seconds: int = NEAR_DUPLICATE_SECONDS
) -> DataFrame:
    """Group records of the same trip that were redelivered with slightly different timestamps.

    Two records match if they share a base and route, and both their pickup and drop-off times
    are at most `seconds` apart. Groups are the connected components of these matches.
    """
    key_columns = ("dispatching_base_num", *ROUTE_COLUMNS)
    points = records.dropna(
        subset=[*key_columns, "pickup_datetime", "dropoff_datetime"]
    ).select(
        *key_columns,
        col("record_id").alias("id"),
        epoch_micros("pickup_datetime").alias("x"),
        epoch_micros("dropoff_datetime").alias("y"),
    )
    groups = group_nearby(points, key_columns, seconds * MICROS_PER_SECOND)
    return groups.withColumnRenamed("id", "record_id")


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips with exact duplicates removed."""
    return drop_exact_duplicates(read_table(spark, data_dir, "trips"))


def candidate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the uniqueness of three composite keys built from base, timestamps and zones."""
    return audit_keys(read_table(spark, data_dir, "trips"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate staged trips using a 30-second tolerance."""
    return group_near_duplicates(read_table(spark, data_dir, "trips"))
