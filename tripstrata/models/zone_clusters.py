"""K-means clustering of pickup zones by hourly demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    hour,
    lit,
    map_from_entries,
    struct,
)

from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table

MIN_TRIPS = 20
MAX_STARTS = 20


def build_hourly_profiles(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Return `n_trips` and `profile` (24 hourly shares) per pickup zone with at least `min_trips`."""
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    shares_sql = "transform(sequence(0, 23), h -> coalesce(try_element_at(by_hour, h), 0) / n_trips)"
    return (
        trips.dropna(subset=["pulocationid", "pickup_datetime"])
        .groupBy("pulocationid", hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("n_trips"), counts_by_hour.alias("by_hour"))
        .filter(col("n_trips") >= min_trips)
        .selectExpr("pulocationid", "n_trips", f"{shares_sql} AS profile")
    )


def cluster_zones(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return each zone's cluster, numbered by smallest zone id, and its distance to the centroid.

    K-means runs to convergence, so every zone is nearest to its own cluster's mean. Fewer than
    `n_clusters` clusters are returned only if there are fewer distinct profiles.
    """
    zones = checkpoint(build_hourly_profiles(trips, min_trips))
    distinct_profiles = zones.select("profile").distinct().take(n_clusters + 1)
    if len(distinct_profiles) <= n_clusters:
        return _assign_clusters(zones, [row.profile for row in distinct_profiles])[0]

    features = zones.select(array_to_vector("profile").alias("features"))
    for seed in range(MAX_STARTS):
        model = KMeans(k=n_clusters, seed=seed, maxIter=1000, tol=1e-12).fit(features)
        assignments, n_nonempty = _assign_clusters(
            zones, [centroid.tolist() for centroid in model.clusterCenters()]
        )
        if n_nonempty == n_clusters:
            return assignments
    raise RuntimeError(f"k-means left a cluster empty in each of {MAX_STARTS} starts")


def _assign_clusters(
    zones: DataFrame, centroids: list[list[float]]
) -> tuple[DataFrame, int]:
    """Return each zone's nearest-centroid assignment and the number of non-empty clusters."""
    centroid_array = lit(centroids).cast("array<array<double>>")
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    )
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square))"
    )
    nearest = zones.withColumn("centres", centroid_array).selectExpr(
        "pulocationid",
        "n_trips",
        f"array_min(transform(centres, (centre, i) -> struct({distance_sql} AS distance, i))) AS own",
    )
    nonempty_clusters = (
        nearest.groupBy("own.i")
        .agg(F.min("pulocationid").alias("first_zone"))
        .collect()
    )
    cluster_order = [
        row.i for row in sorted(nonempty_clusters, key=lambda row: row.first_zone)
    ]
    cluster_id = array_position(lit(cluster_order).cast("array<int>"), col("own.i")) - 1
    assignments = nearest.select(
        "pulocationid",
        "n_trips",
        cluster_id.cast("int").alias("cluster_id"),
        col("own.distance").alias("centre_distance"),
    )
    return assignments, len(cluster_order)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_zones(read_table(spark, data_dir, "trips"))
