"""Graph reports: connected components of dispatch bases and PageRank of zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from tripstrata.functions.values import normalize_code
from tripstrata.operators.components import with_connected_component
from tripstrata.operators.groups import with_group_aggregates
from tripstrata.operators.pagerank import page_rank
from tripstrata.reports.routes import count_routes
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table

BASE_COLUMNS = ("dispatching_base_num", "originating_base_num")


def find_base_networks(trips: DataFrame) -> DataFrame:
    """Assign each base to its connected component in the graph of trip transfers between bases.

    Base pairs are deduplicated first, so codes are normalized once per pair instead of per trip.
    """
    raw_pairs = trips.select(*BASE_COLUMNS).distinct()
    edges = checkpoint(
        raw_pairs.select(*[normalize_code(name).alias(name) for name in BASE_COLUMNS])
    )
    bases = (
        edges.select(explode(array(*BASE_COLUMNS)).alias("base_num"))
        .dropna()
        .distinct()
    )
    components = with_connected_component(bases, "base_num", edges, "network_id")
    aggregates = {"network_size": (F.sum, lit(1))}
    return with_group_aggregates(
        components, ["network_id"], aggregates, spread_by=["base_num"]
    )


def rank_zones_by_flow(trips: DataFrame) -> DataFrame:
    """Return each zone's pickup count, drop-off count and trip-weighted PageRank."""
    edges = checkpoint(count_routes(trips).toDF("source", "target", "weight"))
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, n_out, n_in)"
        )
        .groupBy("node")
        .agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "location_id"
    )


def base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the networks of bases connected by trip transfers."""
    return find_base_networks(read_table(spark, data_dir, "trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's PageRank, an estimate of its long-run share of vehicles."""
    return rank_zones_by_flow(read_table(spark, data_dir, "trips"))
