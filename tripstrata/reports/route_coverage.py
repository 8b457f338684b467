"""Approximate distinct routes per company, stored as mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tripstrata.layout import ROUTE_COLUMNS, build_schema
from tripstrata.operators.profile import SKETCH_BITS
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.commits import TableFolder
from tripstrata.sources.dataset import read_table

SUMMARY_SCHEMA = (
    build_schema("hvfhs_license_num", "source_month")
    .add("n_trips", "long")
    .add("routes", "binary")
)


def write_route_sketches(trips: DataFrame, path: str) -> None:
    """Write one sketch per company and month, overwriting only the month partitions in `trips`.

    To add a month incrementally, pass only that month's trips.
    """
    sketches = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .select(
            "hvfhs_license_num", "source_month", xxhash64(*ROUTE_COLUMNS).alias("route")
        )
        .groupBy("hvfhs_license_num", "source_month")
        .agg(
            count("*").alias("n_trips"),
            hll_sketch_agg("route", SKETCH_BITS).alias("routes"),
        )
    )
    with TableFolder(trips.sparkSession, path).commit() as transaction:
        transaction.write("", sketches, "source_month")
        transaction.replace(
            "", TableFolder(trips.sparkSession, transaction.path).names("")
        )


def report_route_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Estimate monthly and cumulative distinct routes per company using only stored sketches."""
    cumulative_window = Window.partitionBy("hvfhs_license_num").orderBy("source_month")
    return (
        TableFolder(spark, path)
        .read("", SUMMARY_SCHEMA)
        .select(
            "hvfhs_license_num",
            "source_month",
            "n_trips",
            hll_sketch_estimate("routes").alias("month_routes"),
            hll_sketch_estimate(hll_union_agg("routes").over(cumulative_window)).alias(
                "routes_to_date"
            ),
        )
    )


def running_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches for all staged months and report cumulative distinct routes per company."""
    path = create_workspace(spark, "route-summaries")
    write_route_sketches(read_table(spark, data_dir, "trips"), path)
    return report_route_coverage(spark, path)
