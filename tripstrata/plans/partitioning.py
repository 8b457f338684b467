"""Alternative partition layouts for trips: snapshots by run date, and a copy by pickup date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from tripstrata.functions.clock import to_local_date
from tripstrata.functions.months import month_range, resolve_run_date
from tripstrata.layout import CONTEXTS, RECORD_SCHEMA, ROW_KEY, build_schema
from tripstrata.operators.contexts import split_contexts
from tripstrata.plans.ingest import assign_output_keys
from tripstrata.runtime.session import run_concurrently
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.commits import TableFolder
from tripstrata.sources.dataset import PREVIOUS_RUN_DATE, RUN_DATE, read_table
from tripstrata.sources.tables import read_if_present


def write_dated_snapshot(
    records: DataFrame, output_dir: str, run_date: str | None = None
) -> None:
    """Write the raw tables partitioned by run date, overwriting only that date's partition.

    All four tables are updated in one commit. An empty rerun also overwrites its partition.
    """
    run_date = resolve_run_date(run_date)
    tables = split_contexts(
        assign_output_keys(records, records.count(), run_date), ROW_KEY
    )

    folder = TableFolder(records.sparkSession, output_dir)
    partition = f"processed_date={run_date}"
    with folder.commit() as txn:

        def write_partition(name: str, table: DataFrame) -> None:
            txn.write(f"{name}/{partition}", table.drop("processed_date"))
            txn.replace(name, [partition])

        run_concurrently(
            folder.spark, [partial(write_partition, *entry) for entry in tables.items()]
        )


def read_dated_snapshots(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read all snapshots of one table written by `write_dated_snapshot`."""
    return TableFolder(spark, output_dir).read(
        table, build_schema(*ROW_KEY, *CONTEXTS[table])
    )


def write_by_pickup_date(records: DataFrame, path: str) -> None:
    """Write complete months to a table partitioned by pickup date.

    Each date is subpartitioned by source month, so late-arriving rows are added without rewriting
    the date, and reloading a month overwrites its rows instead of duplicating them.
    Rebalancing writes a small date partition as one file and splits a large one across tasks.
    """
    (
        records.withColumn("pickup_date", to_local_date("pickup_datetime"))
        .hint("rebalance", "pickup_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pickup_date", "source_month")
        .parquet(path)
    )


def read_by_pickup_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_by_pickup_date`. Filters on `pickup_date` prune partitions."""
    return read_if_present(
        spark, path, StructType([*RECORD_SCHEMA]).add("pickup_date", "date")
    )


def partitioned_raw_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two snapshots, overwrite the second with fewer months, and return the fare table."""
    trips = read_table(spark, data_dir, "trips")
    half_year_df = trips.filter(
        col("source_month").isin(month_range("2025-01", "2025-06"))
    )
    output_dir = create_workspace(spark, "snapshots")
    write_dated_snapshot(trips, output_dir, PREVIOUS_RUN_DATE)
    write_dated_snapshot(trips, output_dir, RUN_DATE)
    write_dated_snapshot(half_year_df, output_dir, RUN_DATE)
    return read_dated_snapshots(spark, output_dir, "raw_fare_payment")


def pickup_day_layout(
    spark: SparkSession, data_dir: str, split_month: str = "2025-03"
) -> DataFrame:
    """Write trips partitioned by pickup date in two loads, and summarise each date."""
    trips = read_table(spark, data_dir, "trips")
    path = create_workspace(spark, "pickup-days")
    write_by_pickup_date(trips.filter(col("source_month") < split_month), path)
    write_by_pickup_date(trips.filter(col("source_month") >= split_month), path)
    return (
        read_by_pickup_date(spark, path)
        .groupBy("pickup_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("source_month").alias("n_source_months"),
            F.max("source_month").alias("last_source_month"),
        )
    )
