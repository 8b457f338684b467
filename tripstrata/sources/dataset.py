"""Readers for a dataset folder, which holds one `<table>.parquet` file or folder per table.

Every query of the form `query(spark, data_dir)` reads its tables from such a folder. The README
lists the tables.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.runtime.session import run_concurrently

# Queries pin their run dates so that their results are reproducible. Jobs default to today.
RUN_DATE = "20260308"
PREVIOUS_RUN_DATE = "20260307"

# Maps each raw table to the dataset table that holds its rows from previous runs.
STORED_TABLES = {
    "raw_dispatch_base": "stored_dispatch",
    "raw_trip_time_location": "stored_time_location",
    "raw_fare_payment": "stored_fare",
    "raw_request_flags": "stored_flags",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several dataset tables, listing and opening their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_stored_tables(
    spark: SparkSession, data_dir: str, contexts: Iterable[str] = STORED_TABLES
) -> dict[str, DataFrame]:
    """Read the raw tables from previous runs, keyed by context name."""
    table_names = {context: STORED_TABLES[context] for context in contexts}
    return dict(zip(table_names, read_tables(spark, data_dir, *table_names.values())))
