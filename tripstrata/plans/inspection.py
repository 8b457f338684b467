"""Inspect a monthly file: row count, schema, preview rows and context map validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripstrata.functions.clock import ride_seconds, wait_seconds
from tripstrata.layout import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    CONTEXTS,
    FLAG_COLUMNS,
    LINEAGE_COLUMNS,
    ContextMap,
)
from tripstrata.operators.contexts import check_contexts
from tripstrata.operators.joins import union_all
from tripstrata.sources.dataset import read_table, table_path
from tripstrata.sources.monthly_file import MonthlyFile
from tripstrata.sources.tables import create_metadata_df

PREVIEW_ROWS = 10

TIMESTAMP_COLUMNS = ("request_datetime", "pickup_datetime", "dropoff_datetime")
MEASURE_COLUMNS = ("trip_miles", "trip_time", "driver_pay")


@dataclass(frozen=True)
class MonthCheckResult:
    """Result of `check_month`. `preview` and `durations` both cover the file's first rows."""

    n_rows: int
    columns: list[str]
    preview: DataFrame
    durations: DataFrame


def select_durations(
    trips: DataFrame, *keys: str, as_intervals: bool = False
) -> DataFrame:
    """Select each trip's wait and ride durations with its codes, distance, reported time and pay.

    Durations are wall-clock differences, in whole seconds or as exact intervals. Negative values
    are kept because they are the data quality issues this output is meant to expose.
    """
    request, pickup, dropoff = map(col, TIMESTAMP_COLUMNS)
    wait_duration = pickup - request if as_intervals else wait_seconds()
    ride_duration = dropoff - pickup if as_intervals else ride_seconds()
    return trips.select(
        *keys,
        *CODE_COLUMNS,
        *TIMESTAMP_COLUMNS,
        wait_duration.alias("time_to_pickup"),
        ride_duration.alias("time_to_arrival"),
        *MEASURE_COLUMNS,
    )


def check_month(
    spark: SparkSession,
    path: str,
    preview_rows: int = PREVIEW_ROWS,
    as_intervals: bool = False,
) -> MonthCheckResult:
    """Return a monthly file's row count, columns and preview. Raise if the file is missing."""
    return check_file(MonthlyFile(spark, path), preview_rows, as_intervals)


def check_file(
    file: MonthlyFile, preview_rows: int = PREVIEW_ROWS, as_intervals: bool = False
) -> MonthCheckResult:
    """Run the same checks as `check_month` on a file that is already open."""
    preview = file.head(preview_rows)
    durations = select_durations(preview, "trip_id", as_intervals=as_intervals)
    return MonthCheckResult(file.count(), file.rows.columns, preview, durations)


def report_assignments(
    spark: SparkSession, checks: Mapping[str, tuple[DataFrame, ContextMap]]
) -> DataFrame:
    """Validate each table against its context map, returning one row per check and column."""
    rows = [
        (check_name, *assignment)
        for check_name, (table, contexts) in checks.items()
        for assignment in check_contexts(table.drop(*LINEAGE_COLUMNS).columns, contexts)
    ]
    schema = "check_name string, column_name string, n_listed int, status string"
    return create_metadata_df(spark, rows, schema)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest monthly file exactly as published."""
    return MonthlyFile(spark, table_path(data_dir, "month_trips")).rows


def column_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the code, timestamp and measure columns of the latest month."""
    return parquet_scan(spark, data_dir).select(
        *CODE_COLUMNS, *TIMESTAMP_COLUMNS, *MEASURE_COLUMNS
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's row and column counts."""
    df = parquet_scan(spark, data_dir)
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the latest month, with their positions."""
    return check_month(spark, table_path(data_dir, "month_trips")).preview


def month_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return durations for the latest month's first ten trips, with total row and column counts."""
    result = check_month(spark, table_path(data_dir, "month_trips"))
    return result.durations.withColumns(
        {
            "total_rows": lit(result.n_rows).cast("long"),
            "total_columns": lit(len(result.columns)),
        }
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait and ride durations of every staged trip, in seconds."""
    return select_durations(read_table(spark, data_dir, "trips"), "record_id")


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns of the current and legacy file schemas."""
    return union_all(
        MonthlyFile(spark, table_path(data_dir, name))
        .describe()
        .select(lit(name).alias("table_name"), "*")
        for name in ("month_trips", "legacy_trips")
    )


def context_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the default context map on both schemas, and an edited map on the current one.

    The edited map drops tolls and adds tips and a surge fee to the flags: one error of each kind.
    """
    current_df = read_table(spark, data_dir, "month_trips")
    legacy_df = read_table(spark, data_dir, "legacy_trips")
    edited_contexts = {
        **CONTEXTS,
        "raw_fare_payment": [name for name in AMOUNT_COLUMNS if name != "tolls"],
        "raw_request_flags": [*FLAG_COLUMNS, "tips", "surge_fee"],
    }
    checks = {
        "current": (current_df, CONTEXTS),
        "legacy": (legacy_df, CONTEXTS),
        "edited": (current_df, edited_contexts),
    }
    return report_assignments(spark, checks)
