"""Reports on passenger fares and driver pay."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    lit,
)

from tripstrata.functions.clock import to_local_date
from tripstrata.functions.values import finite_or_null, total
from tripstrata.layout import AMOUNT_COLUMNS, ROW_KEY
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.operators.copies import filter_unique_keys
from tripstrata.sources.dataset import read_stored_tables, read_table
from tripstrata.sources.raw_layer import filter_by_runs, get_latest_runs

DAILY_SUMMARY_COLUMNS = {
    "raw_dispatch_base": ["hvfhs_license_num"],
    "raw_trip_time_location": ["pickup_datetime", "trip_miles"],
    "raw_fare_payment": ["base_passenger_fare", "driver_pay"],
}


def roll_up_fares(trips: DataFrame) -> DataFrame:
    """Sum each amount column by month, company and base, with subtotals and a grand total.

    Trips are pre-aggregated by base because a direct rollup would expand each trip into four rows.
    """
    group_keys = ["source_month", "hvfhs_license_num", "dispatching_base_num"]
    base_totals = trips.groupBy(*group_keys).agg(
        count("*").alias("n_trips"),
        *[F.sum(finite_or_null(name)).alias(name) for name in AMOUNT_COLUMNS],
    )
    total_exprs = [
        expr(f"round(coalesce(sum({name}), 0), 2)").alias(name)
        for name in ("n_trips", *AMOUNT_COLUMNS)
    ]
    level = lit(["base", "license", "month"])[bit_count(grouping_id())]
    subtotals = base_totals.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(level.alias("total_level"), *total_exprs)
    # Computed separately because a rollup of an empty table returns no grand total row.
    grand_total = base_totals.agg(lit("all").alias("total_level"), *total_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "total_level", *group_keys, "n_trips", *AMOUNT_COLUMNS
    )


def compare_pay_rates(trips: DataFrame) -> DataFrame:
    """Compute pay per mile, hour and fare dollar over trips where all four values are positive."""
    for name in ("trip_miles", "trip_time", "base_passenger_fare", "driver_pay"):
        trips = trips.filter((col(name) > 0) & finite_or_null(name).isNotNull())
    total_pay = F.sum("driver_pay")
    return trips.groupBy("source_month", "hvfhs_license_num").agg(
        count("*").alias("n_trips"),
        (total_pay / F.sum("trip_miles")).alias("pay_per_mile"),
        (total_pay / F.sum(col("trip_time").cast("double")) * 3600).alias(
            "pay_per_hour"
        ),
        (total_pay / F.sum("base_passenger_fare")).alias("pay_share"),
        count_if(col("driver_pay") > col("base_passenger_fare")).alias(
            "n_pay_above_fare"
        ),
    )


def summarise_daily_trips(
    tables: Mapping[str, DataFrame], ledger: DataFrame
) -> DataFrame:
    """Aggregate daily trips, miles, fares and pay per company from each month's latest completed run.

    A trip is included only if its key appears exactly once in each of the three input tables.
    """
    latest_runs = get_latest_runs(ledger)
    filtered_tables = {
        name: filter_unique_keys(
            filter_by_runs(tables[name], latest_runs).select(*ROW_KEY, *columns),
            ROW_KEY,
        )
        for name, columns in DAILY_SUMMARY_COLUMNS.items()
    }
    return (
        rejoin_contexts(filtered_tables, ROW_KEY)
        .groupBy(
            to_local_date("pickup_datetime").alias("pickup_date"), "hvfhs_license_num"
        )
        .agg(
            count("*").alias("n_trips"),
            total("trip_miles").alias("total_miles"),
            total("base_passenger_fare").alias("total_fare"),
            total("driver_pay").alias("total_driver_pay"),
        )
    )


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals for every fare component at the base, company, month and overall levels."""
    return roll_up_fares(read_table(spark, data_dir, "trips"))


def driver_pay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driver pay per mile, hour and fare dollar by company and month."""
    return compare_pay_rates(read_table(spark, data_dir, "trips"))


def daily_license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals per company from the stored raw tables, using only completed runs."""
    ledger = read_table(spark, data_dir, "loaded_months")
    return summarise_daily_trips(
        read_stored_tables(spark, data_dir, DAILY_SUMMARY_COLUMNS), ledger
    )
