"""Profile value distributions: numeric ranges, code frequencies, and drift between months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    sqrt,
    try_divide,
    when,
)

from tripstrata.functions.values import finite_or_null
from tripstrata.layout import AMOUNT_COLUMNS, CODE_COLUMNS, FLAG_COLUMNS, TRIP_COLUMNS
from tripstrata.operators.joins import prepare_lookup, union_all
from tripstrata.operators.profile import profile_distinct
from tripstrata.operators.quantiles import build_column_histograms, medians
from tripstrata.operators.running import magnitude_block, with_running_aggregates
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table
from tripstrata.sources.tables import create_metadata_df

NUMERIC_COLUMNS = ("trip_miles", "trip_time", *AMOUNT_COLUMNS)
DRIFT_COLUMNS = ("trip_miles", "trip_time", "base_passenger_fare", "driver_pay")


def profile_numeric_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute counts, range, mean, exact median and stddev over each column's finite values.

    The table is scanned once; all statistics are derived from the histogram.
    """
    value_counts = build_column_histograms(
        df, {name: finite_or_null(name).cast("double") for name in columns}
    )
    # Null-valued placeholder rows keep every column in the profile when the table is empty.
    placeholders = create_metadata_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, frequency bigint",
    )
    histogram = checkpoint(union_all([value_counts, placeholders]))
    column_medians = medians(histogram, "value", within=["column_name"])
    # Subtract the median to keep the variance numerically stable for large, clustered values.
    deviation = col("value") - col("median")
    n = col("n_values")
    frequency = col("frequency")
    sum_of_squares = F.sum(frequency * deviation**2) - try_divide(
        F.sum(frequency * deviation) ** 2, n
    )
    return (
        histogram.join(column_medians, "column_name")
        .groupBy("column_name", "n_values", "median")
        .agg(
            expr("sum(if(value = 0, frequency, 0))").alias("n_zero"),
            expr("sum(if(value < 0, frequency, 0))").alias("n_negative"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            try_divide(F.sum(frequency * col("value")), n).alias("mean_value"),
            col("median").alias("median_value"),
            when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("stddev_value"),
        )
        .drop("median")
    )


def profile_categorical_columns(
    df: DataFrame, columns: Sequence[str] = (*CODE_COLUMNS, *FLAG_COLUMNS)
) -> DataFrame:
    """Return the count, share and frequency rank of each raw value in each categorical column.

    Ranks are computed over the distinct frequencies. A table of n rows has at most sqrt(2n) of
    those per column, regardless of the column's cardinality.
    """
    value_counts = build_column_histograms(df, {name: col(name) for name in columns})
    column_window = Window.partitionBy("column_name")
    cumulative_codes = F.sum("n_codes").over(column_window.orderBy(desc("frequency")))
    total_rows = F.sum(col("frequency") * col("n_codes")).over(column_window)
    ranks = (
        value_counts.groupBy("column_name", "frequency")
        .agg(count("*").alias("n_codes"))
        .select(
            "column_name",
            "frequency",
            (col("frequency") / total_rows).alias("share"),
            (cumulative_codes - col("n_codes") + 1).alias("frequency_rank"),
        )
    )
    return value_counts.join(ranks, ["column_name", "frequency"]).selectExpr(
        "column_name",
        "value AS code_value",
        "frequency AS n_rows",
        "share",
        "frequency_rank",
    )


def measure_drift(
    records: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between successive months."""
    values = {name: finite_or_null(name).cast("double") for name in columns}
    histogram = checkpoint(
        build_column_histograms(records, values, by=["source_month"])
    )
    group_keys = ["source_month", "column_name"]
    month_window = Window.partitionBy("column_name").orderBy("source_month")
    monthly_counts = prepare_lookup(
        histogram.groupBy(*group_keys)
        .agg(expr("sum(if(value IS NULL, 0, frequency))").alias("n_current"))
        .withColumns(
            {
                "previous_month": lag("source_month").over(month_window),
                "n_previous": lag("n_current").over(month_window),
                "next_month": lead("source_month").over(month_window),
            }
        )
    )
    # Each month's frequencies are used twice: as `current` in its own comparison, and as
    # `previous` in the next month's.
    paired_frequencies = (
        histogram.filter("value IS NOT NULL")
        .join(monthly_counts, group_keys)
        .selectExpr(
            "column_name",
            "value",
            "stack(2, source_month, frequency, 0L, next_month, 0L, frequency)"
            " AS (source_month, current, previous)",
        )
        .groupBy(*group_keys, "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    cumulative = with_running_aggregates(
        paired_frequencies.withColumn("block", magnitude_block("value")),
        {"current_below": "current", "previous_below": "previous"},
        within=group_keys,
        blocks=["block"],
        order_by="value",
    )
    current_cdf, previous_cdf = (
        expr(f"try_divide(coalesce({side}_below, 0) + {side}, n_{side})")
        for side in ("current", "previous")
    )
    distances = (
        cumulative.join(monthly_counts, group_keys)
        .groupBy(*group_keys)
        .agg(F.max(F.abs(current_cdf - previous_cdf)).alias("ks_distance"))
    )
    columns = (
        "source_month",
        "previous_month",
        "column_name",
        "n_current",
        "n_previous",
    )
    month_pairs = monthly_counts.filter("previous_month IS NOT NULL")
    return month_pairs.join(distances, group_keys, "left").select(
        *columns, "ks_distance"
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for distance, time and every amount column over all trips."""
    return profile_numeric_columns(read_table(spark, data_dir, "trips"))


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw licence, base and flag values to expose malformed and unknown codes."""
    return profile_categorical_columns(read_table(spark, data_dir, "trips"))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in distance, time, fare and pay between monthly files."""
    return measure_drift(read_table(spark, data_dir, "trips"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip column's cardinality, to help choose keys and partition columns."""
    return profile_distinct(read_table(spark, data_dir, "trips"), TRIP_COLUMNS)
