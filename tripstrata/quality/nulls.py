"""Profile missing values by column, by month, and by combination of columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    coalesce,
    col,
    count,
    getbit,
    lag,
    lit,
    shiftleft,
)

from tripstrata.functions.values import is_missing
from tripstrata.layout import TRIP_COLUMNS
from tripstrata.operators.profile import missing_rates, profile_nulls
from tripstrata.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, draw_sample
from tripstrata.sources.dataset import read_table

DRIFT_THRESHOLD = 0.05


def estimate_nulls(
    records: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the null profile from a uniform sample of the trips."""
    sample = draw_sample(records, size, id_column="record_id", seed=seed)
    return profile_nulls(sample, TRIP_COLUMNS).withColumnRenamed(
        "n_rows", "sample_rows"
    )


def track_null_rates(
    records: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute each column's monthly null rate; flag month-over-month changes above `threshold`."""
    previous_rate = lag("null_rate").over(
        Window.partitionBy("column_name").orderBy("source_month")
    )
    exceeds_threshold = F.abs(col("null_rate") - col("previous_rate")) > threshold
    return (
        missing_rates(records, TRIP_COLUMNS, by=["source_month"])
        .withColumn("previous_rate", previous_rate)
        .withColumn("drifted", coalesce(exceeds_threshold, lit(False)))
    )


def count_null_patterns(trips: DataFrame) -> DataFrame:
    """Count the rows with each combination of missing columns, per company.

    Rows are grouped by a bitmask, which is decoded to column names only for observed patterns.
    """
    fields = [field for field in trips.schema if field.name.lower() in TRIP_COLUMNS]
    mask = sum(
        shiftleft(is_missing(field).cast("long"), bit)
        for bit, field in enumerate(fields)
    )
    missing_columns = F.filter(
        lit([field.name for field in fields]), lambda _, bit: getbit("mask", bit) == 1
    )
    company_total = F.sum("n_rows").over(Window.partitionBy("hvfhs_license_num"))
    return (
        trips.groupBy("hvfhs_license_num", mask.alias("mask"))
        .agg(count("*").alias("n_rows"))
        .select(
            "hvfhs_license_num",
            array_join(missing_columns, ",").alias("missing_columns"),
            bit_count("mask").alias("n_missing"),
            "n_rows",
            (col("n_rows") / company_total).alias("share"),
        )
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, missing count and missing percentage for the latest month."""
    return profile_nulls(read_table(spark, data_dir, "month_trips")).drop("n_rows")


def sample_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's missing percentage from 50,000 trips sampled across all months."""
    return estimate_nulls(read_table(spark, data_dir, "trips"))


def monthly_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null rate drift per column to detect changes in what the companies report."""
    return track_null_rates(read_table(spark, data_dir, "trips"))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's null patterns to expose systematic and sporadic missing values."""
    return count_null_patterns(read_table(spark, data_dir, "trips"))
