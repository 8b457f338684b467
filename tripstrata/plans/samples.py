"""Reproducible random samples of trips across months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from tripstrata.layout import LINEAGE_COLUMNS, TRIP_COLUMNS
from tripstrata.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, draw_sample
from tripstrata.plans.keys import with_trip_id
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table

ROWS_PER_MONTH = 500


def sample_with_trip_id(
    records: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of trips, each with the `trip_id` the raw layer assigns to it."""
    sampled_rows = draw_sample(records, size, id_column="record_id", seed=seed)
    sample = checkpoint(sampled_rows.select(*records.columns))
    trip_ids = with_trip_id(records.select(*LINEAGE_COLUMNS), only=sample)
    return trip_ids.join(sample, list(LINEAGE_COLUMNS))


def sample_each_month(
    records: DataFrame, size: int = ROWS_PER_MONTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `size` trips per month; `weight` is the number of trips each row represents."""
    sampled_rows = draw_sample(
        records, size, id_column="record_id", within=["source_month"], seed=seed
    )
    weight = col("population") / least("population", lit(size))
    return sampled_rows.select(*LINEAGE_COLUMNS, weight.alias("weight"), *TRIP_COLUMNS)


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50,000 random trips from all staged months, with their raw-layer keys."""
    return sample_with_trip_id(read_table(spark, data_dir, "trips"))


def monthly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of 500 trips per staged month."""
    return sample_each_month(read_table(spark, data_dir, "trips"))
