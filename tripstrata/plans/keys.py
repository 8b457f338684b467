"""Trip keys: a surrogate key (position in the month) and a composite key (base and timestamps)."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit

from tripstrata.functions.clock import epoch_micros
from tripstrata.layout import TRIP_KEY
from tripstrata.operators.joins import broadcast_if_small, join_summary
from tripstrata.operators.numbering import with_row_number
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_table
from tripstrata.sources.tables import create_metadata_df


def count_rows_by_month(records: DataFrame) -> dict[str, int]:
    """Return the row count of each month, sorted by month."""
    return dict(sorted(records.groupBy("source_month").count().collect()))


def with_trip_id(records: DataFrame, **options) -> DataFrame:
    """Add `trip_id`, a zero-based row number per month. Pass `options` to `with_row_number`."""
    return with_row_number(
        records, "trip_id", id_column="record_id", within=["source_month"], **options
    )


def with_global_trip_id(records: DataFrame) -> DataFrame:
    """Add `trip_id`, and a `global_trip_id` that is sequential across months."""
    counts = count_rows_by_month(records)
    month_offsets = create_metadata_df(
        records.sparkSession,
        zip(counts, accumulate(counts.values(), initial=0)),
        "source_month string, _month_start bigint",
    )
    return (
        with_trip_id(records)
        .join(broadcast_if_small(month_offsets), "source_month")
        .selectExpr(
            *records.columns, "trip_id", "_month_start + trip_id AS global_trip_id"
        )
    )


def trip_key() -> Column:
    """Build a string key that uniquely encodes a trip's base and three timestamps.

    Values are concatenated instead of hashed, so keys never collide. The base comes last because
    it may contain any character; `~` represents null.
    """
    base_column, *timestamp_columns = TRIP_KEY
    parts = [epoch_micros(column).cast("string") for column in timestamp_columns]
    parts.append(concat(lit("="), col(base_column)))
    return concat_ws("|", *[coalesce(part, lit("~")) for part in parts])


def with_trip_key(records: DataFrame) -> DataFrame:
    """Add `trip_key`, along with the row count and minimum `record_id` for that key.

    Only duplicate keys are joined back, which keeps the right side of the join small.
    """
    duplicate_keys = (
        records.groupBy(*TRIP_KEY)
        .agg(count("*").alias("_n"), F.min("record_id").alias("_first"))
        .filter("_n > 1")
    )
    joined_df = join_summary(
        records,
        checkpoint(duplicate_keys),
        TRIP_KEY,
        "left",
        n_rows="_n",
        spread_by=["record_id"],
    )
    return joined_df.select(
        *records.columns,
        trip_key().alias("trip_key"),
        coalesce("_n", lit(1)).alias("n_sharing"),
        coalesce("_first", "record_id").alias("first_record_id"),
    )


def assign_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged trip's row number within its month and across all months."""
    trips = read_table(spark, data_dir, "trips")
    return with_global_trip_id(trips.select("record_id", "source_month"))


def composite_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged trip's composite key, which is stable across reordering and reissues."""
    keyed_df = with_trip_key(read_table(spark, data_dir, "trips"))
    return keyed_df.select("record_id", "trip_key", "n_sharing", "first_record_id")
