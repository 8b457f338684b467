"""SCD Type 2 history of every published trip version and its validity interval.

A month's revisions are its original file followed by its reissues in publication order. A trip is
identified by its month and composite key; within a revision, only its last row is kept.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tripstrata.layout import TRIP_COLUMNS, TRIP_KEY, TRIP_SCHEMA
from tripstrata.operators.copies import latest_per_key, order_timestamps_first
from tripstrata.operators.joins import (
    prepare_lookup,
    null_safe_join,
    split_off_hot_keys,
    union_all,
)
from tripstrata.plans.reissues import REVISION_KEY
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.commits import TableFolder
from tripstrata.sources.dataset import read_tables

VERSION_COLUMNS = (
    "source_month string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "ended_by string"
)


def build_version_history(records: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return one row per run of consecutive revisions in which a trip is unchanged.

    `valid_from` is null for the original file. `valid_to` is the timestamp of the revision that
    `corrected` or removed (`withdrawn`) the trip; it is null for the current version. A single
    shuffle and sort covers deduplication, revision comparison and the write partitioned by month.
    """
    key_columns = ["source_month", *order_timestamps_first(records, TRIP_KEY)]
    revisions = _latest_per_revision(union_all([records, reissued]), key_columns)
    intervals = null_safe_join(
        revisions, prepare_lookup(_revision_end_times(reissued)), REVISION_KEY, "left"
    )

    trip_window = Window.partitionBy(key_columns).orderBy("issued_at")
    values = struct(*[name for name in TRIP_COLUMNS if name not in TRIP_KEY])
    in_next_revision = lead("issued_at").over(trip_window) == col("valid_to")
    ended_by = (
        when(in_next_revision & (lead(values).over(trip_window) == values), "continues")
        .when(in_next_revision, "corrected")
        .when(isnotnull("valid_to"), "withdrawn")
    )
    unchanged_in_next = col("ended_by").eqNullSafe("continues")
    is_version_start = ~lag(unchanged_in_next, default=False).over(trip_window)
    return (
        intervals.withColumn("ended_by", ended_by)
        .withColumn("opens", is_version_start)
        .withColumns(
            {
                "version_no": count_if("opens").over(trip_window).cast("int"),
                "valid_from": F.max(when(col("opens"), col("issued_at"))).over(
                    trip_window
                ),
            }
        )
        .filter(~unchanged_in_next)
        .select(_history_schema().names)
    )


def write_history(records: DataFrame, reissued: DataFrame, path: str) -> None:
    """Overwrite the version history at `path`, partitioned by month."""
    folder = TableFolder(records.sparkSession, path)
    with folder.commit() as txn:
        txn.write("", build_version_history(records, reissued), "source_month")
        txn.replace(
            "", [name for name in folder.names("") if name.startswith("source_month=")]
        )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by `write_history`."""
    return TableFolder(spark, path).read("", _history_schema())


def read_trips_as_of(
    spark: SparkSession, path: str, month: str, as_of: datetime
) -> DataFrame:
    """Return a month's trips as of a wall-clock time. `valid_from` is inclusive."""
    as_of_ts = lit(as_of.isoformat(" ")).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    has_not_ended = isnull("valid_to") | (col("valid_to") > as_of_ts)
    versions = read_history(spark, path).filter(col("source_month") == month)
    return versions.filter(has_started & has_not_ended)


def _latest_per_revision(records: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep each trip's last row per revision, partitioned by key and sorted by key and revision."""
    dedup_key = [*key_columns, "issued_at"]
    # All rows of a trip are shuffled to one task, so deduplicate hot keys first to limit skew.
    regular_dfs, hot_dfs = split_off_hot_keys([records], key_columns)
    deduplicated_dfs = [latest_per_key(df, dedup_key, ["record_id"]) for df in hot_dfs]
    partitioned_df = union_all(regular_dfs + deduplicated_dfs).repartition(*key_columns)
    return latest_per_key(partitioned_df, dedup_key, ["record_id"], in_key_order=True)


def _revision_end_times(reissued: DataFrame) -> DataFrame:
    """Return each superseded revision with the next revision's timestamp as `valid_to`."""
    previous = lag("issued_at").over(
        Window.partitionBy("source_month").orderBy("issued_at")
    )
    return (
        reissued.select(REVISION_KEY)
        .distinct()
        .select(
            "source_month",
            previous.alias("issued_at"),
            col("issued_at").alias("valid_to"),
        )
    )


def _history_schema() -> StructType:
    return StructType([*StructType.fromDDL(VERSION_COLUMNS), *TRIP_SCHEMA])


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of the staged and reissued trips, and read it back."""
    path = create_workspace(spark, "history")
    write_history(*read_tables(spark, data_dir, "trips", "reissued_trips"), path)
    return read_history(spark, path)
