"""Diff, restate or upsert months that have been reissued.

A revision is the set of rows that share a `source_month` and `issued_at`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, when
from pyspark.sql.types import StructType

from tripstrata.functions.months import resolve_run_date
from tripstrata.layout import TRIP_COLUMNS, TRIP_KEY, TRIP_SCHEMA, build_schema
from tripstrata.operators.copies import compare_row_counts, latest_per_key
from tripstrata.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    repartition_by_key,
    union_all,
)
from tripstrata.plans.ingest import assign_output_keys, load_all_months
from tripstrata.runtime.workspace import checkpoint, create_workspace
from tripstrata.sources.dataset import PREVIOUS_RUN_DATE, RUN_DATE, read_table
from tripstrata.sources.keyed_table import KeyedTable, month_period
from tripstrata.sources.raw_layer import RawLayer

REVISION_KEY = ["source_month", "issued_at"]


def get_latest_revisions(reissued: DataFrame) -> DataFrame:
    """Return the latest `issued_at` for each reissued month."""
    return reissued.groupBy("source_month").agg(F.max("issued_at").alias("issued_at"))


def compare_revisions(records: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the trip keys added, removed or changed by each month's latest revision.

    Rows are compared on all trip columns, and a different duplicate count is also a change.
    """
    latest_revisions = prepare_lookup(get_latest_revisions(reissued))
    columns = ("source_month", *TRIP_COLUMNS)
    revision_dfs = [
        records.join(latest_revisions, "source_month", "left_semi").select(*columns),
        reissued.join(latest_revisions, REVISION_KEY, "left_semi").select(*columns),
    ]
    parts = repartition_by_key(revision_dfs, ["source_month", *TRIP_KEY])
    return union_all(_find_changed_keys(*part) for part in parts if part)


def _find_changed_keys(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    change_type = when(col("n_old") == 0, "added").when(col("n_new") == 0, "removed")
    return (
        compare_row_counts(old_df, new_df)
        .groupBy("source_month", *TRIP_KEY)
        .agg(
            bool_or(col("n_old") != col("n_new")).alias("differs"),
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
        )
        .filter("differs")
        .withColumn("change_type", change_type.otherwise("changed"))
        .select("source_month", *TRIP_KEY, "change_type", "n_old", "n_new")
    )


def restate_months(
    reissued: DataFrame, layer: RawLayer, run_date: str | None = None
) -> dict[str, datetime]:
    """Overwrite each reissued month with its latest revision, and return the revisions loaded.

    The ledger tracks each month's loaded revision, so restating is idempotent and an older
    revision never overwrites a newer one. A failed run leaves the existing data in place.
    """
    run_date = resolve_run_date(run_date)
    last_loaded = max_by("issued_at", "finished_at").alias("held_issue")
    loaded_df = layer.ledger.read().groupBy("source_month").agg(last_loaded)
    pending_df = checkpoint(
        get_latest_revisions(reissued)
        .join(loaded_df, "source_month", "left")
        .filter("held_issue IS NULL OR held_issue < issued_at")
        .select(REVISION_KEY)
    )
    revisions = dict(pending_df.collect())
    if revisions:
        records = reissued.join(
            broadcast_if_small(pending_df), REVISION_KEY, "left_semi"
        ).drop("issued_at")
        layer.load(
            assign_output_keys(records, records.count(), run_date),
            revisions,
            run_date,
            revisions,
        )
    return revisions


class TripTable(KeyedTable):
    """A table with one row per composite trip key; `action` records the row's last merge action."""

    def __init__(self, spark: SparkSession, path: str):
        metadata_schema = build_schema("source_month", "issued_at").add(
            "action", "string"
        )
        super().__init__(
            spark,
            path,
            StructType([*metadata_schema, *TRIP_SCHEMA]),
            month_period("pickup_datetime"),
        )

    def create(self, records: DataFrame) -> None:
        """Initialise the table from the original records, keeping the latest row per key."""
        latest_df = latest_per_key(records, TRIP_KEY, ["source_month", "record_id"])
        initial_metadata = {
            "issued_at": lit(None).cast("timestamp_ntz"),
            "action": lit("kept"),
        }
        self.merge(
            records, lambda existing, incoming: latest_df.withColumns(initial_metadata)
        )

    def upsert(self, reissued: DataFrame) -> None:
        """Upsert the latest reissued row for each trip key."""

        def merge_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            # Only existing rows have an action, and only incoming rows have a record_id.
            action = (
                when(count("record_id") == 0, F.max("action"))
                .when(count("action") == 0, "inserted")
                .otherwise("updated")
            )
            versions = union_all([existing, incoming])
            return latest_per_key(
                versions, TRIP_KEY, ["issued_at", "record_id"], action=action
            )

        self.merge(reissued, merge_rows)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the reissued files against the staged originals."""
    trips = read_table(spark, data_dir, "trips")
    return compare_revisions(trips, read_table(spark, data_dir, "reissued_trips"))


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged months, restate reissued ones a day later, and return the layer's rows."""
    layer = RawLayer(spark, create_workspace(spark, "raw"))
    load_all_months(read_table(spark, data_dir, "trips"), layer, PREVIOUS_RUN_DATE)
    restate_months(read_table(spark, data_dir, "reissued_trips"), layer, RUN_DATE)
    return layer.rejoined()


def trip_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per trip key, upsert the reissued trips, and return the table."""
    table = TripTable(spark, create_workspace(spark, "trips-by-key"))
    table.create(read_table(spark, data_dir, "trips"))
    table.upsert(read_table(spark, data_dir, "reissued_trips"))
    return table.read()
