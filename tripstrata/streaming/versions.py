"""Streaming jobs that keep one row per composite trip key: the first seen or the latest version.

There is nearly one key per trip ever ingested, which is too many for a state store. These jobs
instead look up each batch's keys in their own output table and write only the keys that change.
Each batch's ID is committed together with its data, so replayed batches are skipped.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripstrata.layout import LINEAGE_COLUMNS, REISSUE_SCHEMA, TRIP_COLUMNS, TRIP_KEY
from tripstrata.operators.copies import latest_per_key
from tripstrata.operators.joins import null_safe_join, union_all
from tripstrata.sources.keyed_table import BatchTable, UpsertTable, month_period
from tripstrata.streaming.job import StreamJob


class DedupeStream(StreamJob):
    """Deduplicates trips by trip key, no matter how late a duplicate arrives."""

    @cached_property
    def table(self) -> BatchTable:
        period = month_period("pickup_datetime")
        return BatchTable(
            self.spark,
            self.output_dir,
            self.schema,
            period,
            TRIP_KEY,
            "pickup_datetime",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append the rows whose keys are not yet in the output table."""
        if not self.table.has_batch(batch_id):
            seen_keys_df = self.table.matching(batch_df).select(*TRIP_KEY)
            deduped_df = latest_per_key(batch_df, TRIP_KEY, ["record_id"])
            self.table.append(
                null_safe_join(deduped_df, seen_keys_df, TRIP_KEY, "left_anti"),
                batch_id,
            )

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class LatestRevisionStream(StreamJob):
    """Keeps each trip's latest published version and version count, regardless of arrival order."""

    schema = REISSUE_SCHEMA

    @cached_property
    def table(self) -> UpsertTable:
        schema = StructType([*self.schema]).add("n_versions", "long")
        period = month_period("pickup_datetime")
        return UpsertTable(
            self.spark, self.output_dir, schema, period, TRIP_KEY, "pickup_datetime"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the latest version and version count for each key in the batch."""
        if not self.table.has_batch(batch_id):
            versions_df = union_all([self.table.current(matching=batch_df), batch_df])
            n_versions = F.sum(coalesce("n_versions", lit(1)))
            order_by = ["issued_at", "record_id"]
            latest_df = latest_per_key(
                versions_df, TRIP_KEY, order_by, n_versions=n_versions
            )
            self.table.append(latest_df, batch_id)

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        columns = (*LINEAGE_COLUMNS, "issued_at", "n_versions", *TRIP_COLUMNS)
        return self.table.current().select(*columns)
