"""Parquet tables partitioned by a period derived from their key and updated by atomic commits."""

import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, month, year
from pyspark.sql.types import StructType

from tripstrata.functions.clock import to_local_date
from tripstrata.operators.copies import latest_per_key
from tripstrata.operators.joins import broadcast_if_small, null_safe_join
from tripstrata.runtime import storage
from tripstrata.sources.commits import PendingCommit, TableFolder

APPLIED_BATCHES = "applied_batches"
# Data skipping uses one min/max filter per period, unless a batch spans more periods than this.
MAX_RANGE_FILTERS = 100
# Compaction interval in batches, and the growth ratio or batch count that triggers it for a period.
COMPACT_EVERY = 32
COMPACT_GROWTH = 0.25
COMPACT_PARTS = 256


def month_period(ts_col: str) -> Column:
    """Return the timestamp's month as an integer such as 202503, or 0 if it is null."""
    return coalesce(
        year(to_local_date(ts_col)) * 100 + month(to_local_date(ts_col)), lit(0)
    )


def year_period(ts_col: str) -> Column:
    """Return the timestamp's year as an integer such as 2025, or 0 if it is null."""
    return coalesce(year(to_local_date(ts_col)), lit(0))


def source_month_period() -> Column:
    """Return `source_month` as an integer such as 202503, or 0 if it cannot be parsed."""
    return expr("coalesce(try_cast(replace(source_month, '-', '') AS INT), 0)")


class KeyedTable:
    """A table partitioned by a calendar `period` derived from its key.

    A key never moves between partitions, so a merge reads and rewrites only the partitions of the
    incoming rows, regardless of the table's history. Data is stored in the subfolder `name`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Column,
        name: str = "",
    ):
        self.folder = TableFolder(spark, path)
        self.schema = schema
        self.period = period
        self.name = name

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the distinct periods in `df`."""
        return [period for (period,) in df.select(self.period).distinct().collect()]

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the given periods, or all by default. The result is empty before the first write."""
        stored_schema = StructType([*self.schema]).add("period", "integer")
        partitions = None if periods is None else _partition_folders(periods)
        return self.folder.read(self.name, stored_schema, partitions).drop("period")

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(their existing rows, incoming_df)`."""
        with self.folder.commit() as commit:
            periods = self.periods_of(incoming_df)
            self.stage(commit, merge_fn(self.read(periods), incoming_df), periods)

    def stage(
        self,
        commit: PendingCommit,
        df: DataFrame,
        overwrite_periods: Collection[int] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Stage rows in a commit, replacing `overwrite_periods` and appending to other periods."""
        # Rebalancing splits a large period across tasks and writes a small one as a single file.
        output_df = df.select(*self.schema.names, self.period.alias("period"))
        output_df = output_df.hint("rebalance", "period").sortWithinPartitions(
            "period", *sort_by
        )
        commit.write(self.name, output_df, "period")
        commit.replace(
            self.name,
            _partition_folders(overwrite_periods).intersection(
                self.folder.names(self.name)
            ),
        )

    def stage_period(self, commit: PendingCommit, df: DataFrame, period: int) -> None:
        """Stage rows for a single period without a shuffle, writing one file per task."""
        (partition,) = _partition_folders([period])
        commit.write(f"{self.name}/{partition}", df.select(*self.schema.names))


class BatchTable(KeyedTable):
    """A streaming sink whose append cost scales with batch size rather than table size.

    Each row stores the `batch_id` that wrote or compacted it. Files are sorted by `cluster_by`,
    which is one of the `key` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Column,
        key: Sequence[str],
        cluster_by: str,
    ):
        super().__init__(
            spark, path, StructType([*schema]).add("batch_id", "long"), period, "rows"
        )
        self.key = list(key)
        self.cluster_by = cluster_by

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, e.g. when it is replayed after a restart."""
        self.folder.recover()
        return storage.exists(
            self.folder.spark, f"{self.folder.root}/{APPLIED_BATCHES}/{batch_id}"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch that is not yet in the table and mark it as applied in the same commit."""
        with self.folder.commit() as commit:
            batch_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
            self.stage(commit, batch_df, sort_by=[self.cluster_by])
            storage.touch(commit.spark, f"{commit.path}/{APPLIED_BATCHES}/{batch_id}")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.compact()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`.

        Other partitions are pruned, and Parquet statistics skip data outside the per-period min/max
        ranges of `df`. Stored rows are shuffled only if there are too many keys to broadcast.
        """
        keys_df = df.select(self.key).distinct()
        col = F.col(self.cluster_by)
        bound_exprs = [agg_fn(col).cast("string") for agg_fn in (F.min, F.max)]
        ranges = keys_df.groupBy(self.period).agg(*bound_exprs).collect()
        stored_df = self.read([period for period, *_ in ranges])
        if len(ranges) <= MAX_RANGE_FILTERS:
            dtype = self.schema[self.cluster_by].dataType
            filters = [
                col.between(*[lit(bound).cast(dtype) for bound in r[1:]])
                for r in ranges
            ]
            stored_df = stored_df.filter(reduce(operator.or_, filters, col.isNull()))
        return null_safe_join(
            stored_df, broadcast_if_small(keys_df), self.key, "left_semi"
        )

    def compact(self) -> None:
        """Rewrite partitions that reach the growth or batch count threshold into fewer files."""
        with self.folder.commit() as commit:
            batch_counts_df = (
                self.read().groupBy(self.period.alias("period"), "batch_id").count()
            )
            has_grown = F.sum("count") >= (1 + COMPACT_GROWTH) * F.max("count")
            period_stats_df = batch_counts_df.groupBy("period").agg(
                F.max("batch_id").alias("newest"),
                (has_grown | (count("*") >= COMPACT_PARTS)).alias("is_due"),
            )
            if latest_ids := dict(
                period_stats_df.filter("is_due").drop("is_due").collect()
            ):
                df = self._consolidated(self.read(latest_ids))
                merged_df = df.withColumn(
                    "batch_id", lit(max(latest_ids.values())).cast("long")
                )
                self.stage(commit, merged_df, latest_ids, sort_by=[self.cluster_by])

    def _consolidated(self, df: DataFrame) -> DataFrame:
        return df


class UpsertTable(BatchTable):
    """A merge-on-read table. Batches append changed rows, and compaction drops older versions."""

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in `matching`."""
        stored_df = self.read() if matching is None else self.matching(matching)
        return self._consolidated(stored_df).drop("batch_id")

    def _consolidated(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, ["batch_id"])


def _partition_folders(periods: Collection[int]) -> set[str]:
    return {f"period={period}" for period in periods}
