"""Incremental join of contexts whose rows arrive on separate streams."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.layout import CONTEXTS, ROW_KEY, build_schema
from tripstrata.operators.joins import join_with_hot_keys, union_all
from tripstrata.runtime import storage
from tripstrata.runtime.session import run_concurrently
from tripstrata.sources.keyed_table import BatchTable, source_month_period
from tripstrata.streaming.job import StreamJob, read_parquet_stream


class ContextRejoinStream(StreamJob):
    """Joins time and fare rows, appending each pair in the micro-batch where its later row arrives.

    Each context lands in a subdirectory named after its raw table. A matching row or a duplicate
    can arrive arbitrarily late, so rows can never be evicted. A stream-stream join would keep them
    all in its state store; this job stores them in Parquet and looks up only each batch's keys.
    """

    contexts = ("raw_trip_time_location", "raw_fare_payment")

    def _table(self, path: str, *contexts: str) -> BatchTable:
        columns = [column for context in contexts for column in CONTEXTS[context]]
        schema = build_schema(*ROW_KEY, *columns)
        return BatchTable(
            self.spark, path, schema, source_month_period(), ROW_KEY, "trip_id"
        )

    @cached_property
    def pairs(self) -> BatchTable:
        return self._table(self.output_dir, *self.contexts)

    def arrivals(self) -> DataFrame:
        def read_context_stream(context: str) -> DataFrame:
            path = f"{self.landing_dir}/{context}"
            storage.make_folder(self.spark, path)
            df = read_parquet_stream(
                self.spark, path, build_schema(*ROW_KEY, *CONTEXTS[context])
            )
            return df.withColumn("context", lit(context))

        return union_all(map(read_context_stream, self.contexts))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch's rows and append the joined pairs that include at least one of them."""
        state_tables = [
            self._table(f"{self.job_dir}/received/{name}", name)
            for name in self.contexts
        ]
        incoming_dfs = [
            batch_df.filter(col("context") == name).select(*ROW_KEY, *CONTEXTS[name])
            for name in self.contexts
        ]
        # The join output is committed first, so the state tables hold only previous batches here.
        if not self.pairs.has_batch(batch_id):
            self.pairs.append(self._new_pairs(*state_tables, *incoming_dfs), batch_id)
        append_tasks = [
            partial(table.append, df, batch_id)
            for table, df in zip(state_tables, incoming_dfs)
            if not table.has_batch(batch_id)
        ]
        run_concurrently(self.spark, append_tasks)

    def _new_pairs(
        self,
        time_table: BatchTable,
        fare_table: BatchTable,
        new_times_df: DataFrame,
        new_fares_df: DataFrame,
    ) -> DataFrame:
        """Join new time rows to all fare rows, and existing time rows to new fare rows."""

        def join_new_times() -> DataFrame:
            existing_df = fare_table.matching(new_times_df).drop("batch_id")
            return join_with_hot_keys(
                [new_times_df, existing_df.union(new_fares_df)], ROW_KEY
            )

        def join_existing_times() -> DataFrame:
            existing_df = time_table.matching(new_fares_df).drop("batch_id")
            return join_with_hot_keys([existing_df, new_fares_df], ROW_KEY)

        return union_all(
            run_concurrently(self.spark, [join_new_times, join_existing_times])
        )

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self.apply)

    def read(self) -> DataFrame:
        return self.pairs.read().drop("batch_id")
