"""The multi-month raw layer: four context tables and a ledger of completed loads.

    <root>/<table>/source_month=<yyyy-MM>/processed_date=<yyyyMMdd>/*.parquet
    <root>/loaded_months/*.parquet

The month is the top-level partition because it is the unit of work. Writing a month overwrites the
whole partition, so no interrupted load or older version can remain under another date.
All tables and the ledger are updated in one commit, so a failed load leaves the layer unchanged.
"""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tripstrata.functions.months import record_id
from tripstrata.layout import (
    CONTEXTS,
    RECORD_SCHEMA,
    ROW_KEY,
    RUN_KEY,
    TRIP_SCHEMA,
    ContextMap,
    build_schema,
)
from tripstrata.operators.conform import conform_to_schema
from tripstrata.operators.contexts import (
    rejoin_contexts,
    require_valid_contexts,
    split_contexts,
)
from tripstrata.operators.joins import prepare_lookup
from tripstrata.runtime.session import run_concurrently
from tripstrata.sources.commits import PendingCommit, TableFolder
from tripstrata.sources.tables import partition_value, create_metadata_df, table_folder

LEDGER = "loaded_months"
# issued_at is the publication time of a republished month, and null for the original version.
# signature is a fingerprint of the staged files that were loaded, and is null for other sources.
LEDGER_SCHEMA = build_schema(*RUN_KEY, "finished_at", "issued_at").add(
    "signature", "string"
)


def get_latest_runs(ledger_df: DataFrame) -> DataFrame:
    """Return the latest run of each month, prepared as a lookup for joins with large tables."""
    runs_df = ledger_df.groupBy("source_month").agg(
        F.max("processed_date").alias("processed_date")
    )
    return prepare_lookup(runs_df)


def filter_by_runs(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the rows of a raw table that belong to the given runs."""
    return df.join(runs_df, list(RUN_KEY), "left_semi").select(*df.columns)


class Ledger:
    """An append-only log of completed loads. A month counts as loaded only if it has an entry."""

    def __init__(self, folder: TableFolder):
        self.folder = folder

    def read(self) -> DataFrame:
        """Read all entries. The result is empty for a new ledger."""
        return self.folder.read(LEDGER, LEDGER_SCHEMA)

    def current(self) -> dict[str, Row]:
        """Return the latest entry for each month."""
        entries_df = self.read()
        if not entries_df.inputFiles():
            return {}
        entry = struct("processed_date", "finished_at", "issued_at", "signature")
        return dict(entries_df.groupBy("source_month").agg(F.max(entry)).collect())

    def months(self) -> set[str]:
        """Return the months loaded on any run date."""
        return set(self.current())

    def adopt(self, entries_df: DataFrame) -> None:
        """Import entries from another ledger."""
        with self.folder.commit() as commit:
            self.stage(commit, entries_df)

    def stage(self, commit: PendingCommit, entries_df: DataFrame) -> None:
        """Append entries as part of a commit."""
        commit.write(LEDGER, conform_to_schema(entries_df, LEDGER_SCHEMA))


class MonthlyTable:
    """A Parquet table partitioned by month and run date. Writes overwrite whole months."""

    def __init__(self, folder: TableFolder, name: str, schema: StructType):
        self.folder = folder
        self.name = name
        self.path = table_folder(folder.root, name)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all rows, with the partition columns as strings and in schema order."""
        return self.folder.read(self.name, self.schema)

    def stage(
        self, commit: PendingCommit, df: DataFrame, months: Collection[str]
    ) -> None:
        """Stage an overwrite of `months` with `df`, which must not contain any other month."""
        commit.write(self.name, conform_to_schema(df, self.schema), *RUN_KEY)
        partitions = self.folder.names(self.name)
        commit.replace(
            self.name, [name for name in partitions if partition_value(name) in months]
        )


class RawLayer:
    """The context tables and the ledger under one root. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, contexts: ContextMap = CONTEXTS):
        require_valid_contexts(TRIP_SCHEMA.names, contexts)
        self.spark = spark
        self.root = root
        self.contexts = contexts
        self.folder = TableFolder(spark, root)
        self.ledger = Ledger(self.folder)
        self.tables = {
            name: MonthlyTable(self.folder, name, build_schema(*ROW_KEY, *columns))
            for name, columns in contexts.items()
        }

    def load(
        self,
        keyed_df: DataFrame,
        months: Collection[str],
        run_date: str,
        issued_at: Mapping[str, datetime] | None = None,
        signatures: Mapping[str, str] | None = None,
        beside: Mapping[MonthlyTable, DataFrame] | None = None,
    ) -> None:
        """Overwrite `months` in the context tables and any tables in `beside`, and record the run.

        Raises ValueError if `run_date` precedes a month's latest run, since readers use the latest.
        """
        for month, entry in self.ledger.current().items():
            if month in months and run_date < entry.processed_date:
                raise ValueError(
                    f"{month} was loaded on {entry.processed_date}, after {run_date}"
                )
        entries_df = create_metadata_df(
            self.spark,
            [
                (m, run_date, (issued_at or {}).get(m), (signatures or {}).get(m))
                for m in months
            ],
            "source_month string, processed_date string, issued_at timestamp_ntz, signature string",
        )
        now = lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
        entries_df = entries_df.withColumn("finished_at", now).coalesce(1)
        self.commit({**self.split(keyed_df), **(beside or {})}, months, entries_df)

    def split(self, keyed_df: DataFrame) -> dict[MonthlyTable, DataFrame]:
        """Split the columns of keyed trips into one DataFrame per context table."""
        context_dfs = split_contexts(keyed_df, ROW_KEY, self.contexts)
        return {table: context_dfs[name] for name, table in self.tables.items()}

    def commit(
        self,
        table_dfs: Mapping[MonthlyTable, DataFrame],
        months: Collection[str],
        entries_df: DataFrame,
    ) -> None:
        """Atomically overwrite `months` in the given tables and append the ledger entries.

        Each table is written by a separate job that processes only its own columns, so the wide
        DataFrame is never cached. The keys must therefore be deterministic across evaluations.
        """
        with self.folder.commit() as commit:
            writes = [
                partial(table.stage, commit, df, months)
                for table, df in table_dfs.items()
            ]
            run_concurrently(
                self.spark, [*writes, partial(self.ledger.stage, commit, entries_df)]
            )

    def read(self) -> dict[str, DataFrame]:
        """Read the tables as stored, including runs that are not recorded in the ledger."""
        return dict(
            zip(
                self.tables,
                run_concurrently(self.spark, [t.read for t in self.tables.values()]),
            )
        )

    def read_finished(self) -> dict[str, DataFrame]:
        """Read the tables, filtered to each month's latest load in the ledger."""
        runs_df = get_latest_runs(self.ledger.read())
        return {name: filter_by_runs(df, runs_df) for name, df in self.read().items()}

    def rejoined(self, finished_only: bool = False) -> DataFrame:
        """Join the context tables into one wide table. A month filter prunes partitions in each."""
        return rejoin_contexts(
            self.read_finished() if finished_only else self.read(), ROW_KEY
        )

    def records(self) -> DataFrame:
        """Return trips from completed loads, with the `record_id` that multi-month jobs expect."""
        trips_df = self.rejoined(finished_only=True)
        return trips_df.withColumn("record_id", record_id("trip_id")).select(
            *RECORD_SCHEMA.names
        )
