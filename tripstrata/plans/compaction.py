"""Rejoin stored raw tables into trips, and rewrite them without duplicate or invalid rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.layout import ROW_KEY, TRIP_COLUMNS, build_schema
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.operators.copies import deduplicate_consistent_keys
from tripstrata.operators.joins import (
    join_summary,
    join_with_hot_keys,
    merge_join,
    union_all,
)
from tripstrata.runtime import storage
from tripstrata.runtime.session import run_concurrently
from tripstrata.runtime.workspace import checkpoint, create_workspace, materialize
from tripstrata.sources.dataset import read_stored_tables, read_table
from tripstrata.sources.raw_layer import (
    MonthlyTable,
    RawLayer,
    filter_by_runs,
    get_latest_runs,
)


def removed_rows_table(layer: RawLayer) -> MonthlyTable:
    """Return the table of rows removed by compaction or repair; each has its source's columns set."""
    schema = build_schema(*ROW_KEY, *TRIP_COLUMNS).add("raw_table", "string")
    return MonthlyTable(layer.folder, "quarantined_rows", schema)


def compact(
    tables: Mapping[str, DataFrame], ledger: DataFrame, output_dir: str
) -> RawLayer:
    """Copy each month's latest finished run into a new layer in which every key joins one-to-one.

    Exact duplicates are dropped. A trip is valid if every table then has exactly one row for it;
    the rows of incomplete or conflicting trips are quarantined. The source tables are not modified.
    """
    spark = ledger.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(
            f"compaction needs a new folder, but {output_dir} is not empty"
        )
    layer = RawLayer(spark, output_dir)
    runs = get_latest_runs(ledger)
    months = [run.source_month for run in runs.collect()]
    current = {name: filter_by_runs(table, runs) for name, table in tables.items()}
    trips = rejoin_contexts(
        {n: deduplicate_consistent_keys(t, ROW_KEY) for n, t in current.items()},
        ROW_KEY,
    )

    # Five writes depend on the four-way join. Materialize it as Parquet so each can prune columns.
    valid = materialize(trips, "sound")
    checks = [
        partial(_find_invalid_key_rows, name, table, valid)
        for name, table in current.items()
    ]
    invalid = union_all(run_concurrently(spark, checks)).distinct()
    contents = {**layer.split(valid), removed_rows_table(layer): invalid}
    layer.commit(contents, months, filter_by_runs(ledger, runs).distinct())
    return layer


def _find_invalid_key_rows(name: str, table: DataFrame, sound: DataFrame) -> DataFrame:
    """Return rows whose key is not in `sound`. Keys are pre-aggregated, so a hot key is one row."""
    invalid_keys = checkpoint(
        merge_join([table.groupBy(*ROW_KEY).count(), sound], ROW_KEY, "left_anti")
    )
    rows = join_summary(
        table, invalid_keys, ROW_KEY, "semi", n_rows="count", spread_by=table.columns
    )
    return rows.withColumn("raw_table", lit(name))


def context_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejoin the stored raw tables without deduplicating; duplicate keys cause join fan-out."""
    return join_with_hot_keys(
        list(read_stored_tables(spark, data_dir).values()), ROW_KEY
    )


def raw_layer_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored raw tables, and return the compacted tables rejoined."""
    tables = read_stored_tables(spark, data_dir)
    ledger = read_table(spark, data_dir, "loaded_months")
    return compact(tables, ledger, create_workspace(spark, "compacted")).rejoined()
