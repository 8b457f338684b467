"""Write raw tables bucketed by join key so that they join without a shuffle.

Nearly every use of the raw layer joins two or more contexts. Bucketing incurs that shuffle once,
at write time, instead of in every query.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.layout import FILE_ROW_KEY
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.plans.build import split_month
from tripstrata.runtime.session import run_concurrently, task_count
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.dataset import RUN_DATE, table_path
from tripstrata.sources.monthly_file import MonthlyFile
from tripstrata.sources.tables import parquet_writer, table_folder

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


def save_bucketed_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    output_dir: str,
    prefix: str = "",
    n_rows: int | None = None,
) -> dict[str, DataFrame]:
    """Save each table in the catalog as `<prefix><name>`, bucketed and sorted by `keys`.

    All tables get the same number of buckets, with one file per bucket. A join sorts one bucket of
    every table in a single task, so buckets are sized to fit a task. Sizing uses `n_rows` if
    given, and otherwise counts the first table.
    """
    n_rows = next(iter(tables.values())).count() if n_rows is None else n_rows
    n_buckets = min(task_count(spark, n_rows), MAX_BUCKETS)

    def save_table(name: str, table: DataFrame) -> DataFrame:
        writer = parquet_writer(table.repartition(n_buckets, *keys)).bucketBy(
            n_buckets, *keys
        )
        writer.sortBy(*keys).saveAsTable(
            prefix + name, path=table_folder(output_dir, name)
        )
        return spark.table(prefix + name)

    saved = run_concurrently(
        spark, [partial(save_table, *entry) for entry in tables.items()]
    )
    return dict(zip(tables, saved))


def materialize_bucketed(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Sequence[str],
    n_rows: int | None = None,
) -> dict[str, DataFrame]:
    """Like `save_bucketed_tables`, but write to shared scratch space and leave no catalog entry."""
    prefix = f"tripstrata_{uuid.uuid4().hex}_"
    workspace_dir = create_workspace(spark, "bucketed")
    bucketed = save_bucketed_tables(spark, tables, keys, workspace_dir, prefix, n_rows)
    # Dropping external tables keeps their files, and the DataFrames retain the bucketing metadata.
    for name in bucketed:
        spark.sql(f"DROP TABLE {prefix}{name}")
    return bucketed


def bucketed_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest month as bucketed raw tables and rejoin them without a shuffle."""
    tables = split_month(
        MonthlyFile(spark, table_path(data_dir, "month_trips")), RUN_DATE
    )
    return rejoin_contexts(
        materialize_bucketed(spark, tables, FILE_ROW_KEY), FILE_ROW_KEY
    )
