"""Build raw tables from a single monthly file: the full file, a sample, or one context."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.layout import CONTEXTS, FILE_ROW_KEY, ContextMap
from tripstrata.operators.contexts import (
    rejoin_contexts,
    require_valid_contexts,
    split_contexts,
    with_processed_date,
)
from tripstrata.operators.id_sets import count_shared_keys
from tripstrata.operators.profile import profile_nulls
from tripstrata.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED, draw_sample
from tripstrata.runtime.session import run_concurrently
from tripstrata.runtime.workspace import checkpoint, create_workspace
from tripstrata.sources.dataset import RUN_DATE, table_path
from tripstrata.sources.monthly_file import MonthlyFile
from tripstrata.sources.tables import parquet_writer, create_metadata_df, table_folder

logger = logging.getLogger(__name__)

# A sample has its own trip ids, so its tables must be kept separate from the full file's.
SAMPLE_FOLDER = "sample"


class RejoinError(RuntimeError):
    """Raised when rejoining the written tables does not reproduce the source table."""


@dataclass(frozen=True)
class BuildResult:
    """Raw tables read back after writing, with their (rows, columns) shapes."""

    tables: dict[str, DataFrame]
    shapes: dict[str, tuple[int, int]]
    rejoined: DataFrame

    def heads(self, n_rows: int = 5) -> dict[str, DataFrame]:
        """Return the first `n_rows` rows of each table, ordered by `trip_id`."""
        return {
            name: table.filter(col("trip_id") < n_rows).orderBy("trip_id")
            for name, table in self.tables.items()
        }


@dataclass(frozen=True)
class ExplorationResult:
    """A file's row count and schema, plus the null profile and raw tables of one sample."""

    n_rows: int
    schema: DataFrame
    sample_profile: DataFrame
    sample_build: BuildResult


def split_month(
    month: MonthlyFile, run_date: str | None = None, contexts: ContextMap = CONTEXTS
) -> dict[str, DataFrame]:
    """Add a positional key and processed date, then split by context, with no shuffle or write."""
    require_valid_contexts(month.rows.columns, contexts)
    return split_contexts(
        with_processed_date(month.with_trip_id(), run_date), FILE_ROW_KEY, contexts
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table under its name, overwriting only its own output, and read it back."""

    def write(folder: str, table: DataFrame) -> DataFrame:
        parquet_writer(table).parquet(folder)
        return spark.read.schema(table.schema).parquet(folder)

    writes = [
        partial(write, table_folder(output_dir, name), df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def build_raw_tables(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    run_date: str | None = None,
    contexts: ContextMap = CONTEXTS,
) -> BuildResult:
    """Write every context table for a full file and verify that the tables rejoin.

    Fails before writing if the file is missing or the context map does not match its columns.
    """
    month = MonthlyFile(spark, input_path)
    written = write_tables(spark, split_month(month, run_date, contexts), output_dir)
    return _verify(written, month.count(), month.rows.columns)


def export_context(
    spark: SparkSession,
    input_path: str,
    context: str,
    output_dir: str,
    run_date: str | None = None,
    contexts: ContextMap = CONTEXTS,
) -> DataFrame:
    """Write one context table for a full file and read it back. Other tables are not modified.

    The key is the row's position in the file, so contexts exported by separate runs still match.
    """
    if context not in contexts:
        raise ValueError(f"{context!r} is none of the contexts {', '.join(contexts)}")
    table = split_month(MonthlyFile(spark, input_path), run_date, contexts)[context]
    return write_tables(spark, {context: table}, output_dir)[context]


def explore_month(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    run_date: str | None = None,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    contexts: ContextMap = CONTEXTS,
) -> ExplorationResult:
    """Sample a file, profile the sample, and write it as raw tables under `sample/`.

    In these tables, `trip_id` is the row's position in the sample.
    """
    month = MonthlyFile(spark, input_path)
    columns = month.rows.columns
    require_valid_contexts(columns, contexts)
    sampled_rows = draw_sample(
        month.with_trip_id(), size, id_column="trip_id", seed=seed
    )
    sample = checkpoint(
        sampled_rows.select(col("sample_position").alias("trip_id"), *columns)
    )
    tables = split_contexts(
        with_processed_date(sample, run_date), FILE_ROW_KEY, contexts
    )
    written, profile, n_rows = run_concurrently(
        spark,
        [
            lambda: write_tables(spark, tables, f"{output_dir}/{SAMPLE_FOLDER}"),
            lambda: checkpoint(profile_nulls(sample, columns)),
            month.count,
        ],
    )
    logger.info(
        "%s has %d rows of %s", input_path, n_rows, month.rows.schema.simpleString()
    )
    build = _verify(written, min(size, n_rows), columns)
    return ExplorationResult(n_rows, month.describe(), profile, build)


def _verify(
    tables: dict[str, DataFrame], n_rows: int, columns: list[str]
) -> BuildResult:
    """Validate the rejoined row count (from the keys) and columns without executing the join."""
    n_rejoined, counts = count_shared_keys(tables, "trip_id", within=["processed_date"])
    shapes = {
        name: (counts[name], len(table.columns)) for name, table in tables.items()
    }
    for name, shape in shapes.items():
        logger.info("%s has %d rows and %d columns", name, *shape)
    if n_rejoined != n_rows:
        raise RejoinError(f"{n_rows} rows were split, but {n_rejoined} join back")
    if any(count != n_rows for count in counts.values()):
        raise RejoinError(f"{n_rows} rows were split, but the tables hold {counts}")
    rejoined = rejoin_contexts(tables, FILE_ROW_KEY)
    expected = {name.lower() for name in (*FILE_ROW_KEY, *columns)}
    mismatched = expected ^ {name.lower() for name in rejoined.columns}
    if mismatched:
        raise RejoinError(
            f"columns differ after rejoining: {', '.join(sorted(mismatched))}"
        )
    return BuildResult(tables, shapes, rejoined)


def _open_latest_month(spark: SparkSession, data_dir: str) -> MonthlyFile:
    return MonthlyFile(spark, table_path(data_dir, "month_trips"))


def processed_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month with a positional `trip_id` and the run date as `processed_date`."""
    month = _open_latest_month(spark, data_dir)
    return with_processed_date(month.with_trip_id(), RUN_DATE).select(
        *FILE_ROW_KEY, *month.rows.columns
    )


def dispatch_base_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch base context for the latest month."""
    return split_month(_open_latest_month(spark, data_dir), RUN_DATE)[
        "raw_dispatch_base"
    ]


def time_location_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip time and location context for the latest month."""
    return split_month(_open_latest_month(spark, data_dir), RUN_DATE)[
        "raw_trip_time_location"
    ]


def fare_payment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare and payment context for the latest month."""
    return split_month(_open_latest_month(spark, data_dir), RUN_DATE)[
        "raw_fare_payment"
    ]


def request_flags_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request flags context (services requested and provided) for the latest month."""
    return split_month(_open_latest_month(spark, data_dir), RUN_DATE)[
        "raw_request_flags"
    ]


def raw_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest month's raw tables and return their stored row and column counts."""
    build = build_raw_tables(
        spark,
        table_path(data_dir, "month_trips"),
        create_workspace(spark, "build"),
        RUN_DATE,
    )
    shapes = [(name, *shape) for name, shape in build.shapes.items()]
    return create_metadata_df(
        spark, shapes, "raw_table string, n_rows bigint, n_columns int"
    )


def full_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each context of the latest month in a separate run, and join the four exports."""
    path = table_path(data_dir, "month_trips")
    output_dir = create_workspace(spark, "export")
    runs = [
        partial(export_context, spark, path, name, output_dir, RUN_DATE)
        for name in CONTEXTS
    ]
    return rejoin_contexts(
        dict(zip(CONTEXTS, run_concurrently(spark, runs))), FILE_ROW_KEY
    )


def raw_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest month's raw tables and return them rejoined."""
    path = table_path(data_dir, "month_trips")
    return build_raw_tables(
        spark, path, create_workspace(spark, "build"), RUN_DATE
    ).rejoined


def sample_raw_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw tables from 50,000 random rows of the latest month and return them rejoined."""
    path = table_path(data_dir, "month_trips")
    exploration = explore_month(
        spark, path, create_workspace(spark, "explore"), RUN_DATE
    )
    return exploration.sample_build.rejoined


def dispatch_base_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dispatch base context of the latest month and read it back."""
    path = table_path(data_dir, "month_trips")
    output_dir = create_workspace(spark, "export")
    return export_context(spark, path, "raw_dispatch_base", output_dir, RUN_DATE)
