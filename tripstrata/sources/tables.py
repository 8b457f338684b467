"""Helpers for reading and writing partitioned Parquet tables."""

from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tripstrata.runtime import storage


def table_folder(root: str, name: str) -> str:
    """Return a table's path under `root`, rejecting names that could overwrite another location."""
    if not name.isidentifier():
        raise ValueError(
            f"{name!r} cannot name a table; use letters, digits and underscores"
        )
    return f"{root}/{name}"


def partition_value(folder: str) -> str:
    """The text that a partition folder such as `source_month=2025-01` stands for."""
    value = folder.partition("=")[2]
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)


def read_if_present(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read a Parquet table with an explicit schema, or return an empty DataFrame if it is missing.

    The explicit schema prevents a partition value such as 20260308 from being inferred as a number.
    If `partitions` is given, only those folders are read; files in the others are not even listed.
    """
    if partitions is None:
        paths = [path] if storage.exists(spark, path) else []
    else:
        paths = [
            f"{path}/{name}"
            for name in storage.list_names(spark, path)
            if name in partitions
        ]
    reader = spark.read.option("basePath", path) if paths else spark.read
    # Partition paths do not distinguish empty strings from null, and source_month is never null.
    column_overrides = {"source_month": "coalesce(source_month, '') AS source_month"}
    select_exprs = [column_overrides.get(name, name) for name in schema.names]
    return reader.schema(schema).parquet(*paths).selectExpr(*select_exprs)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet v2 writer in overwrite mode, which delta-encodes increasing integers.

    Every raw table repeats `trip_id`. With plain encoding, keys would take a quarter of the layer.
    """
    return (
        df.write.format("parquet")
        .mode("overwrite")
        .option("parquet.writer.version", "v2")
    )


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a metadata DataFrame (months, files, column names) that needs no Python worker."""
    parsed_schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)
