"""Shared scratch space that is accessible to all executors and survives executor loss."""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tripstrata.runtime import storage


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Where that is unset, a single-machine session gets a temporary folder. A cluster gets an
    error, since its executors could not see one another's files.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir
            or storage.create_session_folder(spark, tempfile.gettempdir(), "tripstrata")
        )
    return configured_dir or context.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty directory in the shared scratch space, deleted when the application exits."""
    return storage.create_session_folder(spark, shared_folder(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch space, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, label: str, rows_per_page: int | None = None
) -> DataFrame:
    """Write `df` as Parquet to the shared scratch space and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Filters on sorted
    data can skip whole Parquet pages, so a smaller `rows_per_page` reduces the data scanned.
    """
    spark = df.sparkSession
    path = f"{create_workspace(spark, label)}/rows"
    writer = df.write.option("compression", "zstd")
    if rows_per_page:
        writer = writer.option("parquet.page.row.count.limit", rows_per_page)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
