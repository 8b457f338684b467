"""Directory operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HIDDEN_PREFIX = "_incoming-"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Rename completed output to `target`, which must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, finished)
    _, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    if not file_system.rename(source, destination):
        raise OSError(f"could not rename {finished} to {target}")


@contextmanager
def hidden_folder(
    spark: SparkSession, parent: str, keep_on_failure_with: str | None = None
) -> Iterator[str]:
    """Yield a new directory under `parent` that Spark readers ignore, and delete it on exit.

    On failure, the directory is kept if it contains a file named `keep_on_failure_with`.
    """
    folder = f"{parent}/{HIDDEN_PREFIX}{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    except BaseException:
        if not (
            keep_on_failure_with and exists(spark, f"{folder}/{keep_on_failure_with}")
        ):
            file_system.delete(hadoop_path, True)
        raise
    file_system.delete(hadoop_path, True)


def create_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory under `parent` that is deleted when the application exits."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def declared_columns(spark: SparkSession, file_uri: str) -> dict[str, bool]:
    """Map each column in a Parquet file to its declared nullability.

    Spark's reader reports every column as nullable, so the schema is read directly from the footer.
    """
    jvm = spark._jvm
    parquet = jvm.org.apache.parquet.hadoop
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri))
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(
            hadoop_path, spark._jsc.hadoopConfiguration()
        )
    )
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {
            field.getName(): field.getRepetition().name() != "REQUIRED"
            for field in fields
        }
    finally:
        reader.close()
