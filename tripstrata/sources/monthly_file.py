"""Reader for one month of source data: a Parquet file, or a folder of files ordered by path."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, partial
from itertools import accumulate, compress
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, when

from tripstrata.functions.values import quoted
from tripstrata.operators.conform import SchemaMismatchError
from tripstrata.operators.joins import MAX_BROADCAST_BYTES, union_all
from tripstrata.runtime import storage
from tripstrata.runtime.session import run_concurrently
from tripstrata.sources.tables import create_metadata_df

_FILE_PATH_COLUMN = "_metadata.file_path"
_ROW_INDEX_COLUMN = "_metadata.row_index"
# Row offsets are inlined for up to this many files; beyond that, they are looked up with a join.
MAX_INLINE_FILES = 16

# Spark error identifiers for corrupt data and for unusable schemas.
_UNREADABLE_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "ChecksumException",
)
_SCHEMA_ERRORS = ("CANNOT_MERGE_SCHEMAS", "COLUMN_ALREADY_EXISTS", "PARQUET_TYPE_")


class UnreadableFileError(OSError):
    """Raised when a monthly file is truncated or corrupt."""


@contextmanager
def input_faults() -> Iterator[None]:
    """Translate Spark file errors into UnreadableFileError or SchemaMismatchError.

    Other failures, such as lost executors, do not indicate a bad file and propagate unchanged.
    """
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        message = str(error)
        for error_type, codes in (
            (UnreadableFileError, _UNREADABLE_FILE_ERRORS),
            (SchemaMismatchError, _SCHEMA_ERRORS),
        ):
            if matches := [code for code in codes if code in message]:
                raise error_type(matches[0]) from error
        raise


class MonthlyFile:
    """A month of data read with its source schema. Raises AnalysisException for a missing path."""

    def __init__(self, spark: SparkSession, path: str, **read_options: str):
        self.spark = spark
        self.rows = spark.read.options(**read_options).parquet(path)

    @cached_property
    def _rows_per_file(self) -> dict[str, int]:
        """Row count per file, computed without reading any data columns."""
        return dict(self.rows.groupBy(_FILE_PATH_COLUMN).count().collect())

    @property
    def _first_ids(self) -> dict[str, int]:
        paths = sorted(self._rows_per_file, key=unquote)
        return dict(
            zip(paths, accumulate(map(self._rows_per_file.get, paths), initial=0))
        )

    def count(self) -> int:
        """Return the total row count."""
        return sum(self._rows_per_file.values())

    def with_trip_id(self) -> DataFrame:
        """Return all rows with their 0-based position prepended as `trip_id`.

        The position is the Parquet row index plus the row count of preceding files. It needs no
        sort or shuffle and is deterministic regardless of how files are split across tasks. With
        few files, the offsets are inlined as literals to avoid a broadcast.
        """
        row_index = col(_ROW_INDEX_COLUMN).alias("trip_id")
        if len(self.rows.inputFiles()) <= 1:
            return self.rows.select(row_index, "*")
        if len(self._rows_per_file) <= MAX_INLINE_FILES:
            cases = [
                when(col(_FILE_PATH_COLUMN) == path, n)
                for path, n in self._first_ids.items()
                if n
            ]
            offset = coalesce(*cases, lit(0))
            return self.rows.select(
                (offset + col(_ROW_INDEX_COLUMN)).alias("trip_id"), "*"
            )
        offsets_df = create_metadata_df(
            self.spark, self._first_ids.items(), "_file string, _first bigint"
        )
        if sum(len(path) + 24 for path in self._rows_per_file) <= MAX_BROADCAST_BYTES:
            offsets_df = broadcast(offsets_df)
        return (
            self.rows.select(row_index, "*", col(_FILE_PATH_COLUMN).alias("_file"))
            .join(offsets_df, "_file")
            .withColumn("trip_id", col("_first") + col("trip_id"))
            .drop("_file", "_first")
        )

    def head(self, n_rows: int) -> DataFrame:
        """Return the first `n_rows` rows with their `trip_id`.

        Only the files containing those rows are opened. A single task scans each file's splits in
        order, so it can stop at the limit instead of scanning every split.
        """
        file_dfs = [
            self.rows.filter(
                (col(_FILE_PATH_COLUMN) == path)
                & (col(_ROW_INDEX_COLUMN) < n_rows - offset)
            )
            .select((col(_ROW_INDEX_COLUMN) + offset).alias("trip_id"), "*")
            .coalesce(1)
            .limit(n_rows - offset)
            for path, offset in self._first_ids.items()
            if offset < n_rows
        ]
        return union_all(file_dfs or [self.with_trip_id().limit(0)])

    def describe(self) -> DataFrame:
        """Return each column's 1-based ordinal, name, type and nullability in the first file."""
        nullability = storage.declared_columns(self.spark, min(self.rows.inputFiles()))
        columns = [
            (ordinal, name, data_type, nullability.get(name, True))
            for ordinal, (name, data_type) in enumerate(self.rows.dtypes, start=1)
        ]
        schema = "ordinal int, column_name string, data_type string, nullable boolean"
        return create_metadata_df(self.spark, columns, schema)

    def read_through(self) -> set[str]:
        """Decode every value in a full scan, propagating Spark's error if any is unreadable.

        Returns the columns missing from some of the month's files. Spark reads those as null, so
        a file's footer is checked when a column is all null there but populated in another file.
        """
        non_null_counts = array(*[F.count(quoted(name)) for name in self.rows.columns])
        stats = (
            self.rows.groupBy(_FILE_PATH_COLUMN)
            .agg(F.count("*"), non_null_counts)
            .collect()
        )
        self._rows_per_file = {path: n_rows for path, n_rows, _ in stats}
        populated = {
            path: set(compress(self.rows.columns, counts)) for path, _, counts in stats
        }
        all_populated = set().union(*populated.values())
        paths_to_check = [
            path for path, columns in populated.items() if columns != all_populated
        ]
        tasks = [
            partial(storage.declared_columns, self.spark, path)
            for path in paths_to_check
        ]
        file_schemas = run_concurrently(self.spark, tasks)
        return {
            name for columns in file_schemas for name in all_populated - columns.keys()
        }
