"""The staging folder: one Parquet file, or folder of files, per published month."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripstrata.functions.months import (
    MONTH_PATTERN,
    file_name,
    label_of_file,
    month_range,
    record_id,
)
from tripstrata.layout import RECORD_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, build_schema
from tripstrata.operators.conform import (
    SchemaMismatchError,
    conform_to_schema,
    validate_schema,
)
from tripstrata.operators.joins import union_all
from tripstrata.runtime import storage
from tripstrata.runtime.session import run_concurrently
from tripstrata.sources.commits import superseded_folder
from tripstrata.sources.monthly_file import (
    MonthlyFile,
    UnreadableFileError,
    input_faults,
)
from tripstrata.sources.tables import partition_value

ROWS_PER_FILE = 5_000_000
# Spark pads part numbers to five digits; beyond that, path order would not match row order.
MAX_ORDERED_FILES = 100_000


class StagingFolder:
    """A folder of monthly files, matched by exact file name. Other files are ignored."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, month: str) -> str:
        """Return the staging path for a month, whether or not it exists."""
        return f"{self.root}/{file_name(month)}"

    def staged(self, months: Sequence[str]) -> list[str]:
        """Filter `months` to those that are staged."""
        names = set(storage.list_names(self.spark, self.root))
        return [month for month in months if file_name(month) in names]

    def months(self) -> list[str]:
        """List all staged months in chronological order."""
        labels = map(label_of_file, storage.list_names(self.spark, self.root))
        return self.staged(
            sorted({m for m in labels if m and re.fullmatch(MONTH_PATTERN, m)})
        )

    def signature(self, month: str) -> str:
        """Fingerprint a month's file metadata to detect changes without opening any files."""
        # The listing has one small row per file, so one task can aggregate it without a shuffle.
        df = self.spark.read.format("binaryFile").load(self.path(month)).coalesce(1)
        hash_expr = "xxhash64(_metadata.file_name, length, modificationTime)"
        return df.selectExpr(
            f"concat_ws('-', count(*), hex(bit_xor({hash_expr})))"
        ).first()[0]

    def count(self, month: str) -> int | None:
        """Return the row count of a staged month, or None if its files cannot be read."""
        try:
            with input_faults():
                return MonthlyFile(
                    self.spark, self.path(month), mergeSchema="true"
                ).rows.count()
        except (UnreadableFileError, SchemaMismatchError):
            return None

    def add(
        self,
        records_df: DataFrame,
        months: Sequence[str],
        columns: Sequence[str] = TRIP_COLUMNS,
        replace: bool = False,
    ) -> list[str]:
        """Stage the rows for `months` in `record_id` order and return the months that had rows.

        All months share one range-partitioned write, so a large month is split into files whose
        path order matches row order. The write goes to a hidden folder and each month is renamed
        when complete, so an interrupted run never leaves a partially staged month.
        An already staged month raises an error, unless `replace` is set, which archives it first.
        """
        if not months:
            return []
        sort_cols = ("source_month", "record_id")
        df = records_df.filter(col("source_month").isin(*months))
        n_files = max(
            df.count() // ROWS_PER_FILE, self.spark.sparkContext.defaultParallelism
        )
        sorted_df = (
            df.repartitionByRange(min(n_files, MAX_ORDERED_FILES), *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("source_month", *columns)
        )
        with storage.hidden_folder(self.spark, self.root) as temp_dir:
            # Write one file per task and month, so that part numbers alone determine the order.
            writer = sorted_df.write.mode("append").option("maxRecordsPerFile", 0)
            writer.partitionBy("source_month").parquet(temp_dir)
            partitions = [
                name for name in storage.list_names(self.spark, temp_dir) if "=" in name
            ]
            month_dirs = {
                partition_value(name): f"{temp_dir}/{name}" for name in partitions
            }
            months_to_replace = self.staged(list(month_dirs)) if replace else []
            for month, folder in month_dirs.items():
                if month in months_to_replace:
                    self._set_aside(month)
                storage.publish(self.spark, folder, self.path(month))
        return [month for month in months if month in month_dirs]

    def scan(
        self,
        start: str,
        end: str,
        schema: StructType = TRIP_SCHEMA,
        allow_drift: bool = False,
    ) -> DataFrame:
        """Union the staged months from `start` to `end`, with `source_month` as the first column.

        Files outside the range are not opened, and missing months are skipped. The month is a
        literal in each scan, so a downstream filter on it prunes whole scans from the plan. Schema
        drift raises SchemaMismatchError; with `allow_drift`, missing columns are filled with null
        and extra columns are dropped.
        """
        return self._stack(
            month_range(start, end), schema, allow_drift, with_trip_id=False
        )

    def records(self, start: str, end: str, allow_drift: bool = False) -> DataFrame:
        """Read the staged months like `scan`, with the `record_id` that multi-month jobs expect."""
        df = self._stack(
            month_range(start, end), TRIP_SCHEMA, allow_drift, with_trip_id=True
        )
        return df.withColumn("record_id", record_id("trip_id")).select(
            *RECORD_SCHEMA.names
        )

    def _stack(
        self,
        months: Sequence[str],
        schema: StructType,
        allow_drift: bool,
        with_trip_id: bool,
    ) -> DataFrame:
        target_schema = (
            StructType([*build_schema("trip_id"), *schema]) if with_trip_id else schema
        )

        def read_month(month: str) -> DataFrame:
            file = MonthlyFile(self.spark, self.path(month), mergeSchema="true")
            try:
                validate_schema(file.rows.schema, schema, allow_drift)
            except SchemaMismatchError as error:
                raise SchemaMismatchError(f"{self.path(month)}: {error}") from None
            df = conform_to_schema(
                file.with_trip_id() if with_trip_id else file.rows, target_schema
            )
            return df.select(lit(month).alias("source_month"), "*")

        dfs = run_concurrently(
            self.spark, [partial(read_month, m) for m in self.staged(months)]
        )
        output_schema = StructType([*build_schema("source_month"), *target_schema])
        return union_all(dfs or [self.spark.read.schema(output_schema).parquet()])

    def _set_aside(self, month: str) -> None:
        archive_dir = superseded_folder(self.root)
        storage.make_folder(self.spark, archive_dir)
        storage.publish(
            self.spark, self.path(month), f"{archive_dir}/{file_name(month)}"
        )
