"""Atomic commits across the Parquet tables under one folder.

New files are first written to a hidden temporary folder. A marker file then commits them, and their
folders are renamed into place. Before the marker exists, readers see only the old state. Afterwards
they see only the new state, even if the job fails between renames: they read unpublished files from
the temporary folder, and the next writer completes the move. At rest, the tables are plain
partitioned Parquet.

Replaced data is never deleted. It is archived under `_superseded`, where a storage retention policy
can expire it. Concurrent writers to the same folder are not supported.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripstrata.operators.joins import union_all
from tripstrata.runtime import storage
from tripstrata.sources.tables import parquet_writer, read_if_present

COMMITTED = "_COMMITTED"
REPLACES = "_REPLACES"
SUPERSEDED = "_superseded"


def superseded_folder(root: str) -> str:
    """Return a unique archive path for replaced data. Readers of `root` ignore it."""
    return (
        f"{root}/{SUPERSEDED}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )


class PendingCommit:
    """Files staged for a commit. They are appended unless `replace` marks their partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Stage new rows for a table."""
        writer = parquet_writer(df).mode("append").partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{table}")

    def replace(self, table: str, partitions: Collection[str]) -> None:
        """Mark partitions to be overwritten, even if this commit has no rows for them."""
        for partition in partitions:
            storage.touch(self.spark, f"{self.path}/{table}/{partition}/{REPLACES}")


class TableFolder:
    """A folder of tables. A table with an empty name is stored directly in the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(
        self, table: str, schema: StructType, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the committed rows of a table, optionally limited to the given partitions."""
        pending_dfs = []
        for staged_dir in (
            f"{commit_dir}/{table}" for commit_dir in self._committed_drafts()
        ):
            if names := self._entries(staged_dir):
                pending_dfs.append(
                    read_if_present(self.spark, staged_dir, schema, partitions)
                )
            if replaced := {
                name for name in names if self._replaces(f"{staged_dir}/{name}")
            }:
                partitions = {
                    *(self.names(table) if partitions is None else partitions)
                } - replaced
        published_df = read_if_present(
            self.spark, f"{self.root}/{table}", schema, partitions
        )
        return union_all([published_df, *pending_dfs])

    def names(self, table: str) -> list[str]:
        """List the published partition folders or files of a table."""
        return self._entries(f"{self.root}/{table}")

    @contextmanager
    def commit(self) -> Iterator[PendingCommit]:
        """Yield a pending commit that is applied atomically on exit, unless the block raises."""
        self.recover()
        with storage.hidden_folder(
            self.spark, self.root, keep_on_failure_with=COMMITTED
        ) as path:
            yield PendingCommit(self.spark, path)
            storage.touch(self.spark, f"{path}/{COMMITTED}")
            self._move_in(path, self.root, superseded_folder(self.root))

    def recover(self) -> None:
        """Complete any commit that was interrupted while moving its folders into place."""
        for commit_dir in self._committed_drafts():
            self._move_in(commit_dir, self.root, superseded_folder(self.root))

    def _move_in(self, staged_dir: str, target_dir: str, archive_dir: str) -> None:
        existing_names = set(self._entries(target_dir))
        for name in self._entries(staged_dir):
            src, dst, backup = (
                f"{base}/{name}" for base in (staged_dir, target_dir, archive_dir)
            )
            if name not in existing_names:
                storage.publish(self.spark, src, dst)
            elif self._replaces(src):
                storage.make_folder(self.spark, archive_dir)
                storage.publish(self.spark, dst, backup)
                storage.publish(self.spark, src, dst)
            else:
                self._move_in(src, dst, backup)

    def _committed_drafts(self) -> list[str]:
        names = storage.list_names(self.spark, self.root)
        paths = [
            f"{self.root}/{name}"
            for name in names
            if name.startswith(storage.HIDDEN_PREFIX)
        ]
        return [
            path for path in paths if storage.exists(self.spark, f"{path}/{COMMITTED}")
        ]

    def _entries(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, folder)
            if name[0] not in "_."
        ]

    def _replaces(self, staged_dir: str) -> bool:
        return storage.exists(self.spark, f"{staged_dir}/{REPLACES}")
