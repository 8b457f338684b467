"""Exact deduplication against a persistent index of text digests, using only Spark SQL.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one candidate
per digest, and a sort-merge anti-join finds the new candidates to append. Each row is then joined
to the canonical document for its digest. Neither the document text nor the index, which grows
larger than any batch, is shuffled.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from tripstrata.llm.documents import (
    DOCUMENT_KEY,
    dedup_sort_key,
    select_keyed_text,
    apply_dedup_decisions,
)
from tripstrata.operators.groups import with_group_values
from tripstrata.runtime import storage
from tripstrata.runtime.session import shuffle_partitions
from tripstrata.runtime.workspace import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
ENTRY_SCHEMA = "digest binary, doc_id bigint, text_hash bigint, batch string"
# The bucket count is encoded in the index directory name.
FOLDER_PREFIX = "buckets-"


class DigestIndex:
    """Persistent index mapping each distinct text digest to its canonical document.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. Concurrent
    writers are not supported.

    Args:
        path: index directory, on storage shared by all executors.
        n_buckets: bucket count for a new index; only `compacted` can change it later. Aim for about
            10 million texts per bucket. Defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.spark = spark
        if existing := [
            n for n in storage.list_names(spark, path) if n.startswith(FOLDER_PREFIX)
        ]:
            n_buckets = int(existing[0].removeprefix(FOLDER_PREFIX))
        self.n_buckets = n_buckets or shuffle_partitions(spark)
        self.folder = f"{path}/{FOLDER_PREFIX}{self.n_buckets}"
        storage.make_folder(spark, self.folder)

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index as a catalog table, yield its name and drop it on exit.

        Spark reads bucketing metadata only from a catalog. The table is external, so dropping it
        does not delete its files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({ENTRY_SCHEMA}) USING parquet CLUSTERED BY (digest) "
            f"SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch of documents (`doc_id`, `text`) and return deduplication decisions.

        Texts indexed by an earlier batch are dropped. Among duplicates within the batch, the row
        with the most code points is kept, with ties broken by smallest `doc_id` (nulls last). Only
        one copy of identical rows is kept. The operation is idempotent: retrying the same batch
        under the same name, e.g. after a crash, adds any missing entries and returns the same
        result. Other columns are ignored.

        Returns:
            One row per input row: `doc_id`, `text_hash`, `digest` (SHA-256 of the normalized
            text), `keep_id`, `group_size` (rows with that digest in this batch) and `kept`.
        """
        digests = materialize(_compute_digests(docs), "digests")
        candidates = materialize(_select_candidates(digests, batch), "candidates")
        bucketed = candidates.repartition(self.n_buckets, "digest")
        with self.table() as table_name:
            index = self.spark.table(table_name)
            filter_unindexed(bucketed, index).select(index.columns).write.insertInto(
                table_name
            )
            canonical_docs = materialize(
                _resolve_canonical_docs(bucketed, self.spark.table(table_name)),
                "keepers",
            )
        decisions = with_group_values(
            digests, canonical_docs, ["digest"], spread_by=["row_id"]
        )
        is_kept = col("row_id").eqNullSafe(col("kept_row")).alias("kept")
        return decisions.select(
            *DOCUMENT_KEY, "digest", "keep_id", "group_size", is_kept
        )

    def deduplicate(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch and return its deduplicated rows, preserving all columns."""
        return apply_dedup_decisions(docs, self.add(docs, batch))

    def compacted(self, path: str, n_buckets: int | None = None) -> "DigestIndex":
        """Write and return a compacted copy at `path`, with one sorted file per bucket.

        Each batch adds a file per bucket, and a growing index eventually needs more buckets. The
        copy is published atomically, and this index is left unchanged.
        """
        if any(
            name.startswith(FOLDER_PREFIX)
            for name in storage.list_names(self.spark, path)
        ):
            raise FileExistsError(f"{path} already holds an index")
        with storage.hidden_folder(self.spark, path) as staging_dir:
            staged = DigestIndex(self.spark, staging_dir, n_buckets or self.n_buckets)
            entries = self.spark.read.schema(ENTRY_SCHEMA).parquet(self.folder)
            with staged.table() as name:
                entries.repartition(staged.n_buckets, "digest").write.insertInto(name)
            storage.publish(
                self.spark, staged.folder, f"{path}/{FOLDER_PREFIX}{staged.n_buckets}"
            )
        return DigestIndex(self.spark, path)


def filter_unindexed(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidates whose digest is not in the index, using a sort-merge anti-join."""
    return candidates.join(index.hint("merge"), "digest", "left_anti")


def _compute_digests(docs: DataFrame) -> DataFrame:
    return select_keyed_text(docs).select(
        *DOCUMENT_KEY,
        monotonically_increasing_id().alias("row_id"),
        length("text").alias("n_chars"),
        unhex(sha2(regexp_replace("text", WHITESPACE_PATTERN, ""), 256)).alias(
            "digest"
        ),
    )


def _select_candidates(digests: DataFrame, batch: str) -> DataFrame:
    """Return the top-ranked row and the row count for each digest in a batch."""
    best_row = F.min(dedup_sort_key((-col("n_chars")).alias("shortness"))).alias("best")
    return (
        digests.groupBy("digest")
        .agg(best_row, count("*").alias("group_size"))
        .select("digest", "best.doc_id", "best.text_hash", "best.row_id", "group_size")
        .withColumn("batch", lit(batch))
    )


def _resolve_canonical_docs(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each candidate's canonical document and set `kept_row` if it is the candidate."""
    entries = index.select(
        "digest", struct(*DOCUMENT_KEY, "batch").alias("entry")
    ).hint("merge")
    is_canonical = col("entry") == struct(*DOCUMENT_KEY, "batch")
    return candidates.join(entries, "digest").select(
        "digest",
        col("entry.doc_id").alias("keep_id"),
        "group_size",
        when(is_canonical, col("row_id")).alias("kept_row"),
    )
