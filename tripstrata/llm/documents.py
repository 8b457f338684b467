"""Document keys and helpers for applying filter and deduplication decisions to source rows.

Operators work on narrow rows to avoid shuffling text. Because `doc_id` may be null or duplicated,
documents are identified by the composite key (`doc_id`, `text_hash`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    every,
    isnull,
    lit,
    min_by,
    some,
    struct,
    to_json,
    xxhash64,
)

from tripstrata.operators.joins import broadcast_if_small
from tripstrata.runtime.workspace import materialize

DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    """Return a 64-bit hash of `text`. Null and empty text hash differently."""
    return xxhash64("text").alias("text_hash")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, replacing null text with an empty string."""
    return docs.select("doc_id", text_hash(), coalesce("text", lit("")).alias("text"))


def dedup_sort_key(*priority_cols: Column) -> Column:
    """Build a deduplication sort key: `priority_cols`, then `doc_id` ascending with nulls last.

    Rows must have the `DOCUMENT_KEY` columns and a unique `row_id`, which only breaks ties between
    duplicate rows.
    """
    return struct(
        *priority_cols, isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "row_id"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove rows of `docs` whose `DOCUMENT_KEY` appears in `rejected`, preserving all columns."""
    return _join_on_document_key(
        docs,
        materialize(rejected.select(DOCUMENT_KEY).distinct(), "rejected"),
        "left_anti",
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` retained by deduplication, preserving all columns.

    `decisions` must have the `DOCUMENT_KEY` columns and `kept` for every row. If several rows share
    the ID and text of a retained row, only the first is returned, ordered by the row's JSON form.
    """
    decisions_by_key = decisions.groupBy(DOCUMENT_KEY).agg(
        every("kept").alias("all_kept"), some("kept").alias("one_kept")
    )
    affected_keys = materialize(decisions_by_key.filter("NOT all_kept"), "affected")
    unaffected_docs = _join_on_document_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("one_kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = _join_on_document_key(docs, duplicate_keys, "left_semi").select(
        "doc_id", text_hash(), struct("*").alias("row")
    )
    deduped = duplicates.groupBy(DOCUMENT_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected_docs.union(deduped.select("row.*"))


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select(DOCUMENT_KEY))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(docs["text"]) == keys["text_hash"]
    )
    return docs.join(keys, join_condition, how)
