"""Detect benchmark contamination in a training corpus using a positional index."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tripstrata.llm.documents import DOCUMENT_KEY, exclude_documents
from tripstrata.llm.postings import PositionalIndex, tokenize_words
from tripstrata.operators.joins import broadcast_if_small, null_safe_join
from tripstrata.runtime import storage
from tripstrata.runtime.workspace import shared_folder, materialize

WINDOW_WORDS = 13
# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    slop: int = 0,
) -> DataFrame:
    """Measure n-gram overlap between indexed documents and benchmark items (`item_id`, `text`).

    Searches the index for every sliding window of `window_words` words. A shorter item yields one
    window, and a null or empty item yields none. Every word within a match counts as a hit. Items
    with a null ID contribute hits but are not listed, and duplicate items count once. Duplicate
    documents get the same result. Other columns are ignored.

    Returns:
        One row per indexed row: `doc_id`, `text_hash`, `n_words`, `n_hit`, matched `spans`
        (`start` and `end` word offsets), sorted `item_ids` and `contaminated`.
    """
    windows = materialize(build_item_windows(benchmark, window_words), "windows")
    phrases = windows.select("phrase_id", "words").dropDuplicates(["phrase_id"])
    matches = materialize(index.search(phrases, slop), "matches")
    matched_items = (
        matches.join(
            broadcast_if_small(windows.select("phrase_id", "item_id")), "phrase_id"
        )
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    matched_docs = null_safe_join(
        _merge_match_spans(matches), matched_items, DOCUMENT_KEY
    )
    n_hit = coalesce("n_hit", lit(0))
    return null_safe_join(index.documents(), matched_docs, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove contaminated rows from `docs`, preserving all columns."""
    with scratch_index(docs) as index:
        return exclude_documents(
            docs, measure_contamination(index, benchmark).filter("contaminated")
        )


@contextmanager
def scratch_index(docs: DataFrame) -> Iterator[PositionalIndex]:
    """Yield a temporary index of `docs` in shared scratch storage and delete it on exit."""
    with storage.hidden_folder(
        docs.sparkSession, shared_folder(docs.sparkSession)
    ) as temp_dir:
        yield PositionalIndex.build(docs, f"{temp_dir}/postings")


def build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct n-grams as `words`, with a content hash as `phrase_id`."""
    last_start = greatest(size("words") - window_words, lit(0))
    return (
        benchmark.select("item_id", tokenize_words(col("text")).alias("words"))
        .filter("size(words) > 0")
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .select(
            "item_id", F.slice("words", col("start") + 1, window_words).alias("words")
        )
        .withColumn("phrase_id", unhex(md5(array_join("words", " "))))
        .dropDuplicates(["item_id", "phrase_id"])
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches."""
    preceding = (
        Window.partitionBy(DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = col("start") > coalesce(F.max("end").over(preceding), lit(-1))
    cumulative = preceding.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        matches.select(*DOCUMENT_KEY, "start", "end")
        .distinct()
        .withColumn("opened", when(is_span_start, col("start")))
        .select(*DOCUMENT_KEY, F.max("opened").over(cumulative).alias("start"), "end")
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
