"""Queries that run the corpus operators on a dataset directory and return comparable reports.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Texts and token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tripstrata.llm import chat
from tripstrata.llm.contamination import measure_contamination, scratch_index
from tripstrata.llm.exact import WHITESPACE_PATTERN, DigestIndex
from tripstrata.llm.extraction import extract_main_text
from tripstrata.llm.language import fit_language_model
from tripstrata.llm.licenses import scan_licenses
from tripstrata.llm.packing import SEQUENCE_TOKENS, pack
from tripstrata.llm.quality import fit_quality_model
from tripstrata.llm.simhash import group_near_duplicates
from tripstrata.llm.substrings import deduplicate_substrings
from tripstrata.llm.tokens import tokenize_into_pieces
from tripstrata.runtime.workspace import create_workspace, materialize
from tripstrata.sources.dataset import read_table, read_tables


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).placements


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    remaining_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, n_folds=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and hash the matching item ids."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    with scratch_index(docs) as index:
        contamination = materialize(
            measure_contamination(index, benchmark), "contamination"
        )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("text_hash")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index and report the canonical document for each."""
    index = DigestIndex(spark, create_workspace(spark, "digest-index"))
    return index.add(
        read_table(spark, data_dir, "documents"), batch="documents"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and loss target text.

    Single-block conversations are hashed within their partition. Hashing needs the full text, so
    unlike formatting, this report must shuffle the blocks of a split conversation together.
    """

    def concat_ordered(name: str, order_col: str) -> Column:
        return array_join(sort_array(collect_list(struct(order_col, name)))[name], "")

    def hash_if_complete(is_complete: Column, name: str) -> Column:
        return when(is_complete, sha2(name, 256)).otherwise(col(name))

    text_cols = ("transcript", "loss")
    count_cols = ("n_turns", "loss_chars", "formatted_chars")
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    parts = (
        chat.parse_formatted_windows(chat.format_conversations(turns))
        .withColumns(
            {"transcript": array_join(lines, ""), "loss": array_join("targets", "")}
        )
        .withColumns(
            dict(zip(count_cols, [size("turns"), length("loss"), length("text")]))
        )
    )
    is_split = col("is_split")
    for extra_keys, order_col, is_complete in (
        (["block"], "position", ~is_split),
        ([], "block", is_split),
    ):
        parts = (
            parts.groupBy("conv_id", "is_split", *extra_keys)
            .agg(
                *[concat_ordered(c, order_col).alias(c) for c in text_cols],
                *[F.sum(c).alias(c) for c in count_cols]
            )
            .withColumns(
                {name: hash_if_complete(is_complete, name) for name in text_cols}
            )
        )
    return parts.selectExpr(
        "conv_id",
        "n_turns",
        "transcript AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
