"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All but the last preserve the `documents` schema,
so a stage can be run, inspected or replaced independently. Edge cases follow the operators in
`tripstrata.llm`: the first stage drops null texts and texts with no letters, the second drops
duplicate rows, null ids pass through, and empty input produces empty output.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tripstrata.llm.contamination import decontaminate
from tripstrata.llm.exact import DigestIndex
from tripstrata.llm.language import fit_language_model, filter_by_language
from tripstrata.llm.packing import SEQUENCE_TOKENS, pack
from tripstrata.llm.simhash import drop_near_duplicates
from tripstrata.llm.tokens import tokenize_into_pieces
from tripstrata.runtime import storage
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.dataset import read_table, table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the `lang` labels.

    Texts that mix known languages are kept. If no row has a `lang`, only texts with no letters
    are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, or the first on a tie."""
    return DigestIndex(spark, create_workspace(spark, "digest-index")).deduplicate(
        docs, "documents"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its placement in a sequence."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", crc32("ids"))).placements


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, checkpointing each stage's output.

    Args:
        output_dir: Directory with one table per stage, published only once fully written. An
            interrupted run resumes from the last table there, so use a separate directory for
            each input. Defaults to a temporary workspace that lasts until the application ends.
    """
    output_dir = output_dir or create_workspace(spark, "corpus")
    completed_stages = storage.list_names(spark, output_dir)
    n_completed = max(
        (n for n, (name, _) in enumerate(STAGES, 1) if name in completed_stages),
        default=0,
    )
    paths = [
        table_path(sf_dir, "documents"),
        *[f"{output_dir}/{name}" for name, _ in STAGES],
    ]
    for (name, stage), (source_path, target_path) in zip(
        STAGES[n_completed:], pairwise(paths[n_completed:])
    ):
        output_df = stage(spark, spark.read.parquet(source_path), sf_dir)
        with storage.hidden_folder(spark, output_dir) as staging_dir:
            output_df.write.option("compression", "zstd").parquet(
                f"{staging_dir}/{name}"
            )
            storage.publish(spark, f"{staging_dir}/{name}", target_path)
    return spark.read.parquet(paths[-1])
