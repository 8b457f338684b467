"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so identical documents add only one point to the search.
`vantage.find_near_duplicate_edges` finds edges between the distinct fingerprints, which are then
grouped into connected components.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, monotonically_increasing_id

from tripstrata.llm.documents import (
    DOCUMENT_KEY,
    dedup_sort_key,
    select_keyed_text,
    apply_dedup_decisions,
)
from tripstrata.llm.vantage import MAX_SHARD_POINTS, find_near_duplicate_edges
from tripstrata.llm.words import map_texts
from tripstrata.operators.components import with_connected_component
from tripstrata.operators.groups import with_group_aggregates, with_group_values
from tripstrata.runtime.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_STEP = 50_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit `fingerprint` of each row's full text.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is 1 if it is set in the XXH64 of
    more than half of the shingles, including duplicates. Text shorter than a shingle counts as one
    shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = chunk["text"].cast(pa.large_binary())
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        fingerprints = pa.array(np.frombuffer(packed, "<i8"))
        return chunk.select(DOCUMENT_KEY).append_column("fingerprint", fingerprints)

    keyed_docs = select_keyed_text(docs)
    return map_texts(
        keyed_docs,
        fingerprint_chunk,
        keyed_docs.select(DOCUMENT_KEY).schema.add("fingerprint", "long"),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_shard_points: int = MAX_SHARD_POINTS,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Null and blank texts are grouped like any other. A group's id is null only if all of its ids are
    null, and only one of a set of duplicate rows is kept. Other columns are ignored, and empty
    input gives empty output.

    Returns:
        One row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the group's
        smallest `doc_id`), `group_size`, and `kept`, which flags the group's canonical row.
    """
    fingerprints = compute_fingerprints(docs, shingle_words)
    rows = materialize(
        fingerprints.withColumn("row_id", monotonically_increasing_id()), "fingerprints"
    )
    points = materialize(rows.select("fingerprint").distinct(), "points")
    edges = find_near_duplicate_edges(points, max_distance, max_shard_points)
    star_edges = edges.select(explode(array("one", "other")), "hub")
    components = with_connected_component(points, "fingerprint", star_edges, "root")
    rows_with_root = materialize(
        with_group_values(rows, components, ["fingerprint"], spread_by=["row_id"]),
        "rooted",
    )
    aggregates = {"first": (F.min, dedup_sort_key()), "group_size": (F.sum, lit(1))}
    return with_group_aggregates(
        rows_with_root, ["root"], aggregates, spread_by=["row_id"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "fingerprint",
        "first.doc_id AS component_id",
        "group_size",
        "first.row_id = row_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns."""
    return apply_dedup_decisions(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[shift:] for shift in range(width)]))
    bit_counts = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLES_PER_STEP
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()[::-1]
