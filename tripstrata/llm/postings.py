"""A positional inverted index of a corpus, with phrase and proximity search, in pure Spark SQL.

The index is a Parquet table of postings: `term`, document key and `position`. Documents are
partitioned into segments small enough to sort by term in memory. This avoids shuffling or spilling
the postings, which are several times larger than the text, and spreads very frequent words across
all segments. A term is the 64-bit hash of a word.

A search intersects the posting lists of each phrase's two rarest terms at the expected offset, then
verifies the remaining terms only at those candidate positions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from tripstrata.llm.documents import DOCUMENT_KEY, select_keyed_text
from tripstrata.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    null_safe_join,
)
from tripstrata.runtime.session import group_count
from tripstrata.runtime.workspace import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Java matches explicitly listed characters with a single table lookup. The equivalent negated class
# of separator ranges is several times slower when tasks run concurrently.
WORD_PATTERN = f"[{LOWER}0123456789\x80-\U0010ffff]+"
# Words are never empty, so this sentinel can be appended to every document to record its length.
END_OF_DOCUMENT = ""
MIN_SEGMENT_BYTES = 1 << 20
MAX_SEGMENT_BYTES = 6 << 20
SEGMENTS_PER_FILE = 32


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowercased = translate(coalesce(text, lit("")), UPPER, LOWER)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


class PositionalIndex:
    """A positional inverted index stored in the directory `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every word of each row's `text` and write the postings to a new directory.

        Null text has no words. Null and duplicate ids are indexed like any other id, and other
        columns are ignored.
        """
        spark = docs.sparkSession
        keyed_docs = select_keyed_text(docs)
        (n_bytes,) = keyed_docs.select(F.sum(octet_length("text") + 1)).first()
        n_segments = group_count(
            spark, n_bytes or 0, MIN_SEGMENT_BYTES, MAX_SEGMENT_BYTES
        )
        words = array_append(tokenize_words(col("text")), END_OF_DOCUMENT)
        (
            keyed_docs.repartition(n_segments)
            .select(*DOCUMENT_KEY, posexplode(words).alias("position", "word"))
            .select(xxhash64("word").alias("term"), *DOCUMENT_KEY, "position")
            .sortWithinPartitions("term")
            .coalesce(group_count(spark, n_segments, 1, SEGMENTS_PER_FILE))
            .write.parquet(path)
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `n_words` for each indexed row."""
        end_markers = self.postings.filter(
            col("term") == xxhash64(lit(END_OF_DOCUMENT))
        )
        return end_markers.select(
            *DOCUMENT_KEY, col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each with a unique `phrase_id` and a `words` array.

        With a `slop` of 0 the words must be consecutive. Otherwise each word may be up to `slop`
        positions from its expected position relative to the phrase's rarest word. An empty phrase
        never matches.

        Returns:
            Distinct rows of `phrase_id`, `doc_id`, `text_hash`, and the matched word range from
            `start` (inclusive) to `end` (exclusive).
        """
        plans = materialize(self._rarest_first(phrases), "phrase-plans")
        candidates = materialize(self._intersect_rarest(plans, slop), "candidates")
        return self._verify(candidates, plans, slop)

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each matchable phrase's `terms`, sorted by frequency, each with its `offset`."""
        terms = phrases.select(
            "phrase_id", posexplode("words").alias("offset", "word")
        ).select("phrase_id", "offset", xxhash64("word").alias("term"))
        frequencies = (
            self._lists(terms).groupBy("term").agg(count("*").alias("frequency"))
        )
        sorted_terms = sort_array(collect_list(struct("frequency", "term", "offset")))
        return (
            terms.join(prepare_lookup(frequencies), "term", "left")
            .groupBy("phrase_id")
            .agg(sorted_terms.alias("terms"))
            .filter("terms[0].frequency > 0")
        )

    def _intersect_rarest(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find candidate start positions (`origin`) where a phrase's two rarest terms match.

        Overlapping phrases often share their rarest pair, so each pair is intersected only once.
        """
        pairs = plans.selectExpr(
            "phrase_id",
            "terms[0] AS rarest",
            "coalesce(get(terms, 1), terms[0]) AS next",
        ).selectExpr(
            "phrase_id",
            "rarest.offset",
            "rarest.term AS first_term",
            "next.term AS term",
            "next.offset - rarest.offset AS gap",
        )
        pair_keys = ["first_term", "term", "gap"]
        expected = (
            self._lists(pairs.select(col("first_term").alias("term")))
            .withColumnsRenamed({"term": "first_term", "position": "anchor"})
            .join(broadcast_if_small(pairs.select(pair_keys).distinct()), "first_term")
            .withColumn("position", _expand_position(col("anchor") + col("gap"), slop))
        )
        return (
            self._present(expected, self._lists(pairs))
            .join(broadcast_if_small(pairs), pair_keys)
            .select(
                "phrase_id",
                *DOCUMENT_KEY,
                (col("anchor") - col("offset")).alias("origin"),
            )
            .distinct()
        )

    def _verify(self, candidates: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
        terms = plans.selectExpr("phrase_id", "size(terms) AS n_terms", "inline(terms)")
        expected = candidates.join(broadcast_if_small(terms), "phrase_id").withColumn(
            "position", _expand_position(col("origin") + col("offset"), slop)
        )
        # Filter to the candidate positions first to avoid shuffling all postings of frequent words.
        position_key = xxhash64(*DOCUMENT_KEY, "position").alias("place")
        candidate_keys = broadcast_if_small(
            materialize(expected.select(position_key).distinct(), "places")
        )
        postings = (
            self._lists(terms)
            .select("*", position_key)
            .join(candidate_keys, "place", "left_semi")
        )
        return (
            self._present(expected, postings)
            .groupBy("phrase_id", *DOCUMENT_KEY, "origin", "n_terms")
            .agg(
                (count_distinct("offset") if slop else count("offset")).alias(
                    "n_found"
                ),
                F.min("position").alias("start"),
                (F.max("position") + 1).alias("end"),
            )
            .filter("n_found = n_terms")
            .select("phrase_id", *DOCUMENT_KEY, "start", "end")
            .distinct()
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the given terms."""
        distinct_terms = broadcast_if_small(terms.select("term").distinct())
        return self.postings.join(distinct_terms, "term", "left_semi")

    @staticmethod
    def _present(expected: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the rows of `expected` that have a match in `postings`."""
        join_keys = ["text_hash", "doc_id", "position", "term"]
        return null_safe_join(
            expected, postings.select(join_keys).hint("merge"), join_keys, "left_semi"
        )


def _expand_position(position: Column, slop: int) -> Column:
    return explode(sequence(position - slop, position + slop)) if slop else position
