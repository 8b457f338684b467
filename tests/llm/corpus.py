"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.sources.tables import create_metadata_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_hash row_id digest kept fingerprint root shard copies words start position term score "
    "length offset item label block tokens host slice wrapper row _slice n_words"
).split() + ["a.b c"]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ein ver ä ö ü ß tz".split(),
    "fr": "eau oi é è ç eux aux que ê elle".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate pseudo-words from the syllables of `lang`, with different text for each seed."""
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null or duplicate ids, null, blank or very long texts, and exact duplicates."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "x"),
        (904, "Ünï cödé\x1c İ 😀 \x00 end"),
        (905, generate_text(905, 70_000)),
        (906, "y" * 50_000),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (908, generate_text(908, 30)),
        (908, generate_text(909, 30)),
        (None, generate_text(907, 40)),
        (None, generate_text(910, 25)),
        (None, None),
        (-5, generate_text(911, 20)),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text`, `extra_schema` and conflicting columns."""
    df = create_metadata_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return add_conflicting_columns(df.repartition(3))


def split(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_sort_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders null ids last."""
    return doc_id is None, doc_id or 0


def words(text: str | None) -> tuple[str, ...]:
    """Tokenize text the same way as the positional index and the licence scan."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def make_benchmark_df(spark: SparkSession, items: list[tuple]) -> DataFrame:
    """Build a benchmark DataFrame of `item_id`, `text` and conflicting columns."""
    return add_conflicting_columns(
        create_metadata_df(spark, items, "item_id bigint, text string")
    )


def count_gapless_sequences(placements: list, capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)
