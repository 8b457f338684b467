"""Tests for the positional index and benchmark overlap against a brute-force reference."""

from collections import Counter, defaultdict
from hashlib import sha256
from timeit import timeit

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, size, translate

from tests.builders import read_rows
from tests.llm.corpus import (
    make_benchmark_df,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tripstrata.llm import queries
from tripstrata.llm.contamination import (
    decontaminate,
    measure_contamination,
    scratch_index,
)
from tripstrata.llm.postings import LOWER, UPPER, PositionalIndex, tokenize_words
from tripstrata.sources.tables import create_metadata_df


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram, result = defaultdict(set), []
    for item_id, item_words in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(item_words) - 12, bool(item_words))):
            item_ids_by_ngram[item_words[start : start + 13]].add(item_id)
    for doc_id, doc_words in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - ngram_size + 1):
                if doc_words[start : start + ngram_size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids_by_ngram[
                        doc_words[start : start + ngram_size]
                    ] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(doc_words)
        result.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                tuple(sorted(matched_item_ids)),
                is_contaminated,
            )
        )
    return result


def test_query_matches_brute_force(spark, typical_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    items = [tuple(row.values()) for row in read_rows(typical_dir, "benchmark")]
    expected = [
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in brute_force_contamination(rows, items)
    ]
    assert sorted(queries.benchmark_overlap(spark, typical_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_item = generate_text(1, 30)
    items = [
        (2, long_item),
        (10, long_item),
        (2, long_item),
        (3, "Two words"),
        (4, "x"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (7, "la " * 14),
        (None, generate_text(910, 25)),
        (8, generate_text(907, 13)),
        (9, "É"),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(2, 9)}, {long_item.upper().replace(' ', ' - ')}"),
        (2, generate_text(1, 12)),
        (3, f"{generate_text(1, 13)} {'filler ' * 247}"),
        (4, f"{generate_text(1, 13)} {'filler ' * 248}"),
        (5, "two_words words two TWO.WORDS é"),
        (6, "la " * 40),
    ]
    docs = documents(spark, rows)
    expected = brute_force_contamination(rows, items)
    with scratch_index(docs) as index:
        result = measure_contamination(index, make_benchmark_df(spark, items)).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result
    ]
    assert Counter(actual) == Counter(expected)
    assert [r.spans for r in result if r.doc_id == 5] == [[(0, 2), (4, 6)]]

    clean_df = decontaminate(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    assert Counter(r.doc_id for r in clean_df.collect()) == Counter(
        e[0] for e in expected if not e[4]
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    rows = [
        (1, "a red fox ran"),
        (2, "red old fox ran"),
        (3, "red a b c fox ran"),
        (4, "red ran"),
    ]
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    phrases = [(0, ["red", "fox", "ran"]), (1, []), (2, ["red", "absent"])]
    phrases = create_metadata_df(spark, phrases, "phrase_id int, words array<string>")

    def find_matches(slop: int) -> list[tuple]:
        return sorted(
            index.search(phrases, slop).select("doc_id", "start", "end").collect()
        )

    assert find_matches(0) == [(1, 1, 4)]
    assert find_matches(1) == [(1, 1, 4), (2, 0, 4)]


def test_handles_empty_documents_or_benchmark(spark):
    assert decontaminate(
        documents(spark, []), make_benchmark_df(spark, [(1, "word")])
    ).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, "word")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_tokenizer_splits_only_on_non_alphanumeric_ascii(spark):
    # Synthetic texts that place every Unicode character between two letters.
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    chunks = (
        code_points[start : start + 4096] for start in range(0, len(code_points), 4096)
    )
    texts = [
        None,
        "",
        *[" ".join(f"a{chr(code_point)}Z" for code_point in chunk) for chunk in chunks],
    ]
    docs = documents(spark, list(enumerate(texts)))
    tokens_by_id = dict(docs.select("doc_id", tokenize_words(col("text"))).collect())
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if tuple(tokens_by_id[doc_id]) != words(text)
    ] == []


def test_parallel_tokenization_time_is_comparable_to_simple_regex(spark):
    text = concat(lit(generate_text(1, 1000)), col("id").cast("string"))
    baseline_tokens = regexp_extract_all(
        translate(text, UPPER, LOWER), lit("[a-z]+"), 0
    )

    def measure_seconds(tokens: Column) -> float:
        total_df = spark.range(4000, numPartitions=4).select(F.sum(size(tokens)))
        return timeit(total_df.collect, number=1)

    timings = [
        (measure_seconds(tokenize_words(text)), measure_seconds(baseline_tokens))
        for _ in range(5)
    ]
    tokenizer_seconds, baseline_seconds = map(min, zip(*timings))
    assert tokenizer_seconds < 2.5 * baseline_seconds
