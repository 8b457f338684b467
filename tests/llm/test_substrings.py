"""Test substring deduplication against a brute-force implementation."""

import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import (
    documents,
    id_sort_key,
    make_edge_case_rows,
    generate_text,
    split,
)
from tripstrata.llm import queries
from tripstrata.llm.substrings import deduplicate_substrings
from tripstrata.sql import load_sql


def brute_force_substring_dedup(rows: list[tuple], min_words: int) -> Counter:
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]
    first_doc_by_ngram, result = {}, Counter()
    for doc_id, words in sorted(tokenized_docs, key=lambda row: id_sort_key(row[0])):
        removed_positions = set()
        for i in range(len(words) - min_words + 1):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + min_words]), doc_id)
                != doc_id
            ):
                removed_positions.update(range(i, i + min_words))
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), retained_words] += 1
    return result


def collect_dedup_results(result_df) -> Counter:
    rows = result_df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split(r.text))) for r in rows
    )


def test_query_matches_reference_sql(spark, typical_dir):
    result_df = queries.repeated_passages(spark, typical_dir)
    assert_matches_sql(result_df, load_sql(queries, "repeated_passages"), typical_dir)
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_handles_duplicates_at_every_offset_and_near_minimum_length(spark):
    rows = make_edge_case_rows()
    for n, (offset, length) in enumerate(
        (s, k) for s in range(8) for k in (12, 13, 14, 30)
    ):
        passage = generate_text(n, length)
        rows.append((2 * n, f"{generate_text(100 + n, offset)} {passage} source{n}"))
        rows.append((2 * n + 1, f"{generate_text(200 + n, n % 5)} copy{n}\n{passage}"))
    rows += [
        (1000 + n, f"own{n} {generate_text(999, 20)} end{n % 3}") for n in range(60)
    ]
    result_df = deduplicate_substrings(documents(spark, rows), max_shard_bytes=60_000)
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 13)


@pytest.mark.parametrize("size", [1, 4, 13])
def test_handles_overlapping_duplicates_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [
        (n // 2, " ".join(rng.choices("ab", k=rng.randint(0, 70)))) for n in range(150)
    ]
    result_df = deduplicate_substrings(
        documents(spark, rows), size, max_shard_bytes=3_000
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, size)


def test_reports_full_duplicate_span_and_preserves_whitespace(spark):
    passage = generate_text(5, 55)
    rows = [(1, f"one two {passage} three"), (2, f" a\n\nb  c {passage}\nd\te ")]
    result = deduplicate_substrings(documents(spark, rows)).filter("doc_id = 2").first()
    assert result.repeats == [(3, 55, 1, 2)]
    assert result.text == " a\n\nb  c d\te "


def test_handles_empty_input_and_null_text(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
    assert deduplicate_substrings(documents(spark, [(1, None)])).collect() == [
        (1, "", 0, 0, [])
    ]
